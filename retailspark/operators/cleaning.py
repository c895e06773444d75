"""Cleaning of landed invoice lines into the published line table.

The steps follow the order of the landing job: fill defaults, conform types,
add the line total, upper-case stock codes, then give every line its code's
most frequent description.  Each step is a plain ``DataFrame -> DataFrame``
function so that jobs can compose them with ``DataFrame.transform``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailspark.schema import ANONYMOUS_CUSTOMER, CLEAN_COLUMNS, NO_DESCRIPTION


def customer_key(col: Column | str = "CustomerID") -> Column:
    """Customer number text ('12000.0' or '12000') as a bigint, truncated.

    Unparseable or missing text gives NULL; ``fill_defaults`` turns that into
    the anonymous buyer.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.try_cast("double").cast("long")


def fill_defaults(raw: DataFrame) -> DataFrame:
    """Missing description becomes the placeholder text; a missing customer
    becomes the anonymous buyer 0."""
    return raw.withColumns({
        "Description": F.coalesce(F.col("Description"), F.lit(NO_DESCRIPTION)),
        "CustomerID": F.coalesce(customer_key("CustomerID"), F.lit(ANONYMOUS_CUSTOMER).cast("long")),
    })


def with_line_total(df: DataFrame) -> DataFrame:
    """``total_spend = Quantity * UnitPrice`` with its sign kept."""
    return df.withColumn("total_spend", F.col("Quantity").cast("double") * F.col("UnitPrice"))


def normalize_codes(df: DataFrame) -> DataFrame:
    """Upper-case stock codes so that '85123a' and '85123A' are one product."""
    return df.withColumn("StockCode", F.upper(F.col("StockCode")))


def canonical_descriptions(lines: DataFrame) -> DataFrame:
    """Most frequent description per upper-cased code.

    Expects filled descriptions and upper-cased codes.  Ties go to the smallest
    text in code-point order.  Returns ``StockCode, description, variants,
    rows``.

    Runs as two aggregations: rows per (code, description), pre-aggregated on
    the map side so that a hot code costs one row per task, then a small
    aggregation per code over those counts.
    """
    counts = lines.groupBy("StockCode", "Description").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("StockCode").agg(
        F.min_by("Description", F.struct(F.negative(F.col("n")), F.col("Description"))).alias("description"),
        F.count(F.lit(1)).alias("variants"),
        F.sum("n").alias("rows"),
    )


def descriptions_by_day(lines: DataFrame) -> DataFrame:
    """The description each code carries on every landing day on which it has
    rows: the most frequent one of all rows landed so far.

    Expects filled descriptions and upper-cased codes; returns ``StockCode,
    landed_date, description``.  Counts only grow, so a day's winner is the
    highest running count of any day up to then.  Ties go to the smallest text.
    """
    daily = lines.groupBy("StockCode", "Description", "landed_date").agg(F.count(F.lit(1)).alias("n"))
    count = F.sum("n").over(Window.partitionBy("StockCode", "Description").orderBy("landed_date"))
    best = F.min(F.struct(F.negative("count"), "Description")).over(Window.partitionBy("StockCode").orderBy("landed_date"))
    return (daily.withColumn("count", count).withColumn("best", best).groupBy("StockCode", "landed_date")
            .agg(F.first("best.Description").alias("description")))


def product_dimension(lines: DataFrame) -> DataFrame:
    """Product dimension with its history: one row per code and unbroken period
    with one description.

    ``version`` numbers a code's periods in time order.  ``valid_from`` is the
    first landing day of a period and ``valid_to`` the first day of the next one,
    null for the current period.  Input as for ``descriptions_by_day``.
    """
    by_day = Window.partitionBy("StockCode").orderBy("landed_date")
    changes = (descriptions_by_day(lines).withColumn("before", F.lag("description").over(by_day))
               .filter(~F.col("before").eqNullSafe(F.col("description"))))
    return changes.select("StockCode", F.row_number().over(by_day).cast("int").alias("version"), "description",
                          F.col("landed_date").alias("valid_from"), F.lead("landed_date").over(by_day).alias("valid_to"))


def apply_canonical_descriptions(lines: DataFrame, lookup: DataFrame) -> DataFrame:
    """Replace each line's description by its code's canonical one.

    A left join keeps the row count.  The lookup has one row per code, so
    adaptive execution broadcasts it when its measured size is small and
    falls back to a skew-aware sort-merge join when it is not.
    """
    canon = lookup.select(F.col("StockCode"), F.col("description").alias("_canonical"))
    joined = lines.join(canon, on="StockCode", how="left")
    return joined.withColumn("Description", F.coalesce(F.col("_canonical"), F.col("Description"))) \
        .drop("_canonical")


def standardize_lines(raw: DataFrame) -> DataFrame:
    """Row-wise cleaning without the description vote: defaults, types,
    line totals and upper-case codes."""
    return raw.transform(fill_defaults).transform(with_line_total).transform(normalize_codes)


def clean_invoices(raw: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Clean landed lines into the published line table.

    One output row per input row.  ``lookup`` defaults to the canonical
    descriptions of ``raw`` itself; a daily load passes the lookup of all rows
    landed so far.
    """
    std = standardize_lines(raw)
    if lookup is None:
        lookup = canonical_descriptions(std)
    return apply_canonical_descriptions(std, lookup).select(*CLEAN_COLUMNS)


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Remove the anonymous buyer's lines."""
    return lines.filter(F.col("CustomerID") != F.lit(ANONYMOUS_CUSTOMER))


def drop_defects(lines: DataFrame) -> DataFrame:
    """Remove refund lines priced at zero, the known defect rows."""
    return lines.filter(~((F.col("Quantity") < 0) & (F.col("UnitPrice") == 0)))
