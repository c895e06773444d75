"""Profiling and sales reports over raw or cleaned invoice lines.

Every report is one aggregation (pre-aggregated on the map side) followed,
for rankings, by a top-n that Spark runs as a per-partition top-n merged in
one small step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from retailspark.operators.quantiles import exact_quantiles
from retailspark.schema import ANONYMOUS_CUSTOMER, NON_PRODUCT_CODES

GRAINS = ("hour", "day", "week", "month")


def null_profile(df: DataFrame) -> DataFrame:
    """Null count, type name and row count of every column."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(df.columns)]
    wide = df.agg(*aggs)
    entries = [
        F.struct(F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"),
                 F.col(f"_n{i}").alias("nulls"), F.col("_rows").alias("rows"))
        for i, f in enumerate(df.schema.fields)
    ]
    return wide.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample deviation, min, interpolated quartiles and max of
    each column, one row per column."""
    quartiles = exact_quantiles(df, cols, [0.25, 0.5, 0.75])
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"), F.avg(x).alias(f"m{i}"), F.stddev_samp(x).alias(f"s{i}"),
            F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}"),
        ]
    wide = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column"), F.col(f"n{i}").alias("count"), F.col(f"m{i}").alias("mean"),
            F.col(f"s{i}").alias("stddev"), F.col(f"lo{i}").alias("min"),
            *[F.lit(q).cast("double").alias(name) for q, name in zip(quartiles[c], ["p25", "median", "p75"])],
            F.col(f"hi{i}").alias("max"))
        for i, c in enumerate(cols)
    ]
    return wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")


def sales_by_hour(lines: DataFrame, country: str | None = None) -> DataFrame:
    """Lines, invoices and signed spend per hour of day, optionally for one country."""
    if country is not None:
        lines = lines.filter(F.col("Country") == F.lit(country))
    return lines.groupBy(F.hour("InvoiceDate").cast("int").alias("hour")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
        F.sum("total_spend").alias("spend"),
    )


def sales_over_time(lines: DataFrame, grain: str = "day") -> DataFrame:
    """Signed spend, lines and invoices per time bucket (weeks start Monday)."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}")
    bucket = F.date_trunc(grain, F.col("InvoiceDate")).cast("timestamp_ntz")
    return lines.groupBy(bucket.alias("bucket")).agg(
        F.sum("total_spend").alias("spend"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
    )


def _ranked(df: DataFrame, order: list[Column], n: int) -> DataFrame:
    """The first ``n`` rows in ``order`` numbered from 1.

    ``orderBy().limit()`` runs as a per-partition top-n; the numbering
    window then sees at most ``n`` rows.
    """
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_products(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` descriptions with the highest signed spend."""
    spend = lines.groupBy("Description").agg(F.sum("total_spend").alias("spend"))
    return _ranked(spend, [F.col("spend").desc(), F.col("Description").asc()], n) \
        .select("rank", "Description", "spend")


def top_countries(lines: DataFrame, by: str = "spend", n: int = 20) -> DataFrame:
    """The ``n`` countries by signed spend or by line count; both measures returned."""
    if by not in ("spend", "lines"):
        raise ValueError("by must be 'spend' or 'lines'")
    per = lines.groupBy("Country").agg(
        F.sum("total_spend").alias("spend"), F.count(F.lit(1)).alias("lines"))
    return _ranked(per, [F.col(by).desc(), F.col("Country").asc()], n) \
        .select("rank", "Country", "spend", "lines")


def rarest_values(df: DataFrame, col: str = "Description", n: int = 20) -> DataFrame:
    """The ``n`` least frequent values of a column."""
    counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("lines"))
    return _ranked(counts, [F.col("lines").asc(), F.col(col).asc()], n).select("rank", col, "lines")


def code_length_counts(raw: DataFrame, max_len: int = 5) -> DataFrame:
    """Lines and distinct descriptions of every stock code shorter than
    ``max_len`` characters after upper-casing and trimming."""
    code = F.upper(F.trim(F.col("StockCode")))
    return raw.select(code.alias("StockCode"), "Description") \
        .filter(F.length("StockCode") < max_len) \
        .groupBy("StockCode").agg(
            F.count(F.lit(1)).alias("lines"),
            F.count_distinct("Description").alias("descriptions"))


def descriptions_per_code(raw: DataFrame) -> DataFrame:
    """Frequency table of how many distinct descriptions a code carries."""
    per_code = raw.groupBy(F.upper("StockCode").alias("code")).agg(
        F.count_distinct("Description").alias("descriptions"))
    return per_code.groupBy("descriptions").agg(F.count(F.lit(1)).alias("codes"))


def monthly_growth(lines: DataFrame) -> DataFrame:
    """Month-on-month growth of signed sales per country and overall.

    One rollup pass gives the per-country and the all-country monthly sums
    (``Country`` NULL).  Growth compares with the same series' immediately
    preceding calendar month and is NULL without one or when it is 0.
    """
    month = F.trunc(F.col("InvoiceDate").cast("date"), "month")
    sums = lines.select(month.alias("month"), "Country", "total_spend") \
        .rollup("month", "Country").agg(F.sum("total_spend").alias("sales")) \
        .filter(F.col("month").isNotNull())
    w = Window.partitionBy("Country").orderBy("month")
    prev_month = F.lag("month").over(w)
    prev_sales = F.lag("sales").over(w)
    growth = F.when(prev_month == F.add_months(F.col("month"), -1),
                    F.try_divide(F.col("sales") - prev_sales, prev_sales))
    return sums.select("Country", "month", "sales", growth.alias("growth"))


def _over_places(rows: DataFrame, by_code: bool) -> DataFrame:
    """Every row for its month and country, for one of them and for neither; null
    means all.  ``level`` tells the subtotals apart."""
    places = [F.struct(F.lit(4 * by_code + i).alias("level"),
                       (F.col("month") if i & 1 else F.lit(None).cast("date")).alias("month"),
                       (F.col("Country") if i & 2 else F.lit(None).cast("string")).alias("Country")) for i in range(4)]
    code = F.col("StockCode") if by_code else F.lit(None).cast("string").alias("StockCode")
    rest = [c for c in rows.columns if c not in ("month", "Country", "StockCode")]
    return rows.select(F.explode(F.array(*places)).alias("_p"), code, *rest).select("_p.*", "StockCode", *rest)


def _distinct_per_place(lines: DataFrame, who: str) -> DataFrame:
    """Distinct values of ``who`` in every subtotal.

    Rows that can repeat a value meet in one task before they are spread over the
    subtotals, so that only counts are shuffled after that.
    """
    known = lines.filter(F.col(who).isNotNull())
    by_code = known.select("month", "Country", "StockCode", who).repartition("StockCode", who)
    # Without the code a large customer's lines are few distinct rows.
    overall = known.select("month", "Country", who).distinct().repartition(who)
    return (_over_places(by_code, True).distinct().unionByName(_over_places(overall, False).distinct())
            .groupBy("level", "month", "Country", "StockCode").agg(F.count("*").alias("n")))


def dashboard_cube(lines: DataFrame) -> DataFrame:
    """Sales by month, country and product with every subtotal; null means all.

    ``lines`` are read several times.  ``customers`` leaves out the anonymous
    buyer.  ``growth`` compares ``sales`` with the calendar month before, and is
    null without one, when that was 0, and for rows over all months.
    """
    dims = ["month", "Country", "StockCode"]
    lines = lines.withColumns({"month": F.trunc(F.col("InvoiceDate").cast("date"), "month"),
                               "CustomerID": F.when(F.col("CustomerID") != ANONYMOUS_CUSTOMER, F.col("CustomerID"))})
    cells = lines.groupBy(*dims).agg(F.sum("total_spend").alias("spend"), F.sum("Quantity").alias("units"))
    parts = [_over_places(cells, True), _over_places(cells, False),
             _distinct_per_place(lines, "InvoiceNo").withColumnRenamed("n", "invoices"),
             _distinct_per_place(lines, "CustomerID").withColumnRenamed("n", "customers")]
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    totals = every.groupBy("level", *dims).agg(
        F.round(F.sum("spend"), 3).alias("sales"), F.sum("units").alias("units"),
        F.sum("invoices").alias("invoices"), F.coalesce(F.sum("customers"), F.lit(0)).cast("long").alias("customers"))
    series = Window.partitionBy("Country", "StockCode").orderBy("month")
    before = F.lag("sales").over(series)
    growth = F.when(F.lag("month").over(series) == F.add_months("month", -1), F.try_divide(F.col("sales") - before, before))
    return totals.filter("invoices > 0").select(*dims, "sales", "units", "invoices", "customers", growth.alias("growth"))


# Rule names of the line audit, in reporting order.
AUDIT_RULES = ["null_description", "null_customer", "negative_price", "negative_quantity",
               "huge_quantity", "huge_price", "non_product_code", "odd_description"]

# Description fragments that mark a stock note rather than a product.
ODD_DESCRIPTION_MARKS = ["?", "damaged", "lost", "check"]


def audit_lines(raw: DataFrame, huge_quantity: int = 60000, huge_price: float = 30000.0) -> DataFrame:
    """Raw lines that break at least one audit rule, with the names of every
    rule broken, in rule order."""
    desc = F.lower(F.col("Description"))
    odd = F.lit(False)
    for mark in ODD_DESCRIPTION_MARKS:
        odd = odd | F.coalesce(desc.contains(mark), F.lit(False))
    tests = {
        "null_description": F.col("Description").isNull(),
        "null_customer": F.col("CustomerID").isNull(),
        "negative_price": F.col("UnitPrice") < 0,
        "negative_quantity": F.col("Quantity") < 0,
        "huge_quantity": F.abs(F.col("Quantity")) >= huge_quantity,
        "huge_price": F.col("UnitPrice") >= huge_price,
        "non_product_code": F.upper(F.col("StockCode")).isin(NON_PRODUCT_CODES),
        "odd_description": odd,
    }
    broken = {name: F.coalesce(tests[name], F.lit(False)) for name in AUDIT_RULES}
    any_broken = broken[AUDIT_RULES[0]]
    for name in AUDIT_RULES[1:]:
        any_broken = any_broken | broken[name]
    # Plain boolean filter and array concatenation, no lambdas, so the whole
    # projection stays in generated code; the list is built only for flagged rows.
    empty = F.array().cast("array<string>")
    rules = F.concat(*[F.when(broken[name], F.array(F.lit(name))).otherwise(empty) for name in AUDIT_RULES])
    return raw.filter(any_broken).withColumn("rules", rules)


def repeated_lines(raw: DataFrame) -> DataFrame:
    """Distinct raw rows occurring more than once, with their copy count.
    Grouping treats NULLs as equal, and counts are pre-aggregated per task,
    so a row repeated a million times costs one partial row per task."""
    cols = raw.columns
    return raw.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)


def late_rows(raw: DataFrame, min_days: int = 2) -> DataFrame:
    """Lines and invoices per landing day and lateness (days from the
    invoice's calendar date to landing), for lateness of ``min_days`` or more."""
    late = F.datediff(F.col("landed_date"), F.to_date("InvoiceDate")).cast("int")
    return raw.select("landed_date", late.alias("days_late"), "InvoiceNo") \
        .filter(F.col("days_late") >= min_days) \
        .groupBy("landed_date", "days_late").agg(
            F.count(F.lit(1)).alias("lines"), F.count_distinct("InvoiceNo").alias("invoices"))
