"""Customer profile: recency, frequency, monetary value and behaviour features.

Inputs are cleaned lines without the anonymous buyer.  Per-customer results
come from aggregations, which Spark pre-aggregates on the map side, so a
customer holding a large share of all rows costs one partial row per task.

Ordered features (gaps between a customer's successive invoices) need a
sequence per customer.  A window partitioned by customer alone would sort a
heavy customer's whole history in one task, so the sequence is split by
calendar day: invoices are ordered within (customer, day) groups, and a
small per-(customer, day) summary, whose size per customer is bounded by the
number of days in the data, carries the last invoice of each earlier day.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailspark.functions.expressions import (
    MICROS, mean_half_up, micro_units, round_half_up, whole_days_between,
)
from retailspark.schema import PROFILE_FEATURES


def invoice_headers(lines: DataFrame) -> DataFrame:
    """One row per invoice: the earliest line's time and customer (ties to the
    smallest customer), the number of lines and the signed spend.

    Two hash aggregations: per (invoice, time) the smallest customer, then per
    invoice the customer at the earliest time, which is unique after the
    first step, so no sort-based aggregation is needed.
    """
    per_time = lines.groupBy("InvoiceNo", "InvoiceDate").agg(
        F.min("CustomerID").alias("_c"),
        F.count(F.lit(1)).alias("_n"),
        F.sum("total_spend").alias("_s"),
    )
    return per_time.groupBy("InvoiceNo").agg(
        F.min("InvoiceDate").alias("InvoiceDate"),
        F.min_by("_c", "InvoiceDate").alias("CustomerID"),
        F.sum("_n").alias("lines"),
        F.sum("_s").alias("spend"),
    ).select("InvoiceNo", "InvoiceDate", "CustomerID", "lines", "spend")


def _sequenced_headers(headers: DataFrame) -> DataFrame:
    """Headers with ``seq``, ``gap_days`` and ``prev_gap`` in (InvoiceDate,
    InvoiceNo) order per customer, computed without a per-customer sort."""
    h = headers.select("CustomerID", "InvoiceNo", "InvoiceDate") \
        .withColumn("_day", F.to_date("InvoiceDate"))
    in_day = Window.partitionBy("CustomerID", "_day").orderBy("InvoiceDate", "InvoiceNo")
    h = h.withColumns({
        "_pos": F.row_number().over(in_day),
        "_prev_in_day": F.lag("InvoiceDate").over(in_day),
    })
    # One row per (customer, day): header count, last time and the time before it.
    # The day's last header has the largest in-day position, so ``max_by`` on
    # that integer keeps the aggregation hash-based.
    days = h.groupBy("CustomerID", "_day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.struct(F.max_by("InvoiceDate", "_pos").alias("last"),
                 F.max_by("_prev_in_day", "_pos").alias("second")).alias("_tail"),
    )
    by_day = Window.partitionBy("CustomerID").orderBy("_day")
    days = days.withColumns({
        "_prev_last": F.lag("_tail.last").over(by_day),
        "_seq_base": F.coalesce(
            F.sum("_n").over(by_day.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
    })
    days = days.withColumn(
        "_day_last_gap",
        whole_days_between(F.col("_tail.last"), F.coalesce(F.col("_tail.second"), F.col("_prev_last"))),
    ).withColumn("_prev_day_last_gap", F.lag("_day_last_gap").over(by_day))
    days = days.select("CustomerID", "_day", "_prev_last", "_seq_base", "_prev_day_last_gap")

    seq = h.join(days, on=["CustomerID", "_day"], how="inner")
    seq = seq.withColumns({
        "seq": (F.col("_seq_base") + F.col("_pos")).cast("int"),
        "gap_days": whole_days_between(
            F.col("InvoiceDate"), F.coalesce(F.col("_prev_in_day"), F.col("_prev_last"))),
    })
    seq = seq.withColumn(
        "prev_gap",
        F.when(F.col("_pos") == 1, F.col("_prev_day_last_gap"))
         .otherwise(F.lag("gap_days").over(in_day)),
    )
    return seq.select("CustomerID", "InvoiceNo", "seq", "InvoiceDate", "gap_days", "prev_gap")


def purchase_gaps(lines: DataFrame) -> DataFrame:
    """Whole days between each customer's successive invoices.

    One row per invoice header: ``CustomerID, InvoiceNo, seq, InvoiceDate,
    gap_days``; the first invoice of a customer has no gap.
    """
    return _sequenced_headers(invoice_headers(lines)).drop("prev_gap")


def _latest_header_time(headers: DataFrame):
    """Latest header time of any customer, as a scalar subquery column."""
    return headers.agg(F.max("InvoiceDate")).scalar()


def _recency_from(seq: DataFrame, data_end) -> DataFrame:
    per_customer = seq.groupBy("CustomerID").agg(
        F.struct(F.max_by("gap_days", "seq").alias("gap_days"),
                 F.max_by("InvoiceDate", "seq").alias("InvoiceDate")).alias("_last"),
    )
    return per_customer.select(
        "CustomerID",
        F.coalesce(
            F.col("_last.gap_days"),
            whole_days_between(data_end, F.col("_last.InvoiceDate")),
        ).alias("recency"),
    )


def recency(lines: DataFrame, since_last: bool = False) -> DataFrame:
    """Days between a customer's last two invoices; for a single invoice, days
    from it to the latest invoice of any customer.

    With ``since_last``, days from every customer's last invoice to the latest
    invoice of any customer."""
    headers = invoice_headers(lines)
    if since_last:
        days = whole_days_between(_latest_header_time(headers), F.max("InvoiceDate"))
        return headers.groupBy("CustomerID").agg(days.alias("recency"))
    return _recency_from(_sequenced_headers(headers), _latest_header_time(headers))


def frequency(lines: DataFrame) -> DataFrame:
    """Distinct invoices per customer, cancellations included."""
    return lines.groupBy("CustomerID").agg(F.count_distinct("InvoiceNo").alias("frequency"))


def monetary(lines: DataFrame) -> DataFrame:
    """Signed spend per customer."""
    return lines.groupBy("CustomerID").agg(F.sum("total_spend").alias("monetary"))


def rfm(lines: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    fm = lines.groupBy("CustomerID").agg(
        F.count_distinct("InvoiceNo").alias("frequency"),
        F.sum("total_spend").alias("monetary"),
    )
    return fm.join(recency(lines), "CustomerID", "left") \
        .select("CustomerID", "recency", "frequency", "monetary")


def _tickets(lines: DataFrame) -> DataFrame:
    """One row per (customer, invoice): spend (double and exact millionths),
    units and distinct items."""
    return lines.groupBy("CustomerID", "InvoiceNo").agg(
        F.sum("total_spend").alias("spend"),
        F.sum(micro_units("total_spend")).alias("spend_micros"),
        F.sum("Quantity").alias("units"),
        F.count_distinct("StockCode").alias("items"),
    )


def _ticket_means(tickets: DataFrame) -> DataFrame:
    n = F.count(F.lit(1))
    return tickets.groupBy("CustomerID").agg(
        n.alias("frequency"),
        F.sum("spend").alias("monetary"),
        mean_half_up(F.sum("spend_micros"), n, MICROS).alias("mean_ticket_size"),
        mean_half_up(F.sum("units"), n).alias("mean_quantity"),
        mean_half_up(F.sum("items"), n).alias("mean_unique_item"),
    )


def ticket_features(lines: DataFrame) -> DataFrame:
    """Per customer: mean invoice spend, units and distinct items, rounded
    half up to 2 places.

    Spend is summed in whole millionths, so the means and their rounding do
    not depend on the order in which partitions were added.
    """
    return _ticket_means(_tickets(lines)).select(
        "CustomerID", "mean_ticket_size", "mean_quantity", "mean_unique_item")


def monthly_features(lines: DataFrame, period: str = "month") -> DataFrame:
    """Per customer: mean invoices per month and mean of monthly mean line
    spend, rounded half up to 2 places.  ``period='month'`` merges the same
    month of different years; ``'year_month'`` keeps them apart."""
    if period == "month":
        bucket = F.month("InvoiceDate")
    elif period == "year_month":
        bucket = F.date_trunc("month", "InvoiceDate")
    else:
        raise ValueError(f"unknown period {period!r}")
    months = lines.groupBy("CustomerID", bucket.alias("_m")).agg(
        F.count_distinct("InvoiceNo").alias("invoices"),
        (F.sum(micro_units("total_spend")).cast("decimal(38,0)")
         / F.count(F.lit(1)).cast("decimal(38,0)")).alias("line_mean_micros"),
    )
    return months.groupBy("CustomerID").agg(
        mean_half_up(F.sum("invoices"), F.count(F.lit(1))).alias("freq_per_month"),
        round_half_up(F.avg("line_mean_micros") / F.lit(MICROS)).cast("double").alias("mean_spent_per_month"),
    )


def _interval_from(seq: DataFrame) -> DataFrame:
    change = F.abs(F.col("gap_days") - F.col("prev_gap"))
    return seq.groupBy("CustomerID").agg(mean_half_up(F.sum(change), F.count(change)).alias("_mti"))


def mean_time_interval(lines: DataFrame) -> DataFrame:
    """Mean absolute change between successive gaps, 2 places; the customer's
    recency when fewer than three invoices leave it undefined."""
    headers = invoice_headers(lines)
    seq = _sequenced_headers(headers)
    rec = _recency_from(seq, _latest_header_time(headers))
    ids = lines.groupBy("CustomerID").agg(F.count(F.lit(1)).alias("_n")).select("CustomerID")
    return ids.join(rec, "CustomerID", "left").join(_interval_from(seq), "CustomerID", "left").select(
        "CustomerID",
        F.coalesce(F.col("_mti"), F.col("recency").cast("double")).alias("mean_time_interval"),
    )


def customer_profile(lines: DataFrame, compat_first_time: bool = False) -> DataFrame:
    """The ten-feature profile per customer that segmentation consumes.

    ``compat_first_time=True`` sets ``is_first_time_buyer`` to 0 everywhere,
    as the original job's null test did; by default it is 1 for customers
    with a single invoice.
    """
    headers = invoice_headers(lines)
    seq = _sequenced_headers(headers)
    rec = _recency_from(seq, _latest_header_time(headers))
    # Frequency, monetary value and the ticket means come from one
    # per-(customer, invoice) aggregate.
    base = _ticket_means(_tickets(lines))
    first_time = F.lit(0) if compat_first_time else \
        F.when(F.col("frequency") == 1, F.lit(1)).otherwise(F.lit(0))
    prof = base.join(rec, "CustomerID", "left") \
        .join(_interval_from(seq), "CustomerID", "left") \
        .join(monthly_features(lines), "CustomerID", "left")
    return prof.select(
        "CustomerID", "recency", "frequency", "monetary",
        first_time.cast("int").alias("is_first_time_buyer"),
        F.coalesce(F.col("_mti"), F.col("recency").cast("double")).alias("mean_time_interval"),
        "mean_ticket_size", "mean_quantity", "mean_unique_item",
        "freq_per_month", "mean_spent_per_month",
    )


def churn_bands(profile: DataFrame) -> DataFrame:
    """Band 0-3 by how many sample standard deviations recency lies above
    its mean, with the three cut-offs on every row."""
    stats = profile.agg(F.struct(F.avg("recency").alias("m"), F.stddev_samp("recency").alias("s")))
    withst = profile.withColumn("_st", stats.scalar())
    cuts = [F.col("_st.m") + F.lit(float(i)) * F.col("_st.s") for i in (1, 2, 3)]
    r = F.col("recency")
    band = F.when(r <= cuts[0], 0).when(r <= cuts[1], 1).when(r <= cuts[2], 2).otherwise(3)
    return withst.select(
        "CustomerID", "recency", band.cast("int").alias("band"),
        *[c.cast("double").alias(f"cut{i}") for i, c in enumerate(cuts, start=1)],
    )


def recency_density(profile: DataFrame, points: int = 200) -> DataFrame:
    """Gaussian kernel density of recency on an even grid from min to max,
    Scott bandwidth ``s * n^(-1/5)``.

    Recency values are first counted per distinct value, so the kernel sum
    costs ``points`` rows per distinct value, not per customer.
    """
    stats = profile.agg(F.struct(
        F.count("recency").cast("double").alias("n"), F.stddev_samp("recency").alias("s"),
        F.min("recency").cast("double").alias("lo"), F.max("recency").cast("double").alias("hi"),
    ))
    values = profile.filter(F.col("recency").isNotNull()) \
        .groupBy("recency").agg(F.count(F.lit(1)).alias("c")) \
        .withColumn("_st", stats.scalar())
    n, lo = F.col("_st.n"), F.col("_st.lo")
    h = F.col("_st.s") * F.pow(n, F.lit(-0.2))
    step = (F.col("_st.hi") - lo) / F.lit(float(max(points - 1, 1)))
    grid = values.select(
        "recency", "c", "_st", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    x = lo + F.col("point") * step
    kernel = F.exp(-F.pow((x - F.col("recency")) / h, 2) / 2) / (h * F.lit(math.sqrt(2 * math.pi)))
    return grid.groupBy("point").agg(
        (F.sum(F.col("c") * kernel) / F.first(n)).alias("density"),
        F.first(x).alias("x"),
    ).select(F.col("point").cast("int").alias("point"), "x", "density")


def correlation_matrix(profile: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Pearson correlation of every ordered pair of feature columns, long form.

    One aggregation pass computes all sample covariances and deviations;
    a zero-variance column gives NULL.
    """
    cols = cols or PROFILE_FEATURES
    aggs = []
    for i, x in enumerate(cols):
        aggs.append(F.stddev_samp(F.col(x).cast("double")).alias(f"sd_{i}"))
        for j in range(i, len(cols)):
            aggs.append(F.covar_samp(F.col(x).cast("double"), F.col(cols[j]).cast("double")).alias(f"cv_{i}_{j}"))
    wide = profile.agg(*aggs)
    pairs = []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            a, b = min(i, j), max(i, j)
            den = F.col(f"sd_{i}") * F.col(f"sd_{j}")
            corr = F.when(den > 0, F.try_divide(F.col(f"cv_{a}_{b}"), den))
            pairs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), corr.alias("corr")))
    return wide.select(F.explode(F.array(*pairs)).alias("p")).select("p.x", "p.y", "p.corr")


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Customers grouped by the month of their first purchase, followed month by month.

    One row per cohort and month from its first (``month_number`` 0) to the latest in
    ``lines``: how many of the cohort bought, their share, and what they spent.
    """
    month = F.trunc(F.col("InvoiceDate").cast("date"), "month")
    active = lines.filter(F.col("Quantity") > 0).groupBy("CustomerID", month.alias("month")).agg(F.sum("total_spend").alias("sales"))
    number = F.months_between("month", "cohort").cast("int")
    seen = (active.withColumn("cohort", F.min("month").over(Window.partitionBy("CustomerID")))
            .groupBy("cohort", number.alias("month_number")).agg(F.count("*").alias("customers"), F.sum("sales").alias("sales")))
    # A cohort's months since its start are few, whatever the number of customers.
    sizes = seen.filter("month_number = 0").select("cohort", F.col("customers").alias("cohort_size"))
    latest = seen.agg(F.max(F.add_months("cohort", F.col("month_number")))).scalar()
    grid = sizes.select("*", F.explode(F.sequence(F.lit(0), F.months_between(latest, "cohort").cast("int"))).alias("month_number"))
    customers = F.coalesce("customers", F.lit(0))
    return grid.join(seen, ["cohort", "month_number"], "left").select(
        "cohort", "month_number", "cohort_size", customers.alias("customers"), (customers / F.col("cohort_size")).alias("retention"),
        F.round(F.coalesce("sales", F.lit(0.0)), 3).alias("sales"))
