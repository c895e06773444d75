"""Approximate statistics with stated error bounds, for very large tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailspark.operators.cleaning import customer_key


def approx_distinct_customers_daily(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct identified customers per invoice
    day; ``rsd`` is the relative standard deviation of each estimate."""
    cust = customer_key("CustomerID")
    return raw.filter(cust.isNotNull()) \
        .groupBy(F.to_date("InvoiceDate").alias("day")) \
        .agg(F.approx_count_distinct(cust, rsd).alias("customers"))


def approx_quantiles(df: DataFrame, col: str, qs=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna quantiles: each value's rank is within
    ``n / accuracy`` of the requested rank."""
    arr = F.percentile_approx(F.col(col), F.array(*[F.lit(q) for q in qs]), accuracy)
    row = df.agg(arr.alias("v"))
    return row.select(F.explode(F.arrays_zip(F.array(*[F.lit(float(q)) for q in qs]).alias("q"),
                                             F.col("v").alias("value"))).alias("z")) \
        .select(F.col("z.q").alias("q"), F.col("z.value").alias("value"))


def top_codes_by_lines(lines: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` codes with the most lines.

    Per-code counts are exact and cheap: the aggregation keeps one counter
    per code per task, so the result has no estimation error at all.
    """
    counts = lines.groupBy("StockCode").agg(F.count(F.lit(1)).alias("lines"))
    order = [F.col("lines").desc(), F.col("StockCode").asc()]
    top = counts.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "StockCode", "lines")
