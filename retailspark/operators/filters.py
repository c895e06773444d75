"""Row filters used before modelling: outlier fences, z-scores, merchandise
and adjustment classes.

Statistics are a few numbers that the filter uses as constants, without a join.
The quartiles are computed when a fence filter is built, so give it lines that are
stored or cheap to read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from retailspark.operators.quantiles import exact_quantiles
from retailspark.schema import ANONYMOUS_CUSTOMER, NON_MERCHANDISE_CODES


def _with_stats(df: DataFrame, stats) -> DataFrame:
    """Attach a one-row statistics struct to every row as ``_st``.

    The scalar subquery appears once in the plan, however many of its fields
    the caller uses; Spark runs it once and treats it as a constant.
    """
    return df.withColumn("_st", stats.scalar())


def iqr_filter(df: DataFrame, col: str = "total_spend", k: float = 1.5) -> DataFrame:
    """Rows strictly inside ``(p25 - k*IQR, p75 + k*IQR)``; quartiles are
    interpolated; rows on a fence are dropped; zero spread keeps every row, and a
    column without values none."""
    p25, p75 = exact_quantiles(df, [col], [0.25, 0.75])[col]
    if p25 is None:
        return df.filter(F.lit(False))
    reach = k * (p75 - p25)
    return df.filter(F.lit(reach == 0) | ((F.col(col) > p25 - reach) & (F.col(col) < p75 + reach)))


def zscore_filter(df: DataFrame, col: str = "total_spend", limit: float = 3.0) -> DataFrame:
    """Rows with ``|x - mean| / population sd < limit``; zero deviation keeps all."""
    stats = df.agg(F.struct(F.avg(col).alias("m"), F.stddev_pop(col).alias("s")))
    m, s = F.col("_st.m"), F.col("_st.s")
    z = F.abs(F.col(col) - m) / s
    return _with_stats(df, stats).filter((s == 0) | (z < F.lit(limit))).drop("_st")


def merchandise_only(lines: DataFrame, codes: list[str] | None = None) -> DataFrame:
    """Product lines of identified customers: no non-product codes and no
    negative spend."""
    codes = NON_MERCHANDISE_CODES if codes is None else codes
    return lines.filter(
        (F.col("CustomerID") != F.lit(ANONYMOUS_CUSTOMER))
        & ~F.col("StockCode").isin(codes)
        & (F.col("total_spend") >= 0))


def adjustment_flags() -> dict:
    """Refund, discount and free flags of a line; all false unless Quantity < 0."""
    neg = F.col("Quantity") < 0
    is_discount_text = F.col("Description") == F.lit("Discount")
    return {
        "is_refund": neg & (F.col("UnitPrice") > 0) & ~is_discount_text,
        "is_discount": neg & is_discount_text,
        "is_free": neg & (F.col("UnitPrice") == 0),
    }


def classify_adjustments(lines: DataFrame) -> DataFrame:
    """Every line with the three adjustment flags."""
    return lines.withColumns({k: F.coalesce(v, F.lit(False)) for k, v in adjustment_flags().items()})
