"""Daily demand series and their features.

A series is one row per day with sales, optionally per key (country,
product).  Every operator takes ``keys``; with ``keys=()`` there is one
series.  Windows are partitioned by the keys and ordered by day, and only
ever run on already aggregated daily rows, whose count per series is bounded
by the number of days in the data.  Lags and moving averages count rows
(days with sales), not calendar days.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailspark.operators.filters import adjustment_flags

# Lags of the demand feature table: column -> rows.
DEFAULT_LAGS = {"total_unique_item": 6, "refund_sales": 12, "free_qty": 16, "total_sales": 6}


def _series_window(keys):
    return Window.partitionBy(*keys).orderBy("day") if keys else Window.orderBy("day")


def daily_demand(lines: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Gross daily units, distinct items and sales (absolute values)."""
    return lines.groupBy(*keys, F.to_date("InvoiceDate").alias("day")).agg(
        F.sum(F.abs("Quantity")).alias("all_qty"),
        F.count_distinct("StockCode").alias("total_unique_item"),
        F.sum(F.abs("total_spend")).alias("all_sales"),
    )


def daily_adjustments(lines: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Signed daily sums of refunds, discounts and free units, one row per day
    with any negative-quantity line."""
    flags = adjustment_flags()
    neg = lines.filter(F.col("Quantity") < 0)
    return neg.groupBy(*keys, F.to_date("InvoiceDate").alias("day")).agg(
        F.sum(F.when(flags["is_refund"], F.col("total_spend")).otherwise(0.0)).alias("refund_sales"),
        F.sum(F.when(flags["is_refund"], F.col("Quantity")).otherwise(0)).alias("refund_qty"),
        F.sum(F.when(flags["is_discount"], F.col("total_spend")).otherwise(0.0)).alias("discount_sales"),
        F.sum(F.when(flags["is_free"], F.col("Quantity")).otherwise(0)).alias("free_qty"),
    )


def net_demand(daily: DataFrame, adjustments: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Gross demand joined with adjustments (0 when none) into net totals.

    Adjustments are negative, so adding them offsets the absolute gross
    values."""
    j = daily.join(adjustments, [*keys, "day"], "left").fillna(
        0, subset=["refund_sales", "refund_qty", "discount_sales", "free_qty"])
    return j.select(
        *keys, "day", "all_qty", "total_unique_item", "all_sales",
        "refund_sales", "refund_qty", "discount_sales", "free_qty",
        (F.col("all_sales") + F.col("refund_sales") + F.col("discount_sales")).alias("total_sales"),
        (F.col("all_qty") + F.col("refund_qty") + F.col("free_qty")).alias("total_qty"),
    )


def calendar_features(series: DataFrame) -> DataFrame:
    """Weekday (Monday = 0), English day name, month, year and day of month."""
    d = F.col("day")
    return series.withColumns({
        "dayofweek": F.weekday(d).cast("int"),
        "day_name": F.date_format(d, "EEEE"),
        "month": F.month(d).cast("int"),
        "year": F.year(d).cast("int"),
        "dayofmonth": F.dayofmonth(d).cast("int"),
    })


def flag_holidays(series: DataFrame, holidays: DataFrame, country: str = "GB") -> DataFrame:
    """``is_holiday`` 1 when the day has at least one holiday of ``country``.

    Holiday dates are made distinct first, so a day with two holidays stays
    one row.
    """
    days = holidays.filter(F.col("country_code") == F.lit(country)) \
        .select(F.col("day").alias("_hday")).distinct()
    j = series.join(days, series["day"] == days["_hday"], "left")
    return j.withColumn("is_holiday", F.when(F.col("_hday").isNotNull(), 1).otherwise(0).cast("int")) \
        .drop("_hday")


def segment_traffic(lines: DataFrame, segments: DataFrame, clusters: list[int]) -> DataFrame:
    """Distinct invoices per (day, segment), zero-filled for every day that
    has any line and every listed segment.  Lines of customers without a
    segment are dropped from the counts.

    Lines shrink to distinct invoices before the join, so a customer number that
    many lines share, such as the anonymous one, does not weigh on a task.
    """
    day = F.to_date("InvoiceDate").alias("day")
    invoices = lines.select(day, "CustomerID", "InvoiceNo").distinct()
    counts = invoices.join(segments.select("CustomerID", "cluster"), "CustomerID", "inner") \
        .groupBy("day", "cluster").agg(F.count_distinct("InvoiceNo").alias("invoices"))
    grid = lines.select(day).distinct() \
        .select("day", F.explode(F.array(*[F.lit(int(c)) for c in clusters])).alias("cluster"))
    return grid.join(counts, ["day", "cluster"], "left") \
        .select("day", F.col("cluster").cast("int").alias("cluster"),
                F.coalesce(F.col("invoices"), F.lit(0)).cast("long").alias("invoices"))


def traffic_columns(traffic: DataFrame, clusters: list[int]) -> DataFrame:
    """Wide form of segment traffic: one ``cluster_<c>`` column per segment."""
    wide = traffic.groupBy("day").pivot("cluster", list(clusters)).agg(F.sum("invoices"))
    return wide.select("day", *[F.coalesce(F.col(str(c)), F.lit(0)).cast("long").alias(f"cluster_{c}")
                                for c in clusters])


def with_lags(series: DataFrame, lags: dict[str, int] | None = None,
              keys: tuple[str, ...] = (), densify: bool = False) -> DataFrame:
    """``lag_<col>_<n>``: the value ``n`` rows earlier in the same series.

    With ``densify``, the value ``n`` calendar days earlier: 0 for a day without
    sales, null before the first day of the series."""
    lags = DEFAULT_LAGS if lags is None else lags
    w = _series_window(keys)
    if densify:
        number = F.unix_date("day")
        by_day = Window.partitionBy(*keys).orderBy(number)
        first = F.min(number).over(Window.partitionBy(*keys))
        return series.withColumns({f"lag_{c}_{n}": F.when(number - n >= first, F.coalesce(
            F.max(c).over(by_day.rangeBetween(-n, -n)), F.lit(0))) for c, n in lags.items()})
    return series.withColumns({f"lag_{c}_{n}": F.lag(c, n).over(w) for c, n in lags.items()})


def lagged_sma(series: DataFrame, col: str = "total_qty", n: int = 7,
               keys: tuple[str, ...] = ()) -> DataFrame:
    """Mean of ``col`` over rows ``t-2n+1 .. t-n`` (partial windows allowed)."""
    w = _series_window(keys).rowsBetween(-(2 * n - 1), -n)
    return series.withColumn(f"sma_{col}_{n}", F.avg(F.col(col).cast("double")).over(w))


def acf(series: DataFrame, col: str = "total_sales", max_lag: int = 30,
        keys: tuple[str, ...] = ()) -> DataFrame:
    """Autocorrelation for lags 0..max_lag with the whole-series mean:
    ``sum_{t>=k} (x_t - m)(x_{t-k} - m) / sum_t (x_t - m)^2``.

    Each row is paired with the row ``k`` positions earlier by an equi-join
    on (keys, position), so the work is ``(max_lag + 1)`` rows per day.
    """
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    x = F.col(col).cast("double")
    centred = series.select(
        *keys, (F.row_number().over(_series_window(keys)) - 1).alias("_t"),
        (x - F.avg(x).over(whole)).alias("_d"))
    shifted = centred.select(
        *keys, F.col("_d").alias("_dk"),
        F.explode(F.sequence(F.lit(0), F.lit(max_lag))).alias("lag"),
        F.col("_t").alias("_tk"))
    shifted = shifted.withColumn("_t", F.col("_tk") + F.col("lag"))
    pairs = centred.join(shifted, [*keys, "_t"], "inner")
    num = pairs.groupBy(*keys, "lag").agg(F.sum(F.col("_d") * F.col("_dk")).alias("_num"))
    if keys:
        den = centred.groupBy(*keys).agg(F.sum(F.col("_d") * F.col("_d")).alias("_den"))
        num = num.join(den, list(keys), "inner")
        den_col = F.col("_den")
    else:
        den_col = centred.agg(F.sum(F.col("_d") * F.col("_d"))).scalar()
    return num.select(*keys, F.col("lag").cast("int").alias("lag"), (F.col("_num") / den_col).alias("acf"))


def spectrum(series: DataFrame, col: str = "total_sales", keys: tuple[str, ...] = ()) -> DataFrame:
    """Unnormalised DFT magnitudes at ``j / n`` for j = 0..n//2, no detrending.

    Each series (bounded by the number of days) is transformed with an FFT
    inside one task; series are spread over tasks by their keys.
    """
    key_fields = [f for f in series.schema.fields if f.name in keys]
    out_schema = T.StructType(key_fields + [
        T.StructField("j", T.IntegerType()), T.StructField("frequency", T.DoubleType()),
        T.StructField("amplitude", T.DoubleType())])

    def transform(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("day")
        x = pdf[col].astype("float64").to_numpy()
        n = len(x)
        amp = np.abs(np.fft.rfft(x)) if n else np.array([])
        j = np.arange(len(amp))
        out = pd.DataFrame({"j": j.astype("int32"), "frequency": j / n if n else j * 0.0,
                            "amplitude": amp})
        for k in keys:
            out.insert(len(out.columns) - 3, k, pdf[k].iloc[0])
        return out[[f.name for f in out_schema.fields]]

    data = series.select(*keys, "day", F.col(col).cast("double").alias(col))
    if keys:
        return data.groupBy(*keys).applyInPandas(transform, out_schema)
    return data.withColumn("_series", F.lit(0)).groupBy("_series").applyInPandas(transform, out_schema)


def dominant_cycles(spec: DataFrame, n: int = 10, keys: tuple[str, ...] = ()) -> DataFrame:
    """The ``n`` largest amplitudes per series with ``period = 1/frequency``
    (NULL for the zero-frequency bin)."""
    w = (Window.partitionBy(*keys) if keys else Window.partitionBy()).orderBy(
        F.col("amplitude").desc(), F.col("j").asc())
    ranked = spec.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= n)
    return ranked.select(*keys, "rank", "j", "amplitude",
                         F.try_divide(F.lit(1.0), F.col("frequency")).alias("period"))


def decompose(series: DataFrame, col: str = "total_sales", keys: tuple[str, ...] = ()) -> DataFrame:
    """Each series split into trend, weekly season and remainder.

    Days without a row count as 0.  The trend is the mean of the seven days around a
    day, null at both ends; the season is the weekday's mean distance from the trend,
    shifted so that a week adds up to 0.  Series of less than two weeks are left out.
    """
    whole, by_day = Window.partitionBy(*keys), Window.partitionBy(*keys).orderBy("day")
    gap = F.sequence("day", F.coalesce(F.date_sub(F.lead("day").over(by_day), 1), F.col("day")))
    days = series.select(*keys, F.col(col).alias("_value"), gap.alias("_days")).select(*keys, "_value", F.posexplode("_days").alias("_gap", "day"))
    days = days.withColumn("sales", F.when(F.col("_gap") == 0, F.col("_value")).otherwise(0.0))
    week = by_day.rowsBetween(-3, 3)
    trend = days.withColumns({
        "trend": F.when(F.count("sales").over(week) == 7, F.avg("sales").over(week)), "_n": F.count("day").over(whole)})
    weekday = Window.partitionBy(*keys, F.weekday("day"))
    season = trend.filter("_n >= 14").withColumns({"_mean": F.avg(F.col("sales") - F.col("trend")).over(weekday), "_same": F.count("day").over(weekday)})
    season = season.withColumn("seasonal", F.col("_mean") - F.sum(F.col("_mean") / F.col("_same")).over(whole) / 7)
    rest = F.col("sales") - F.col("trend") - F.col("seasonal")
    return season.select(*keys, "day", *[F.round(c, 3).alias(c) for c in ("sales", "trend", "seasonal")], F.round(rest, 3).alias("residual"))


def chronological_split(series: DataFrame, train: float = 0.8, keys: tuple[str, ...] = ()) -> DataFrame:
    """The first ``floor(train * n)`` rows of each series are 'train', the rest 'test'."""
    w = _series_window(keys)
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    pos = F.row_number().over(w)
    n = F.count(F.lit(1)).over(whole)
    return series.withColumn(
        "split", F.when(pos <= F.floor(F.lit(train) * n), "train").otherwise("test"))


def expanding_folds(series: DataFrame, splits: int = 5, keys: tuple[str, ...] = ()) -> DataFrame:
    """Time-series folds: test blocks of ``n // (splits + 1)`` rows ending at
    the last row, each training on all earlier rows.  One row per (fold, day)
    used, with its role."""
    w = _series_window(keys)
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    pos = series.select(*keys, "day", (F.row_number().over(w) - 1).alias("_t"),
                        F.count(F.lit(1)).over(whole).alias("_n"))
    size = F.floor(F.col("_n") / F.lit(splits + 1))
    folds = pos.select(*keys, "day", "_t", size.alias("_size"), "_n",
                       F.explode(F.sequence(F.lit(1), F.lit(splits))).alias("fold"))
    start = F.col("_n") - (F.lit(splits) - F.col("fold") + 1) * F.col("_size")
    end = F.col("_n") - (F.lit(splits) - F.col("fold")) * F.col("_size")
    role = F.when((F.col("_t") >= start) & (F.col("_t") < end), "test") \
        .when(F.col("_t") < start, "train")
    return folds.select(*keys, F.col("fold").cast("int").alias("fold"), "day", role.alias("role")) \
        .filter(F.col("role").isNotNull())


def regression_metrics(df: DataFrame, y: str = "y", pred: str = "pred",
                       keys: tuple[str, ...] = ("series",)) -> DataFrame:
    """R squared, RMSE, MAE and MAPE (fraction, denominator at least 1e-12) per series."""
    err = F.col(y) - F.col(pred)
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    centred = df.withColumn("_ybar", F.avg(y).over(whole))
    return centred.groupBy(*keys).agg(
        (F.lit(1.0) - F.try_divide(F.sum(err * err), F.sum(F.pow(F.col(y) - F.col("_ybar"), 2)))).alias("r2"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(F.abs(err)).alias("mae"),
        F.avg(F.abs(err) / F.greatest(F.abs(F.col(y)), F.lit(1e-12))).alias("mape"),
    )


def mean_baseline(split: DataFrame, target: str = "total_qty", keys: tuple[str, ...] = ()) -> DataFrame:
    """Constant forecast: each series' training mean, scored on its test rows."""
    whole = Window.partitionBy(*keys) if keys else Window.partitionBy()
    train_mean = F.avg(F.when(F.col("split") == "train", F.col(target).cast("double"))).over(whole)
    scored = split.withColumn("_pred", train_mean) \
        .filter((F.col("split") == "test") & F.col("_pred").isNotNull()) \
        .select(*keys, F.col(target).cast("double").alias("_y"), "_pred")
    return regression_metrics(scored, "_y", "_pred", keys)


def minmax_scale(df: DataFrame, cols: list[str], id_col: str = "day") -> DataFrame:
    """Long form ``(id, column, value)`` with each column scaled to [0, 1] by
    its min and max; a constant column gives 0; NULLs stay NULL.

    The table is unpivoted first, so each column's min and max come from a
    window partitioned by column name.
    """
    long = df.select(id_col, *[F.col(c).cast("double").alias(c) for c in cols]) \
        .unpivot(id_col, cols, "column", "_x")
    w = Window.partitionBy("column")
    lo, hi = F.min("_x").over(w), F.max("_x").over(w)
    value = F.when(F.col("_x").isNull(), F.lit(None).cast("double")) \
        .when(hi == lo, F.lit(0.0)).otherwise((F.col("_x") - lo) / (hi - lo))
    return long.select(id_col, "column", value.alias("value"))
