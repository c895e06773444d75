"""Daily demand jobs over a table folder, with the SQL that states them."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.operators import demand, filters, forecasting
from retailspark.operators.cleaning import drop_defects
from retailspark.plans.cleaning import CLEANED_LINES_CTE, cleaned_lines, stored_lines
from retailspark.plans.reports import TRIMMED_CTE
from retailspark.session import materialize, scratch_path
from retailspark.sources.holidays import read_holidays
from retailspark.sources.tables import read_table

# Segments used where no fitted segmentation is given: customer number mod 4.
DEFAULT_SEGMENTS = 4

_DAILY_SQL = """
dd AS (SELECT CAST(InvoiceDate AS DATE) AS day, CAST(sum(abs(Quantity)) AS BIGINT) AS all_qty,
              count(DISTINCT StockCode) AS total_unique_item, sum(abs(total_spend)) AS all_sales
       FROM {src} GROUP BY 1),
adj AS (SELECT CAST(InvoiceDate AS DATE) AS day,
          sum(CASE WHEN UnitPrice > 0 AND Description <> 'Discount' THEN total_spend ELSE 0 END) AS refund_sales,
          CAST(sum(CASE WHEN UnitPrice > 0 AND Description <> 'Discount' THEN Quantity ELSE 0 END) AS BIGINT) AS refund_qty,
          sum(CASE WHEN Description = 'Discount' THEN total_spend ELSE 0 END) AS discount_sales,
          CAST(sum(CASE WHEN UnitPrice = 0 THEN Quantity ELSE 0 END) AS BIGINT) AS free_qty
        FROM {adj_src} WHERE Quantity < 0 GROUP BY 1),
net AS (SELECT dd.day, all_qty, total_unique_item, all_sales,
          coalesce(refund_sales, 0) AS refund_sales, coalesce(refund_qty, 0) AS refund_qty,
          coalesce(discount_sales, 0) AS discount_sales, coalesce(free_qty, 0) AS free_qty,
          all_sales + coalesce(refund_sales, 0) + coalesce(discount_sales, 0) AS total_sales,
          all_qty + coalesce(refund_qty, 0) + coalesce(free_qty, 0) AS total_qty
        FROM dd LEFT JOIN adj ON dd.day = adj.day),
pos AS (SELECT *, row_number() OVER (ORDER BY day) - 1 AS t, count(*) OVER () AS n FROM net)
"""

NET_CTE = CLEANED_LINES_CTE + "," + _DAILY_SQL.format(src="cleaned", adj_src="cleaned")

DAILY_DEMAND_SQL = f"WITH {NET_CTE} SELECT * FROM dd"
DAILY_ADJUSTMENTS_SQL = f"WITH {NET_CTE} SELECT * FROM adj"
NET_DEMAND_SQL = f"WITH {NET_CTE} SELECT * FROM net"

CALENDAR_FEATURES_SQL = f"""WITH {NET_CTE}
SELECT day, CAST(isodow(day) - 1 AS INTEGER) AS dayofweek, dayname(day) AS day_name,
       CAST(month(day) AS INTEGER) AS month, CAST(year(day) AS INTEGER) AS year,
       CAST(dayofmonth(day) AS INTEGER) AS dayofmonth
FROM net"""

HOLIDAYS_CTE = """
hol_latest AS (SELECT country_code, year, arg_max(body, fetched_at) AS body
               FROM holiday_responses GROUP BY 1, 2),
hol AS (SELECT country_code, CAST(h.date AS DATE) AS day, h.name AS name, h.types AS types
        FROM (SELECT country_code,
                     unnest(from_json(body, '[{"date":"VARCHAR","name":"VARCHAR","types":["VARCHAR"]}]')) AS h
              FROM hol_latest))
"""

READ_HOLIDAYS_SQL = f"WITH {HOLIDAYS_CTE} SELECT * FROM hol"

FLAG_HOLIDAYS_SQL = f"""WITH {NET_CTE}, {HOLIDAYS_CTE}
SELECT day, CAST(CASE WHEN day IN (SELECT day FROM hol WHERE country_code = 'GB') THEN 1 ELSE 0 END AS INTEGER)
       AS is_holiday FROM net"""

SEGMENT_TRAFFIC_SQL = f"""WITH {CLEANED_LINES_CTE},
days AS (SELECT DISTINCT CAST(InvoiceDate AS DATE) AS day FROM cleaned),
cnt AS (SELECT CAST(InvoiceDate AS DATE) AS day, CAST(CustomerID % 4 AS INTEGER) AS cluster,
               count(DISTINCT InvoiceNo) AS invoices
        FROM cleaned WHERE CustomerID <> 0 GROUP BY 1, 2)
SELECT d.day, CAST(c.i AS INTEGER) AS cluster, CAST(coalesce(cnt.invoices, 0) AS BIGINT) AS invoices
FROM days d CROSS JOIN range(4) c(i) LEFT JOIN cnt ON cnt.day = d.day AND cnt.cluster = c.i"""

WITH_LAGS_SQL = f"""WITH {NET_CTE}
SELECT day, lag(total_unique_item, 6) OVER w AS lag_total_unique_item_6,
       lag(refund_sales, 12) OVER w AS lag_refund_sales_12, lag(free_qty, 16) OVER w AS lag_free_qty_16,
       lag(total_sales, 6) OVER w AS lag_total_sales_6
FROM net WINDOW w AS (ORDER BY day)"""

LAGGED_SMA_SQL = f"""WITH {NET_CTE}
SELECT day, avg(total_qty) OVER (ORDER BY day ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) AS sma_total_qty_7
FROM net"""

ACF_SQL = f"""WITH {NET_CTE},
c AS (SELECT t, n, total_sales - avg(total_sales) OVER () AS d FROM pos)
SELECT CAST(k.k AS INTEGER) AS lag, sum(a.d * b.d) / (SELECT sum(d * d) FROM c) AS acf
FROM range(31) k(k) JOIN c a ON a.t >= k.k AND k.k < a.n JOIN c b ON b.t = a.t - k.k
GROUP BY k.k"""

SPECTRUM_SQL = f"""WITH {NET_CTE},
js AS (SELECT CAST(j AS INTEGER) AS j FROM range((SELECT max(n) // 2 + 1 FROM pos)) r(j))
SELECT js.j, js.j / any_value(p.n) AS frequency,
       sqrt(pow(sum(p.total_sales * cos(2 * pi() * js.j * p.t / p.n)), 2)
          + pow(sum(p.total_sales * sin(2 * pi() * js.j * p.t / p.n)), 2)) AS amplitude
FROM js, pos p GROUP BY js.j"""

DOMINANT_CYCLES_SQL = f"""WITH s AS ({SPECTRUM_SQL})
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY amplitude DESC, j) AS INTEGER) AS rank, j, amplitude,
                      CASE WHEN frequency <> 0 THEN 1 / frequency END AS period FROM s) WHERE rank <= 10"""

CHRONOLOGICAL_SPLIT_SQL = f"""WITH {NET_CTE}
SELECT day, CASE WHEN t + 1 <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM pos"""

EXPANDING_FOLDS_SQL = f"""WITH {NET_CTE},
f AS (SELECT p.day, p.t, p.n, p.n // 6 AS size, CAST(f.f AS INTEGER) AS fold FROM pos p, range(1, 6) f(f))
SELECT fold, day, CASE WHEN t >= n - (5 - fold + 1) * size AND t < n - (5 - fold) * size THEN 'test'
                       ELSE 'train' END AS role
FROM f WHERE t < n - (5 - fold) * size"""

MEAN_BASELINE_SQL = f"""WITH {NET_CTE},
sp AS (SELECT *, CASE WHEN t + 1 <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM pos),
m AS (SELECT avg(total_qty) AS pred FROM sp WHERE split = 'train'),
te AS (SELECT CAST(total_qty AS DOUBLE) AS y, m.pred FROM sp, m WHERE split = 'test')
SELECT 1 - sum((y - pred) * (y - pred)) / sum((y - (SELECT avg(y) FROM te)) * (y - (SELECT avg(y) FROM te))) AS r2,
       sqrt(avg((y - pred) * (y - pred))) AS rmse, avg(abs(y - pred)) AS mae,
       avg(abs(y - pred) / greatest(abs(y), 1e-12)) AS mape
FROM te"""

COUNTRY_NET_CTE = CLEANED_LINES_CTE + """,
cdd AS (SELECT Country, CAST(InvoiceDate AS DATE) AS day, CAST(sum(abs(Quantity)) AS BIGINT) AS all_qty,
               sum(abs(total_spend)) AS all_sales FROM cleaned GROUP BY 1, 2),
cadj AS (SELECT Country, CAST(InvoiceDate AS DATE) AS day,
          sum(CASE WHEN UnitPrice > 0 AND Description <> 'Discount' THEN total_spend ELSE 0 END)
          + sum(CASE WHEN Description = 'Discount' THEN total_spend ELSE 0 END) AS adj_sales,
          CAST(sum(CASE WHEN UnitPrice > 0 AND Description <> 'Discount' THEN Quantity ELSE 0 END)
          + sum(CASE WHEN UnitPrice = 0 THEN Quantity ELSE 0 END) AS BIGINT) AS adj_qty
         FROM cleaned WHERE Quantity < 0 GROUP BY 1, 2),
cnet AS (SELECT cdd.Country, cdd.day, all_qty, all_sales, all_sales + coalesce(adj_sales, 0) AS total_sales,
                all_qty + coalesce(adj_qty, 0) AS total_qty
         FROM cdd LEFT JOIN cadj ON cdd.Country = cadj.Country AND cdd.day = cadj.day)
"""

DAILY_DEMAND_BY_COUNTRY_SQL = f"WITH {COUNTRY_NET_CTE} SELECT * FROM cnet"

REGRESSION_METRICS_SQL = f"""WITH {COUNTRY_NET_CTE},
p AS (SELECT Country, total_qty, row_number() OVER (PARTITION BY Country ORDER BY day) AS t,
             count(*) OVER (PARTITION BY Country) AS n FROM cnet),
sp AS (SELECT *, CASE WHEN t <= floor(0.8 * n) THEN 'train' ELSE 'test' END AS split FROM p),
m AS (SELECT Country, avg(total_qty) AS pred FROM sp WHERE split = 'train' GROUP BY 1),
te AS (SELECT sp.Country AS series, CAST(total_qty AS DOUBLE) AS y, m.pred
       FROM sp JOIN m ON sp.Country = m.Country WHERE split = 'test'),
yb AS (SELECT series, avg(y) AS ybar FROM te GROUP BY 1)
SELECT te.series,
       1 - sum((y - pred) * (y - pred)) / CASE WHEN sum((y - ybar) * (y - ybar)) = 0 THEN NULL
                                               ELSE sum((y - ybar) * (y - ybar)) END AS r2,
       sqrt(avg((y - pred) * (y - pred))) AS rmse, avg(abs(y - pred)) AS mae,
       avg(abs(y - pred) / greatest(abs(y), 1e-12)) AS mape
FROM te JOIN yb ON te.series = yb.series GROUP BY te.series"""

# The same fences and z-scores once more, on the lines without defects.
_GROSS_CTE = TRIMMED_CTE.removeprefix(CLEANED_LINES_CTE).replace("fences", "gross_fences") \
    .replace("iqr_kept", "gross_kept").replace("zst", "gross_zst").replace("z_kept", "defect_free").replace("cleaned", "sound")

_FEATURES_SQL = (TRIMMED_CTE + ", sound AS (SELECT * FROM cleaned WHERE NOT (Quantity < 0 AND UnitPrice = 0))" + _GROSS_CTE + ","
                 + _DAILY_SQL.format(src="z_kept2", adj_src="z_kept")
                 .replace("z_kept2", "defect_free"))

DEMAND_FEATURES_CTE = _FEATURES_SQL + """,
cnt AS (SELECT CAST(InvoiceDate AS DATE) AS day, CustomerID % 4 AS cluster, count(DISTINCT InvoiceNo) AS inv
        FROM defect_free WHERE CustomerID <> 0 GROUP BY 1, 2),
feat AS (
  SELECT net.day, net.total_qty, net.total_sales,
         CAST(coalesce((SELECT inv FROM cnt WHERE cnt.day = net.day AND cluster = 0), 0) AS BIGINT) AS cluster_0,
         CAST(coalesce((SELECT inv FROM cnt WHERE cnt.day = net.day AND cluster = 1), 0) AS BIGINT) AS cluster_1,
         CAST(coalesce((SELECT inv FROM cnt WHERE cnt.day = net.day AND cluster = 2), 0) AS BIGINT) AS cluster_2,
         CAST(coalesce((SELECT inv FROM cnt WHERE cnt.day = net.day AND cluster = 3), 0) AS BIGINT) AS cluster_3,
         CAST(isodow(net.day) - 1 AS INTEGER) AS dayofweek, dayname(net.day) AS day_name,
         CAST(month(net.day) AS INTEGER) AS month, CAST(year(net.day) AS INTEGER) AS year,
         CAST(dayofmonth(net.day) AS INTEGER) AS dayofmonth,
         CAST(CASE WHEN net.day IN (SELECT day FROM hol WHERE country_code = 'GB') THEN 1 ELSE 0 END AS INTEGER)
           AS is_holiday,
         avg(total_qty) OVER (ORDER BY net.day ROWS BETWEEN 13 PRECEDING AND 7 PRECEDING) AS sma_total_qty_7,
         lag(total_unique_item, 6) OVER w AS lag_total_unique_item_6,
         lag(refund_sales, 12) OVER w AS lag_refund_sales_12, lag(free_qty, 16) OVER w AS lag_free_qty_16,
         lag(total_sales, 6) OVER w AS lag_total_sales_6
  FROM net WINDOW w AS (ORDER BY net.day))
"""

DEMAND_FEATURES_SQL = f"WITH {HOLIDAYS_CTE}, {DEMAND_FEATURES_CTE} SELECT * FROM feat"

_SCALED = ["total_qty", "total_sales", "cluster_0", "cluster_1", "cluster_2", "cluster_3", "dayofweek",
           "month", "year", "dayofmonth", "is_holiday", "sma_total_qty_7", "lag_total_unique_item_6",
           "lag_refund_sales_12", "lag_free_qty_16", "lag_total_sales_6"]

MINMAX_SCALE_SQL = f"WITH {HOLIDAYS_CTE}, {DEMAND_FEATURES_CTE} " + " UNION ALL ".join(
    f"""SELECT day, '{c}' AS column,
       CASE WHEN {c} IS NULL THEN NULL WHEN max({c}) OVER () = min({c}) OVER () THEN 0.0
            ELSE ({c} - min({c}) OVER ()) / (max({c}) OVER () - min({c}) OVER ()) END AS value FROM feat"""
    for c in _SCALED)


def net_demand_series(lines: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Net daily demand of cleaned lines, per ``keys``."""
    return demand.net_demand(demand.daily_demand(lines, keys), demand.daily_adjustments(lines, keys), keys)


def daily_demand_table(spark: SparkSession, root: str) -> DataFrame:
    return demand.daily_demand(cleaned_lines(spark, root))


def daily_adjustments_table(spark: SparkSession, root: str) -> DataFrame:
    return demand.daily_adjustments(cleaned_lines(spark, root))


def net_demand_table(spark: SparkSession, root: str) -> DataFrame:
    return net_demand_series(cleaned_lines(spark, root))


def calendar_table(spark: SparkSession, root: str) -> DataFrame:
    return demand.calendar_features(net_demand_table(spark, root)) \
        .select("day", "dayofweek", "day_name", "month", "year", "dayofmonth")


def holiday_table(spark: SparkSession, root: str) -> DataFrame:
    return read_holidays(read_table(spark, root, "holiday_responses"))


def holiday_flag_table(spark: SparkSession, root: str, country: str = "GB") -> DataFrame:
    return demand.flag_holidays(net_demand_table(spark, root), holiday_table(spark, root), country) \
        .select("day", "is_holiday")


def modulo_segments(lines: DataFrame, k: int = DEFAULT_SEGMENTS) -> DataFrame:
    """Stand-in segmentation ``CustomerID mod k`` of identified customers."""
    return lines.filter(F.col("CustomerID") != 0).select("CustomerID").distinct() \
        .withColumn("cluster", (F.col("CustomerID") % k).cast("int"))


def segment_traffic_table(spark: SparkSession, root: str) -> DataFrame:
    lines = cleaned_lines(spark, root)
    return demand.segment_traffic(lines, modulo_segments(lines), list(range(DEFAULT_SEGMENTS)))


def lag_table(spark: SparkSession, root: str) -> DataFrame:
    return demand.with_lags(net_demand_table(spark, root)) \
        .select("day", "lag_total_unique_item_6", "lag_refund_sales_12", "lag_free_qty_16", "lag_total_sales_6")


def lagged_sma_table(spark: SparkSession, root: str) -> DataFrame:
    return demand.lagged_sma(net_demand_table(spark, root), "total_qty", 7).select("day", "sma_total_qty_7")


def acf_table(spark: SparkSession, root: str) -> DataFrame:
    return demand.acf(net_demand_table(spark, root), "total_sales", 30)


def spectrum_table(spark: SparkSession, root: str) -> DataFrame:
    return demand.spectrum(net_demand_table(spark, root), "total_sales")


def dominant_cycle_table(spark: SparkSession, root: str) -> DataFrame:
    return demand.dominant_cycles(spectrum_table(spark, root), 10)


def chronological_split_table(spark: SparkSession, root: str) -> DataFrame:
    return demand.chronological_split(net_demand_table(spark, root)).select("day", "split")


def expanding_fold_table(spark: SparkSession, root: str) -> DataFrame:
    return demand.expanding_folds(net_demand_table(spark, root), 5)


def mean_baseline_table(spark: SparkSession, root: str) -> DataFrame:
    return demand.mean_baseline(demand.chronological_split(net_demand_table(spark, root)), "total_qty")


def country_series(spark: SparkSession, root: str) -> DataFrame:
    """Net daily demand per country."""
    return net_demand_series(cleaned_lines(spark, root), ("Country",))


def country_demand_table(spark: SparkSession, root: str) -> DataFrame:
    return country_series(spark, root) \
        .select("Country", "day", "all_qty", "all_sales", "total_sales", "total_qty")


def country_baseline_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Error metrics of the training-mean forecast of every country series."""
    split = demand.chronological_split(country_series(spark, root), keys=("Country",))
    return demand.mean_baseline(split.withColumnRenamed("Country", "series"), "total_qty", ("series",))


def demand_feature_frame(lines: DataFrame, holidays: DataFrame, segments: DataFrame | None = None,
                         clusters: list[int] | None = None, country: str = "GB") -> DataFrame:
    """Daily feature table for forecasting from cleaned lines.

    Gross demand uses lines without defects; spend fences and z-scores are
    computed on those.  Adjustments use lines with defects kept, fenced on
    their own statistics.  Adds
    per-segment invoice counts, calendar columns, the holiday flag, a lagged
    moving average and row lags.
    """
    def trim(df: DataFrame) -> DataFrame:
        return filters.zscore_filter(filters.iqr_filter(df, "total_spend", 1.5), "total_spend", 3.0)

    trimmed, gross_lines = trim(lines), trim(drop_defects(lines))
    net = demand.net_demand(demand.daily_demand(gross_lines), demand.daily_adjustments(trimmed))
    if segments is None:
        segments = modulo_segments(gross_lines)
        clusters = list(range(DEFAULT_SEGMENTS))
    traffic = demand.traffic_columns(demand.segment_traffic(gross_lines, segments, clusters), clusters)
    feat = net.join(traffic, "day", "left").fillna(0, subset=[f"cluster_{c}" for c in clusters])
    feat = demand.calendar_features(feat)
    feat = demand.flag_holidays(feat, holidays, country)
    feat = demand.lagged_sma(feat, "total_qty", 7)
    feat = demand.with_lags(feat)
    return feat.select(
        "day", "total_qty", "total_sales", *[f"cluster_{c}" for c in clusters],
        "dayofweek", "day_name", "month", "year", "dayofmonth", "is_holiday", "sma_total_qty_7",
        "lag_total_unique_item_6", "lag_refund_sales_12", "lag_free_qty_16", "lag_total_sales_6")


def demand_features_job(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Build the demand feature table, write it as Parquet and return it read back."""
    feat = demand_feature_frame(stored_lines(spark, root), holiday_table(spark, root))
    out = os.path.join(out_dir or scratch_path(spark, "demand-features"), "features")
    feat.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def minmax_table(spark: SparkSession, root: str) -> DataFrame:
    feat = demand_feature_frame(stored_lines(spark, root), holiday_table(spark, root))
    return demand.minmax_scale(feat, _SCALED)


def lag_selection_table(spark: SparkSession, root: str) -> DataFrame:
    """Backtest scores of lag features 3, 6, 9 and 12 for a tree and a boosted model."""
    return forecasting.select_lag(materialize(net_demand_table(spark, root)), (3, 6, 9, 12))


def sma_selection_table(spark: SparkSession, root: str) -> DataFrame:
    """Backtest scores of lagged moving averages of 1 to 15 days."""
    return forecasting.select_sma(materialize(net_demand_table(spark, root)), range(1, 16))


FORECAST_FEATURES = ["cluster_0", "cluster_1", "cluster_2", "cluster_3", "dayofweek", "month", "dayofmonth",
                     "is_holiday", "sma_total_qty_7", "lag_total_unique_item_6", "lag_refund_sales_12",
                     "lag_free_qty_16", "lag_total_sales_6"]


def forecaster_table(spark: SparkSession, root: str) -> DataFrame:
    """Searched boosted forecast of total_qty on the test days, with the
    training-mean baseline beside it."""
    feat = materialize(demand_feature_frame(stored_lines(spark, root), holiday_table(spark, root)))
    # Segment traffic is a same-day count: shift it one row so no feature sees the forecast day.
    shifted = demand.with_lags(feat, {f"cluster_{c}": 1 for c in range(DEFAULT_SEGMENTS)})
    cols = [f"lag_cluster_{c}_1" for c in range(DEFAULT_SEGMENTS)] + FORECAST_FEATURES[DEFAULT_SEGMENTS:]
    preds, _ = forecasting.fit_forecaster(shifted, cols)
    return preds


def country_forecast_table(spark: SparkSession, root: str) -> DataFrame:
    """One forecaster per country series with its baseline and error metrics."""
    return forecasting.forecast_by_series(country_series(spark, root), "Country", "total_qty")


def decomposition_table(spark: SparkSession, root: str) -> DataFrame:
    """Trend, weekly season and remainder of daily sales, per country and, with a
    null country, of all together."""
    lines = stored_lines(spark, root)
    every = net_demand_series(lines).select(F.lit(None).cast("string").alias("Country"), "day", "total_sales")
    return demand.decompose(net_demand_series(lines, ("Country",)).select("Country", "day", "total_sales").unionByName(every), keys=("Country",))


DECOMPOSE_SALES_SQL = f"""WITH {COUNTRY_NET_CTE},
s AS (SELECT Country, day, total_sales FROM cnet UNION ALL SELECT NULL, day, sum(total_sales) FROM cnet GROUP BY day),
span AS (SELECT Country, min(day) AS lo, max(day) AS hi FROM s GROUP BY 1 HAVING max(day) - min(day) >= 13),
d AS (SELECT Country, CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS day FROM span),
x AS (SELECT d.Country, d.day, coalesce(total_sales, 0) AS v FROM d LEFT JOIN s ON d.day = s.day AND d.Country IS NOT DISTINCT FROM s.Country),
t AS (SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(v) OVER w END AS trend FROM x
      WINDOW w AS (PARTITION BY Country ORDER BY day ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)),
wk AS (SELECT Country, isodow(day) AS wd, avg(v - trend) AS m FROM t GROUP BY 1, 2),
season AS (SELECT Country, wd, m - avg(m) OVER (PARTITION BY Country) AS seasonal FROM wk)
SELECT t.Country, day, round(v, 3) AS sales, round(trend, 3) AS trend, round(seasonal, 3) AS seasonal, round(v - trend - seasonal, 3) AS residual
FROM t JOIN season ON t.Country IS NOT DISTINCT FROM season.Country AND wd = isodow(day)"""
