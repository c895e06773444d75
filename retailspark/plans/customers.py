"""Customer jobs over a table folder: headers, gaps, RFM and the profile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from retailspark.operators import churn, customers, refunds
from retailspark.operators.cleaning import drop_anonymous
from retailspark.plans.cleaning import CLEANED_LINES_CTE, cleaned_lines
from retailspark.session import stored


def half_up(total: str, count: str, unit: int) -> str:
    """SQL for ``total / (count * unit)`` rounded half up to 2 places, exactly,
    for whole-number totals: floor division written with a non-negative
    remainder."""
    n = f"(CAST({total} AS HUGEINT) * 200 + CAST({count} AS HUGEINT) * {unit})"
    d = f"(CAST({count} AS HUGEINT) * {2 * unit})"
    return (f"CASE WHEN {count} > 0 THEN CAST(({n} - ((({n}) % {d}) + {d}) % {d}) // {d} AS DOUBLE) / 100 END")


# Identified customers' lines, invoice headers and ordered gaps, as CTEs
# following the cleaning CTEs.
CUSTOMER_CTE = CLEANED_LINES_CTE + f""",
ident AS (SELECT * FROM cleaned WHERE CustomerID <> 0),
headers AS (
  SELECT InvoiceNo, InvoiceDate, CustomerID, lines, spend FROM (
    SELECT InvoiceNo, InvoiceDate, CustomerID,
           count(*) OVER (PARTITION BY InvoiceNo) AS lines,
           sum(total_spend) OVER (PARTITION BY InvoiceNo) AS spend,
           row_number() OVER (PARTITION BY InvoiceNo ORDER BY InvoiceDate, CustomerID) AS rn
    FROM ident) WHERE rn = 1),
gaps AS (
  SELECT CustomerID, InvoiceNo, InvoiceDate,
         CAST(row_number() OVER w AS INTEGER) AS seq,
         CAST(floor(date_diff('second', lag(InvoiceDate) OVER w, InvoiceDate) / 86400) AS BIGINT) AS gap_days
  FROM headers WINDOW w AS (PARTITION BY CustomerID ORDER BY InvoiceDate, InvoiceNo)),
gaps2 AS (
  SELECT *, lag(gap_days) OVER (PARTITION BY CustomerID ORDER BY InvoiceDate, InvoiceNo) AS prev_gap,
         row_number() OVER (PARTITION BY CustomerID ORDER BY InvoiceDate DESC, InvoiceNo DESC) AS rdesc
  FROM gaps),
rec AS (
  SELECT CustomerID,
         coalesce(gap_days, CAST(floor(date_diff('second', InvoiceDate,
                  (SELECT max(InvoiceDate) FROM headers)) / 86400) AS BIGINT)) AS recency
  FROM gaps2 WHERE rdesc = 1),
fm AS (
  SELECT CustomerID, count(DISTINCT InvoiceNo) AS frequency, sum(total_spend) AS monetary
  FROM ident GROUP BY CustomerID),
mti AS (
  SELECT CustomerID, {half_up('sum(abs(gap_days - prev_gap))', 'count(abs(gap_days - prev_gap))', 1)} AS mti
  FROM gaps2 GROUP BY CustomerID),
tickets AS (
  SELECT CustomerID, InvoiceNo, sum(CAST(round(total_spend * 1000000) AS BIGINT)) AS spend,
         sum(Quantity) AS units,
         count(DISTINCT StockCode) AS items
  FROM ident GROUP BY CustomerID, InvoiceNo),
ticket_feat AS (
  SELECT CustomerID,
         {half_up('sum(spend)', 'count(*)', 1000000)} AS mean_ticket_size,
         {half_up('sum(units)', 'count(*)', 1)} AS mean_quantity,
         {half_up('sum(items)', 'count(*)', 1)} AS mean_unique_item
  FROM tickets GROUP BY CustomerID),
months AS (
  SELECT CustomerID, month(InvoiceDate) AS m, count(DISTINCT InvoiceNo) AS invoices,
         avg(total_spend) AS line_mean
  FROM ident GROUP BY CustomerID, month(InvoiceDate)),
month_feat AS (
  SELECT CustomerID,
         {half_up('sum(invoices)', 'count(*)', 1)} AS freq_per_month,
         floor(avg(line_mean) * 100 + 0.5 + 1e-9) / 100 AS mean_spent_per_month
  FROM months GROUP BY CustomerID),
profile AS (
  SELECT fm.CustomerID, rec.recency, CAST(fm.frequency AS BIGINT) AS frequency, fm.monetary,
         CAST(CASE WHEN fm.frequency = 1 THEN 1 ELSE 0 END AS INTEGER) AS is_first_time_buyer,
         coalesce(mti.mti, CAST(rec.recency AS DOUBLE)) AS mean_time_interval,
         t.mean_ticket_size, t.mean_quantity, t.mean_unique_item,
         mf.freq_per_month, mf.mean_spent_per_month
  FROM fm LEFT JOIN rec USING (CustomerID) LEFT JOIN mti USING (CustomerID)
  LEFT JOIN ticket_feat t USING (CustomerID) LEFT JOIN month_feat mf USING (CustomerID))
"""

INVOICE_HEADERS_SQL = f"""WITH {CUSTOMER_CTE}
SELECT InvoiceNo, InvoiceDate, CustomerID, CAST(lines AS BIGINT) AS lines, spend FROM headers"""

PURCHASE_GAPS_SQL = f"""WITH {CUSTOMER_CTE}
SELECT CustomerID, InvoiceNo, seq, InvoiceDate, gap_days FROM gaps"""

RECENCY_SQL = f"WITH {CUSTOMER_CTE} SELECT CustomerID, recency FROM rec"

FREQUENCY_SQL = f"WITH {CUSTOMER_CTE} SELECT CustomerID, CAST(frequency AS BIGINT) AS frequency FROM fm"

MONETARY_SQL = f"WITH {CUSTOMER_CTE} SELECT CustomerID, monetary FROM fm"

RFM_SQL = f"""WITH {CUSTOMER_CTE}
SELECT CustomerID, recency, frequency, monetary FROM profile"""

TICKET_FEATURES_SQL = f"WITH {CUSTOMER_CTE} SELECT * FROM ticket_feat"

MONTHLY_FEATURES_SQL = f"WITH {CUSTOMER_CTE} SELECT * FROM month_feat"

MEAN_TIME_INTERVAL_SQL = f"""WITH {CUSTOMER_CTE}
SELECT CustomerID, mean_time_interval FROM profile"""

CUSTOMER_PROFILE_SQL = f"WITH {CUSTOMER_CTE} SELECT * FROM profile"

CHURN_BANDS_SQL = f"""WITH {CUSTOMER_CTE},
st AS (SELECT avg(recency) AS m, stddev_samp(recency) AS s FROM profile)
SELECT CustomerID, recency,
       CAST(CASE WHEN recency <= m + s THEN 0 WHEN recency <= m + 2 * s THEN 1
                 WHEN recency <= m + 3 * s THEN 2 ELSE 3 END AS INTEGER) AS band,
       m + s AS cut1, m + 2 * s AS cut2, m + 3 * s AS cut3
FROM profile, st"""

RECENCY_DENSITY_SQL = f"""WITH {CUSTOMER_CTE},
st AS (SELECT count(recency) AS n, stddev_samp(recency) * pow(count(recency), -0.2) AS h,
              min(recency) AS lo, max(recency) AS hi FROM profile),
grid AS (SELECT CAST(i AS INTEGER) AS point, lo + i * (hi - lo) / 199.0 AS x FROM st, range(200) t(i))
SELECT g.point, g.x,
       sum(exp(-pow((g.x - p.recency) / st.h, 2) / 2) / (st.h * sqrt(2 * pi()))) / st.n AS density
FROM grid g, profile p, st
GROUP BY g.point, g.x, st.n"""

CORRELATION_MATRIX_SQL = f"""WITH {CUSTOMER_CTE},
longf AS (
  UNPIVOT (SELECT CustomerID, CAST(recency AS DOUBLE) AS recency, CAST(frequency AS DOUBLE) AS frequency,
                  monetary, CAST(is_first_time_buyer AS DOUBLE) AS is_first_time_buyer,
                  mean_time_interval, mean_ticket_size, mean_quantity, mean_unique_item,
                  freq_per_month, mean_spent_per_month FROM profile)
  ON recency, frequency, monetary, is_first_time_buyer, mean_time_interval, mean_ticket_size,
     mean_quantity, mean_unique_item, freq_per_month, mean_spent_per_month
  INTO NAME col VALUE v)
SELECT a.col AS x, b.col AS y,
       CASE WHEN stddev_samp(a.v) > 0 AND stddev_samp(b.v) > 0
            THEN covar_samp(a.v, b.v) / (stddev_samp(a.v) * stddev_samp(b.v)) END AS corr
FROM longf a JOIN longf b ON a.CustomerID = b.CustomerID
GROUP BY a.col, b.col"""


def identified_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned lines of identified customers."""
    return drop_anonymous(cleaned_lines(spark, root))


def invoice_header_table(spark: SparkSession, root: str) -> DataFrame:
    return customers.invoice_headers(identified_lines(spark, root))


def purchase_gap_table(spark: SparkSession, root: str) -> DataFrame:
    return customers.purchase_gaps(identified_lines(spark, root))


def recency_table(spark: SparkSession, root: str) -> DataFrame:
    return customers.recency(identified_lines(spark, root))


def frequency_table(spark: SparkSession, root: str) -> DataFrame:
    return customers.frequency(identified_lines(spark, root))


def monetary_table(spark: SparkSession, root: str) -> DataFrame:
    return customers.monetary(identified_lines(spark, root))


def rfm_table(spark: SparkSession, root: str) -> DataFrame:
    """Recency, frequency and monetary value per identified customer."""
    return customers.rfm(identified_lines(spark, root))


def ticket_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return customers.ticket_features(identified_lines(spark, root))


def monthly_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return customers.monthly_features(identified_lines(spark, root))


def mean_time_interval_table(spark: SparkSession, root: str) -> DataFrame:
    return customers.mean_time_interval(identified_lines(spark, root))


def customer_profile_table(spark: SparkSession, root: str) -> DataFrame:
    """The ten-feature profile of every identified customer."""
    return customers.customer_profile(identified_lines(spark, root))


def churn_band_table(spark: SparkSession, root: str) -> DataFrame:
    return customers.churn_bands(customer_profile_table(spark, root))


def recency_density_table(spark: SparkSession, root: str) -> DataFrame:
    return customers.recency_density(customer_profile_table(spark, root))


def correlation_table(spark: SparkSession, root: str) -> DataFrame:
    return customers.correlation_matrix(customer_profile_table(spark, root))


def refund_match_table(spark: SparkSession, root: str) -> DataFrame:
    """The purchase that each refunded line most likely returns."""
    return refunds.match_refunds(cleaned_lines(spark, root))


def churn_prediction_table(spark: SparkSession, root: str, cutoff: dt.datetime = dt.datetime(2023, 9, 1)) -> DataFrame:
    """Chance that each customer buys nothing in the 90 days from ``cutoff``."""
    return churn.churn_prediction(stored(identified_lines(spark, root)), cutoff)


MATCH_REFUNDS_SQL = f"""WITH {CLEANED_LINES_CTE},
bought AS (SELECT CustomerID, StockCode, InvoiceDate, max(InvoiceNo) AS InvoiceNo FROM cleaned
           WHERE Quantity > 0 AND CustomerID <> 0 GROUP BY ALL),
refund AS (SELECT * FROM cleaned WHERE CustomerID <> 0 AND Quantity < 0 AND UnitPrice > 0 AND Description <> 'Discount')
SELECT r.InvoiceNo, r.StockCode, r.Quantity, r.InvoiceDate, r.CustomerID, r.total_spend,
       b.InvoiceNo AS purchase_invoice, b.InvoiceDate AS purchase_date,
       CAST(floor(epoch(r.InvoiceDate - b.InvoiceDate) / 86400) AS BIGINT) AS days
FROM refund r ASOF LEFT JOIN bought b
  ON r.CustomerID = b.CustomerID AND r.StockCode = b.StockCode AND r.InvoiceDate > b.InvoiceDate"""


def refund_rate_table(spark: SparkSession, root: str) -> DataFrame:
    """Share of its spending that each customer had refunded."""
    return refunds.refund_rates(cleaned_lines(spark, root))


def cohort_table(spark: SparkSession, root: str) -> DataFrame:
    """Customers by the month of their first purchase and how many come back."""
    return customers.cohort_retention(identified_lines(spark, root))


REFUND_RATES_SQL = f"""WITH {CLEANED_LINES_CTE},
sums AS (SELECT CustomerID, round(sum(CASE WHEN Quantity > 0 THEN total_spend ELSE 0 END), 3) AS bought,
                round(-sum(CASE WHEN Quantity < 0 AND UnitPrice > 0 AND Description <> 'Discount' THEN total_spend ELSE 0 END), 3) AS refunded
         FROM cleaned WHERE CustomerID <> 0 GROUP BY 1)
SELECT *, CASE WHEN bought > 0 THEN refunded / bought END AS refund_rate FROM sums"""

COHORT_RETENTION_SQL = f"""WITH {CLEANED_LINES_CTE},
b AS (SELECT CustomerID, CAST(date_trunc('month', InvoiceDate) AS DATE) AS m, total_spend FROM cleaned WHERE CustomerID <> 0 AND Quantity > 0),
f AS (SELECT CustomerID, min(m) AS cohort FROM b GROUP BY 1),
size AS (SELECT cohort, count(*) AS n FROM f GROUP BY 1),
g AS (SELECT cohort, n, unnest(range(date_diff('month', cohort, (SELECT max(m) FROM b)) + 1)) AS i FROM size),
a AS (SELECT cohort, date_diff('month', cohort, m) AS i, count(DISTINCT CustomerID) AS c, sum(total_spend) AS s
      FROM b JOIN f USING (CustomerID) GROUP BY 1, 2)
SELECT cohort, CAST(i AS INTEGER) AS month_number, n AS cohort_size, coalesce(c, 0) AS customers, coalesce(c, 0) / n AS retention,
       round(coalesce(s, 0), 3) AS sales
FROM g LEFT JOIN a USING (cohort, i)"""
