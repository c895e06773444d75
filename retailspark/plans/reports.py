"""Profiling, sales-report and filter jobs over a table folder, with the SQL
that states each result over the raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailspark.operators import approx, filters, prices, reporting
from retailspark.plans.cleaning import CLEANED_LINES_CTE, cleaned_lines, stored_lines
from retailspark.schema import NON_MERCHANDISE_CODES, NON_PRODUCT_CODES
from retailspark.session import scratch_path
from retailspark.sources.tables import read_invoice_lines


def _sql_list(values) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column, '{t}' AS type, CAST(count(*) - count({c}) AS BIGINT) AS nulls, "
    f"CAST(count(*) AS BIGINT) AS rows FROM invoice_lines"
    for c, t in [("InvoiceNo", "string"), ("StockCode", "string"), ("Description", "string"),
                 ("Quantity", "bigint"), ("InvoiceDate", "timestamp_ntz"), ("UnitPrice", "double"),
                 ("CustomerID", "string"), ("Country", "string"), ("landed_date", "date")])

DESCRIBE_COLUMNS_SQL = f"WITH {CLEANED_LINES_CTE} " + " UNION ALL ".join(
    f"""SELECT '{c}' AS column, count({c}) AS count, avg({c}) AS mean, stddev_samp({c}) AS stddev,
       CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS p25, quantile_cont({c}, 0.5) AS median,
       quantile_cont({c}, 0.75) AS p75, CAST(max({c}) AS DOUBLE) AS max FROM cleaned"""
    for c in ["Quantity", "UnitPrice", "total_spend"])

SALES_BY_HOUR_SQL = f"""WITH {CLEANED_LINES_CTE}
SELECT CAST(hour(InvoiceDate) AS INTEGER) AS hour, count(*) AS lines,
       count(DISTINCT InvoiceNo) AS invoices, sum(total_spend) AS spend
FROM cleaned GROUP BY 1"""

SALES_OVER_TIME_SQL = f"""WITH {CLEANED_LINES_CTE}
SELECT date_trunc('day', InvoiceDate) AS bucket, sum(total_spend) AS spend, count(*) AS lines,
       count(DISTINCT InvoiceNo) AS invoices
FROM cleaned GROUP BY 1"""

TOP_PRODUCTS_SQL = f"""WITH {CLEANED_LINES_CTE},
s AS (SELECT Description, sum(total_spend) AS spend FROM cleaned GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY spend DESC, Description) AS INTEGER) AS rank,
                      Description, spend FROM s) WHERE rank <= 10"""

TOP_COUNTRIES_SQL = f"""WITH {CLEANED_LINES_CTE},
s AS (SELECT Country, sum(total_spend) AS spend, count(*) AS lines FROM cleaned GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY spend DESC, Country) AS INTEGER) AS rank,
                      Country, spend, lines FROM s) WHERE rank <= 20"""

RAREST_DESCRIPTIONS_SQL = f"""WITH {CLEANED_LINES_CTE},
s AS (SELECT Description, count(*) AS lines FROM cleaned GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY lines, Description) AS INTEGER) AS rank,
                      Description, lines FROM s) WHERE rank <= 20"""

CODE_LENGTH_COUNTS_SQL = """
SELECT upper(trim(StockCode)) AS StockCode, count(*) AS lines, count(DISTINCT Description) AS descriptions
FROM invoice_lines WHERE length(upper(trim(StockCode))) < 5 GROUP BY 1"""

DESCRIPTIONS_PER_CODE_SQL = """
SELECT descriptions, count(*) AS codes FROM (
  SELECT upper(StockCode) AS code, count(DISTINCT Description) AS descriptions
  FROM invoice_lines GROUP BY 1) GROUP BY 1"""

MONTHLY_GROWTH_SQL = f"""WITH {CLEANED_LINES_CTE},
s AS (
  SELECT Country, CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, sum(total_spend) AS sales
  FROM cleaned GROUP BY GROUPING SETS ((Country, 2), (2))),
g AS (SELECT *, lag(month) OVER w AS pm, lag(sales) OVER w AS ps
      FROM s WINDOW w AS (PARTITION BY Country ORDER BY month))
SELECT Country, month, sales,
       CASE WHEN pm = month - INTERVAL 1 MONTH AND ps <> 0 THEN (sales - ps) / ps END AS growth
FROM g"""

AUDIT_LINES_SQL = f"""
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN Description IS NULL THEN 'null_description' END,
    CASE WHEN CustomerID IS NULL THEN 'null_customer' END,
    CASE WHEN UnitPrice < 0 THEN 'negative_price' END,
    CASE WHEN Quantity < 0 THEN 'negative_quantity' END,
    CASE WHEN abs(Quantity) >= 60000 THEN 'huge_quantity' END,
    CASE WHEN UnitPrice >= 30000 THEN 'huge_price' END,
    CASE WHEN upper(StockCode) IN ({_sql_list(NON_PRODUCT_CODES)}) THEN 'non_product_code' END,
    CASE WHEN contains(lower(Description), '?') OR contains(lower(Description), 'damaged')
           OR contains(lower(Description), 'lost') OR contains(lower(Description), 'check')
         THEN 'odd_description' END], lambda x: x IS NOT NULL) AS rules
  FROM invoice_lines) WHERE len(rules) > 0"""

REPEATED_LINES_SQL = """
SELECT InvoiceNo, StockCode, Description, Quantity, InvoiceDate, UnitPrice, CustomerID, Country,
       landed_date, count(*) AS copies
FROM invoice_lines GROUP BY ALL HAVING count(*) > 1"""

LATE_ROWS_SQL = """
SELECT landed_date, CAST(landed_date - CAST(InvoiceDate AS DATE) AS INTEGER) AS days_late,
       count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices
FROM invoice_lines WHERE landed_date - CAST(InvoiceDate AS DATE) >= 2 GROUP BY 1, 2"""

# Lines after the outlier fences on total_spend, as CTEs following the cleaning CTEs.
TRIMMED_CTE = CLEANED_LINES_CTE + """,
fences AS (SELECT quantile_cont(total_spend, 0.25) AS p25, quantile_cont(total_spend, 0.75) AS p75 FROM cleaned),
iqr_kept AS (
  SELECT c.* FROM cleaned c, fences f
  WHERE f.p75 = f.p25 OR (c.total_spend > f.p25 - 1.5 * (f.p75 - f.p25)
                          AND c.total_spend < f.p75 + 1.5 * (f.p75 - f.p25))),
zst AS (SELECT avg(total_spend) AS m, stddev_pop(total_spend) AS s FROM iqr_kept),
z_kept AS (SELECT k.* FROM iqr_kept k, zst WHERE zst.s = 0 OR abs(k.total_spend - zst.m) / zst.s < 3)
"""

IQR_FILTER_SQL = f"WITH {TRIMMED_CTE} SELECT * FROM iqr_kept"

ZSCORE_FILTER_SQL = f"WITH {TRIMMED_CTE} SELECT * FROM z_kept"

MERCHANDISE_ONLY_SQL = f"""WITH {CLEANED_LINES_CTE}
SELECT * FROM cleaned
WHERE CustomerID <> 0 AND StockCode NOT IN ({_sql_list(NON_MERCHANDISE_CODES)}) AND total_spend >= 0"""

CLASSIFY_ADJUSTMENTS_SQL = f"""WITH {CLEANED_LINES_CTE}
SELECT *, coalesce(Quantity < 0 AND UnitPrice > 0 AND Description <> 'Discount', false) AS is_refund,
       coalesce(Quantity < 0 AND Description = 'Discount', false) AS is_discount,
       coalesce(Quantity < 0 AND UnitPrice = 0, false) AS is_free
FROM cleaned"""

APPROX_TOP_PRODUCTS_SQL = f"""WITH {CLEANED_LINES_CTE},
s AS (SELECT StockCode, count(*) AS lines FROM cleaned GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY lines DESC, StockCode) AS INTEGER) AS rank,
                      StockCode, lines FROM s) WHERE rank <= 10"""


def null_profile_table(spark: SparkSession, root: str) -> DataFrame:
    return reporting.null_profile(read_invoice_lines(spark, root))


def describe_table(spark: SparkSession, root: str) -> DataFrame:
    return reporting.describe(stored_lines(spark, root), ["Quantity", "UnitPrice", "total_spend"])


def sales_by_hour_table(spark: SparkSession, root: str) -> DataFrame:
    return reporting.sales_by_hour(cleaned_lines(spark, root))


def sales_over_time_table(spark: SparkSession, root: str, grain: str = "day") -> DataFrame:
    return reporting.sales_over_time(cleaned_lines(spark, root), grain)


def top_products_table(spark: SparkSession, root: str) -> DataFrame:
    return reporting.top_products(cleaned_lines(spark, root), 10)


def top_countries_table(spark: SparkSession, root: str) -> DataFrame:
    return reporting.top_countries(cleaned_lines(spark, root), "spend", 20)


def rarest_descriptions_table(spark: SparkSession, root: str) -> DataFrame:
    return reporting.rarest_values(cleaned_lines(spark, root), "Description", 20)


def code_length_table(spark: SparkSession, root: str) -> DataFrame:
    return reporting.code_length_counts(read_invoice_lines(spark, root))


def descriptions_per_code_table(spark: SparkSession, root: str) -> DataFrame:
    return reporting.descriptions_per_code(read_invoice_lines(spark, root))


def monthly_growth_table(spark: SparkSession, root: str) -> DataFrame:
    return reporting.monthly_growth(cleaned_lines(spark, root))


def audit_table(spark: SparkSession, root: str) -> DataFrame:
    return reporting.audit_lines(read_invoice_lines(spark, root))


def repeated_lines_table(spark: SparkSession, root: str) -> DataFrame:
    return reporting.repeated_lines(read_invoice_lines(spark, root))


def late_rows_table(spark: SparkSession, root: str) -> DataFrame:
    return reporting.late_rows(read_invoice_lines(spark, root))


def iqr_filtered_lines(spark: SparkSession, root: str) -> DataFrame:
    return filters.iqr_filter(stored_lines(spark, root), "total_spend", 1.5)


def zscore_filtered_lines(spark: SparkSession, root: str) -> DataFrame:
    return filters.zscore_filter(iqr_filtered_lines(spark, root), "total_spend", 3.0)


def merchandise_lines(spark: SparkSession, root: str) -> DataFrame:
    return filters.merchandise_only(cleaned_lines(spark, root))


def classified_lines(spark: SparkSession, root: str) -> DataFrame:
    return filters.classify_adjustments(cleaned_lines(spark, root))


def approx_distinct_customers_table(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_daily(read_invoice_lines(spark, root))


def approx_spend_quantile_table(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_quantiles(cleaned_lines(spark, root), "total_spend")


def approx_top_products_table(spark: SparkSession, root: str) -> DataFrame:
    return approx.top_codes_by_lines(cleaned_lines(spark, root), 10)


def dashboard_table(spark: SparkSession, root: str) -> DataFrame:
    """Write the table behind the sales dashboard and return the written table."""
    path = scratch_path(spark, "dashboard")
    reporting.dashboard_cube(stored_lines(spark, root)).write.parquet(path)
    return spark.read.parquet(path)


def price_history_table(spark: SparkSession, root: str) -> DataFrame:
    return prices.price_history(cleaned_lines(spark, root))


DASHBOARD_CUBE_SQL = f"""WITH {CLEANED_LINES_CTE},
cell AS (
  SELECT CAST(date_trunc('month', InvoiceDate) AS DATE) AS month, Country, StockCode, round(sum(total_spend), 3) AS sales,
         CAST(sum(Quantity) AS BIGINT) AS units, count(DISTINCT InvoiceNo) AS invoices,
         count(DISTINCT CASE WHEN CustomerID <> 0 THEN CustomerID END) AS customers
  FROM cleaned GROUP BY CUBE (1, 2, 3) HAVING count(*) > 0)
SELECT c.*, CASE WHEN p.sales <> 0 THEN (c.sales - p.sales) / p.sales END AS growth
FROM cell c LEFT JOIN cell p ON p.month = c.month - INTERVAL 1 MONTH AND p.Country IS NOT DISTINCT FROM c.Country
  AND p.StockCode IS NOT DISTINCT FROM c.StockCode"""

PRICE_HISTORY_SQL = f"""WITH {CLEANED_LINES_CTE},
sold AS (SELECT * FROM cleaned WHERE Quantity > 0 AND UnitPrice > 0 AND StockCode NOT IN ({_sql_list(NON_MERCHANDISE_CODES)})),
q AS (SELECT StockCode, quantile_cont(UnitPrice, 0.25) AS low, quantile_cont(UnitPrice, 0.75) AS high FROM sold GROUP BY 1),
p AS (SELECT StockCode, UnitPrice, min(InvoiceDate) AS first_seen, max(InvoiceDate) AS last_seen, count(*) AS lines
      FROM sold GROUP BY 1, 2),
o AS (SELECT *, lag(UnitPrice) OVER (PARTITION BY StockCode ORDER BY first_seen, UnitPrice) AS previous_price FROM p)
SELECT o.*, (UnitPrice - previous_price) / previous_price AS change,
       high <> low AND NOT (UnitPrice > low - 1.5 * (high - low) AND UnitPrice < high + 1.5 * (high - low)) AS is_outlier
FROM o JOIN q USING (StockCode)"""
