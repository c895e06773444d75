"""Cleaning jobs over a table folder, and the SQL that states their results.

The SQL constants describe each result over the raw tables (registered as
views named after the tables) and serve as independent checks in tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from retailspark.operators import cleaning
from retailspark.session import stored
from retailspark.sources.tables import read_invoice_lines

# Cleaned invoice lines over the raw ``invoice_lines`` view, as CTEs ending in
# ``cleaned``.  Other statements start with ``WITH {CLEANED_LINES_CTE}, ...``.
CLEANED_LINES_CTE = """
std AS (
  SELECT InvoiceNo, upper(StockCode) AS StockCode,
         coalesce(Description, 'No Description') AS Description,
         Quantity, InvoiceDate, UnitPrice,
         coalesce(CAST(trunc(TRY_CAST(CustomerID AS DOUBLE)) AS BIGINT), 0) AS CustomerID,
         Country, CAST(Quantity AS DOUBLE) * UnitPrice AS total_spend, landed_date
  FROM invoice_lines),
desc_counts AS (
  SELECT StockCode, Description, count(*) AS n FROM std GROUP BY StockCode, Description),
canon AS (
  SELECT StockCode, Description AS canonical, variants, code_rows FROM (
    SELECT StockCode, Description,
           count(*) OVER (PARTITION BY StockCode) AS variants,
           sum(n) OVER (PARTITION BY StockCode) AS code_rows,
           row_number() OVER (PARTITION BY StockCode ORDER BY n DESC, Description) AS rn
    FROM desc_counts) WHERE rn = 1),
cleaned AS (
  SELECT s.InvoiceNo, s.StockCode, c.canonical AS Description, s.Quantity, s.InvoiceDate,
         s.UnitPrice, s.CustomerID, s.Country, s.total_spend, s.landed_date
  FROM std s JOIN canon c ON s.StockCode = c.StockCode)
"""

CLEAN_INVOICES_SQL = f"WITH {CLEANED_LINES_CTE} SELECT * FROM cleaned"

CANONICAL_DESCRIPTIONS_SQL = f"""WITH {CLEANED_LINES_CTE}
SELECT StockCode, canonical AS description, CAST(variants AS BIGINT) AS variants,
       CAST(code_rows AS BIGINT) AS rows
FROM canon"""

DROP_DEFECTS_SQL = f"""WITH {CLEANED_LINES_CTE}
SELECT * FROM cleaned WHERE NOT (Quantity < 0 AND UnitPrice = 0)"""


def cleaned_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned invoice lines of the folder's ``invoice_lines`` table."""
    return cleaning.clean_invoices(read_invoice_lines(spark, root))


def described_lines(spark: SparkSession, root: str) -> DataFrame:
    """The same lines for jobs that read the descriptions.

    The lookup of descriptions is stored first.  Its size is then known when the join
    is planned, so a small lookup is broadcast and the lines are not shuffled for it.
    """
    return cleaning.clean_invoices(read_invoice_lines(spark, root), stored(canonical_description_table(spark, root)))


def stored_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned invoice lines, computed once, for jobs that read them several times."""
    return stored(described_lines(spark, root))


def canonical_description_table(spark: SparkSession, root: str) -> DataFrame:
    """Most frequent description per upper-cased code, with its variant and
    row counts: the lookup that cleaning joins back."""
    std = cleaning.standardize_lines(read_invoice_lines(spark, root))
    return cleaning.canonical_descriptions(std)


def defect_free_lines(spark: SparkSession, root: str) -> DataFrame:
    """Cleaned lines without zero-priced refunds."""
    return cleaning.drop_defects(cleaned_lines(spark, root))
