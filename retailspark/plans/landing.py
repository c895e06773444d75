"""Landing jobs: the cleaning ETL with its sinks, the restartable daily load
and run-date publishing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailspark.operators import cleaning
from retailspark.schema import CLEAN_COLUMNS
from retailspark.session import scratch_path
from retailspark.sources import landing, sinks
from retailspark.sources.tables import read_invoice_lines


def clean_and_publish(raw: DataFrame, staging: str, table: str, location: str) -> tuple[DataFrame, int]:
    """The cleaning ETL: clean landed lines, stage them as Parquet (replacing
    the previous staging copy), replace the warehouse table with the staged
    rows, and register the staged files as an external table.

    Returns the external table and the warehouse table's row count.
    """
    spark = raw.sparkSession
    sinks.stage_parquet(cleaning.clean_invoices(raw), staging)
    count = sinks.replace_table(spark, staging, table, location)
    external = sinks.external_table(spark, f"{table}_external", staging)
    return external, count


def clean_invoices_job(spark: SparkSession, root: str) -> DataFrame:
    out = scratch_path(spark, "clean-invoices")
    name = "invoice_lines_" + os.path.basename(out).replace("-", "_")
    external, _ = clean_and_publish(read_invoice_lines(spark, root), os.path.join(out, "staging"),
                                    name, os.path.join(out, "warehouse"))
    return external.select(*CLEAN_COLUMNS)


MARKER = "_last_committed"


def _last_committed(spark: SparkSession, out: str):
    try:
        return spark.read.parquet(os.path.join(out, MARKER)).agg(F.max("day")).first()[0]
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def daily_landing_load(raw: DataFrame, out: str, first_day: dt.date | None = None,
                       last_day: dt.date | None = None) -> DataFrame:
    """Incremental daily load of landed lines into ``out``, partitioned by
    ``run_date`` (the landing day).

    Each landing day D is cleaned as the full cleaning job would, except that
    a code's description is the most frequent one among all rows landed on or
    before D.  Days after the last committed day (or from ``first_day``, for
    a rerun) up to ``last_day`` are processed in one pass, with the
    descriptions that the product dimension gives each day, so catching up on
    many days costs one job, not one per day.  Each day replaces only its own partition, and the last
    committed day is recorded after the write so that a restart resumes
    after it.  Late rows are published on the day they land.
    """
    spark = raw.sparkSession
    start = first_day
    if start is None:
        done = _last_committed(spark, out)
        start = (done + dt.timedelta(days=1)) if done is not None else None
    history = raw if last_day is None else raw.filter(F.col("landed_date") <= F.lit(last_day))
    std = cleaning.standardize_lines(history)
    todo = std if start is None else std.filter(F.col("landed_date") >= F.lit(start))

    lookup = cleaning.descriptions_by_day(std).withColumnRenamed("description", "_canon")
    cleaned = todo.join(lookup, ["StockCode", "landed_date"], "left") \
        .withColumn("Description", F.coalesce("_canon", "Description")) \
        .select(*CLEAN_COLUMNS).withColumn("run_date", F.col("landed_date"))
    # Rebalance by day: adaptive execution splits a heavy day over several
    # tasks and merges light ones, so each day lands in few, full files.
    cleaned.hint("rebalance", "run_date").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("run_date").parquet(out)
    days = todo.agg(F.max("landed_date").alias("day"))
    days.filter(F.col("day").isNotNull()).write.mode("append").parquet(os.path.join(out, MARKER))
    return spark.read.parquet(out).select(*CLEAN_COLUMNS, "run_date")


def daily_landing_load_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_landing_load(read_invoice_lines(spark, root), scratch_path(spark, "daily-load"))


def product_dimension_job(spark: SparkSession, root: str) -> DataFrame:
    """Write the product dimension with its history and return the written table."""
    path = scratch_path(spark, "product-dimension")
    cleaning.product_dimension(cleaning.standardize_lines(read_invoice_lines(spark, root))).write.parquet(path)
    return spark.read.parquet(path)


def unload_job(spark: SparkSession, root: str) -> DataFrame:
    """Dump the landed line table to headered CSV and read it back.  Fails if
    any line cannot be read again."""
    out = landing.unload_table(read_invoice_lines(spark, root), scratch_path(spark, "unload"))
    rows, rejected = landing.read_invoice_csv(spark, out, encoding="UTF-8")
    if not rejected.isEmpty():
        raise ValueError(f"the unloaded files in {out} hold lines that do not parse")
    return rows


def load_csv(spark: SparkSession, path: str, rejected_path: str, encoding: str = "windows-1252") -> DataFrame:
    """Invoice lines of landed CSV files.  Lines that do not parse are written to
    ``rejected_path`` as Parquet, with their raw text."""
    rows, rejected = landing.read_invoice_csv(spark, path, encoding)
    rejected.write.mode("overwrite").parquet(rejected_path)
    return rows


def append_lines(spark: SparkSession, staged_path: str, table: str, location: str) -> tuple[DataFrame, int]:
    """Append staged cleaned lines to the warehouse table and keep every row it
    holds.  Columns are matched by name.  Returns the table and its row count."""
    staged = spark.read.parquet(staged_path)
    sinks.append_table(staged.select(*CLEAN_COLUMNS), table, location)
    lines = spark.table(table)
    return lines, lines.count()


# Cleaned lines per landing day where each code's description is the most
# frequent among rows landed on or before that day.
DAILY_LANDING_LOAD_SQL = """
WITH std AS (
  SELECT InvoiceNo, upper(StockCode) AS StockCode,
         coalesce(Description, 'No Description') AS Description,
         Quantity, InvoiceDate, UnitPrice,
         coalesce(CAST(trunc(TRY_CAST(CustomerID AS DOUBLE)) AS BIGINT), 0) AS CustomerID,
         Country, CAST(Quantity AS DOUBLE) * UnitPrice AS total_spend, landed_date
  FROM invoice_lines),
dc AS (SELECT StockCode, Description, landed_date, count(*) AS n FROM std GROUP BY ALL),
days AS (SELECT DISTINCT StockCode, landed_date FROM std),
cum AS (SELECT d.StockCode, d.landed_date, c.Description, sum(c.n) AS n
        FROM days d JOIN dc c ON c.StockCode = d.StockCode AND c.landed_date <= d.landed_date GROUP BY ALL),
best AS (SELECT StockCode, landed_date, Description FROM (
           SELECT *, row_number() OVER (PARTITION BY StockCode, landed_date ORDER BY n DESC, Description) AS rn
           FROM cum) WHERE rn = 1)
SELECT s.InvoiceNo, s.StockCode, b.Description, s.Quantity, s.InvoiceDate, s.UnitPrice, s.CustomerID, s.Country,
       s.total_spend, s.landed_date, s.landed_date AS run_date
FROM std s JOIN best b ON s.StockCode = b.StockCode AND s.landed_date = b.landed_date"""

# One row per code and unbroken run of landing days with one winning description.
PRODUCT_DIMENSION_SQL = """
WITH dc AS (
  SELECT upper(StockCode) AS StockCode, coalesce(Description, 'No Description') AS description, landed_date AS day, count(*) AS n
  FROM invoice_lines GROUP BY ALL),
days AS (SELECT DISTINCT StockCode, day FROM dc),
cum AS (SELECT d.StockCode, d.day, c.description, sum(c.n) AS n
        FROM days d JOIN dc c ON c.StockCode = d.StockCode AND c.day <= d.day GROUP BY ALL),
best AS (SELECT StockCode, day, description FROM cum
         QUALIFY row_number() OVER (PARTITION BY StockCode, day ORDER BY n DESC, description) = 1),
starts AS (SELECT * FROM best
           QUALIFY lag(description) OVER (PARTITION BY StockCode ORDER BY day) IS DISTINCT FROM description)
SELECT StockCode, CAST(row_number() OVER w AS INTEGER) AS version, description, day AS valid_from, lead(day) OVER w AS valid_to
FROM starts WINDOW w AS (PARTITION BY StockCode ORDER BY day)"""

UNLOAD_SOURCE_CSV_SQL = "SELECT * FROM invoice_lines"
