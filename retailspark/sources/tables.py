"""Readers for the Parquet tables of a table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from retailspark.schema import RAW_COLUMNS


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table ``<root>/<name>.parquet``.

    Scans are lazy: projections and filters of the caller reach the Parquet
    reader as pruned columns and pushed filters.
    """
    return spark.read.parquet(table_path(root, name))


def read_invoice_lines(spark: SparkSession, root: str) -> DataFrame:
    """Landed invoice lines with the source columns in table order."""
    return read_table(spark, root, "invoice_lines").select(*RAW_COLUMNS)


def read_lines(spark: SparkSession, path: str, run_date=None) -> DataFrame:
    """Published cleaned lines, optionally one run date only; the date filter
    prunes the ``run_date=`` partition folders before any file is opened."""
    from pyspark.sql import functions as F

    df = spark.read.parquet(path)
    if run_date is not None:
        df = df.filter(F.col("run_date") == F.lit(str(run_date)).cast("date"))
    return df
