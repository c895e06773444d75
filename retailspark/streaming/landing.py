"""Structured Streaming jobs over landed invoice lines.

The source is a folder of landed Parquet files read as a stream, one or more
files per micro-batch, in arrival order.  Sinks are exactly-once: the file
sink commits through the checkpoint log, and ``foreachBatch`` sinks write
each batch's contribution under its batch id with partition overwrite, so a
batch replayed after a restart replaces its own output instead of adding to
it.  Results are then the union of committed batch outputs, folded by the
same batch operators the rest of the package uses.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from retailspark.operators import cleaning, customers
from retailspark.schema import CLEAN_COLUMNS, RAW_COLUMNS, RAW_SCHEMA


def landing_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """Landed invoice lines as a stream, oldest files first."""
    return spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_batch) \
        .option("latestFirst", "false").parquet(folder).select(*RAW_COLUMNS)


def _run(query_writer, checkpoint: str):
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    return q


def clean_landing(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Clean each batch row by row (defaults, types, totals, upper-case codes;
    no description vote) and append it to the published table exactly once."""
    cleaned = cleaning.standardize_lines(stream).select(*CLEAN_COLUMNS)
    _run(cleaned.writeStream.format("parquet").option("path", out).outputMode("append"), checkpoint)
    return stream.sparkSession.read.parquet(out)


def dedupe_landing(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Drop exact repeats of landed rows, keeping the first arrival.

    Repeats carry the same landing day, so each batch is compared with the rows
    that earlier batches wrote for its landing days.  A file may arrive however
    late and loses only rows that are already there."""
    spark = stream.sparkSession
    # The first batch needs a table to read; writing no rows replaces no batch.
    _write_batch_part(spark.createDataFrame([], stream.schema), out, 0)
    schema = StructType([*stream.schema, StructField("batch_id", LongType())])

    def apply(batch: DataFrame, batch_id: int) -> None:
        days = [r[0] for r in batch.select("landed_date").distinct().collect()]
        written = batch.sparkSession.read.schema(schema).parquet(out).filter(
            (F.col("batch_id") < batch_id) & (F.col("landed_date").isin([d for d in days if d]) | F.col("landed_date").isNull()))
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in RAW_COLUMNS]
        fresh = batch.distinct().alias("new").join(written.alias("old"), same, "left_anti")
        _write_batch_part(fresh, out, batch_id)

    _run(stream.writeStream.foreachBatch(apply), checkpoint)
    return spark.read.schema(schema).parquet(out).select(*RAW_COLUMNS)


def _write_batch_part(df: DataFrame, path: str, batch_id: int) -> None:
    df.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(path)


def daily_sales(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Keep lines, distinct invoices and signed sales per invoice day current.

    Each batch writes its per-day line and sales sums and its distinct
    (day, invoice) pairs under its batch id; a late row simply adds to the
    day it belongs to.  The current table folds all committed batches, so
    a restart neither loses nor double-counts a batch.
    """
    sums_path, pairs_path = os.path.join(out, "sums"), os.path.join(out, "pairs")

    def apply(batch: DataFrame, batch_id: int) -> None:
        b = batch.withColumn("day", F.to_date("InvoiceDate"))
        _write_batch_part(b.groupBy("day").agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(F.col("Quantity").cast("double") * F.col("UnitPrice")).alias("sales")), sums_path, batch_id)
        _write_batch_part(b.select("day", "InvoiceNo").distinct(), pairs_path, batch_id)

    _run(stream.writeStream.foreachBatch(apply), checkpoint)
    return current_daily_sales(stream.sparkSession, out)


def current_daily_sales(spark: SparkSession, out: str) -> DataFrame:
    sums = spark.read.parquet(os.path.join(out, "sums")).groupBy("day").agg(
        F.sum("lines").alias("lines"), F.sum("sales").alias("sales"))
    inv = spark.read.parquet(os.path.join(out, "pairs")).groupBy("day").agg(
        F.count_distinct("InvoiceNo").alias("invoices"))
    return sums.join(inv, "day").select("day", "lines", "invoices", "sales")


def customer_rfm(stream: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Maintain recency, frequency and monetary value per customer as lines land.

    Per-customer state is kept as per-batch partial aggregates: invoice
    header candidates (earliest line time and customer per invoice),
    (customer, invoice) pairs and spend sums.  Folding the committed batches
    gives the same profile as the batch job over every landed row, late rows
    included, because each partial aggregate is associative.
    """
    head_path, pair_path, spend_path = (os.path.join(out, p) for p in ("headers", "pairs", "spend"))

    def apply(batch: DataFrame, batch_id: int) -> None:
        lines = cleaning.drop_anonymous(cleaning.standardize_lines(batch))
        _write_batch_part(lines.groupBy("InvoiceNo").agg(
            F.min(F.struct("InvoiceDate", "CustomerID")).alias("first")), head_path, batch_id)
        _write_batch_part(lines.select("CustomerID", "InvoiceNo").distinct(), pair_path, batch_id)
        _write_batch_part(lines.groupBy("CustomerID").agg(F.sum("total_spend").alias("spend")),
                          spend_path, batch_id)

    _run(stream.writeStream.foreachBatch(apply), checkpoint)
    return current_customer_rfm(stream.sparkSession, out)


def current_customer_rfm(spark: SparkSession, out: str) -> DataFrame:
    heads = spark.read.parquet(os.path.join(out, "headers")).groupBy("InvoiceNo") \
        .agg(F.min("first").alias("f")) \
        .select("InvoiceNo", F.col("f.InvoiceDate").alias("InvoiceDate"), F.col("f.CustomerID").alias("CustomerID"))
    seq = customers._sequenced_headers(heads)
    rec = customers._recency_from(seq, customers._latest_header_time(heads))
    freq = spark.read.parquet(os.path.join(out, "pairs")).groupBy("CustomerID") \
        .agg(F.count_distinct("InvoiceNo").alias("frequency"))
    mon = spark.read.parquet(os.path.join(out, "spend")).groupBy("CustomerID").agg(F.sum("spend").alias("monetary"))
    return freq.join(mon, "CustomerID").join(rec, "CustomerID", "left") \
        .select("CustomerID", "recency", "frequency", "monetary")
