"""Held-out folds and bounded training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str) -> Column:
    """True for the third of the documents that no model may learn from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(docs: DataFrame) -> DataFrame:
    return docs.filter(F.col("doc_id").isNotNull() & ~held_out("doc_id"))


def sampled(docs: DataFrame, group: str, size: int) -> DataFrame:
    """About ``size`` rows in all, an equal share for every value of ``group``.

    Rows are picked by a hash of ``doc_id``, so reruns pick the same ones.  Only
    the group sizes, one row per value, reach the driver.
    """
    counts = {r[group]: r["n"] for r in docs.groupBy(group).agg(F.count("*").alias("n")).collect()}
    if not counts:
        return docs
    share = size / len(counts)
    kept = F.lit(False)
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1_000_003)) / 1_000_003
    for value, n in sorted(counts.items(), key=lambda c: str(c[0])):
        kept = kept | ((F.col(group) == F.lit(value)) & (draw < share / n))
    return docs.filter(kept)
