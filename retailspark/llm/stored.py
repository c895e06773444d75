"""Intermediate results as tables in the shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from retailspark.session import scratch_path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    Later steps survive lost executors, and their plans start afresh: in loops a
    checkpoint would carry along all that was known about earlier plans.
    """
    path = scratch_path(df.sparkSession, "step")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
