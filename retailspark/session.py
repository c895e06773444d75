"""Spark session settings and shared-storage helpers."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings that every job relies on.  Adaptive execution re-plans joins and
# shuffle sizes from runtime statistics, splits skewed join partitions, and
# only turns a join into a broadcast when the measured side is below
# ``spark.sql.adaptive.autoBroadcastJoinThreshold``.
# ``spark.sql.shuffle.partitions`` is left to the cluster: set it generously
# (several times the cores) and adaptive execution coalesces shuffle output
# to the advisory size, while ``maxPartitionBytes`` bounds each scan split.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "retailspark", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's settings.

    On a cluster ``master`` stays ``None`` so that ``spark-submit`` decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` as the cluster names it.  Only when the
    setting is absent (a local run) a folder under the system temp dir is
    chosen and registered, so that every later call agrees on it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster")
        base = os.environ.get("TMPDIR", "/tmp")
        root = os.path.join(base, f"retailspark-checkpoints-{uuid.uuid4().hex[:12]}")
        spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint root for one run's output."""
    return os.path.join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def materialize(df):
    """Compute ``df`` once and cut its lineage with a reliable checkpoint in
    the shared checkpoint folder.

    Used for results that later steps reread many times (scaled features,
    segmented profiles, daily series): they survive executor loss without
    recomputation and hold no executor memory after the step.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df):
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    For large tables that several later steps read: each reads only the columns it
    needs, and nothing before the write runs again.
    """
    path = scratch_path(df.sparkSession, "stored")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
