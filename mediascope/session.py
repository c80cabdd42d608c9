"""Spark session defaults for the analytics jobs.

Every job works in UTC: dates, ISO weeks and day buckets are UTC by definition,
so the session time zone is pinned. Adaptive query execution stays on so
shuffle partition counts, join strategies and skewed partitions are re-planned
at run time from real sizes.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "mediascope", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the defaults above, then ``conf`` on top."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    Iterative jobs cut their lineage with ``DataFrame.checkpoint()`` into this
    folder. It must be set by whoever owns the cluster; the jobs never invent a
    machine-local folder themselves.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("spark.checkpoint.dir is not set; iterative jobs need a shared checkpoint folder")
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def stage_path(spark: SparkSession, name: str) -> str:
    """A fresh folder for a stage table under the session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/stages/{name}-{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a stage table of its own and read back, for results that are used more than once."""
    path = stage_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
