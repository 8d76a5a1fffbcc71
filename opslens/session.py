"""Spark session settings the library relies on, and the shared checkpoint folder.

Jobs are plain DataFrame plans, so they run on any session. The settings
below are what the jobs are tuned for: UTC session time (so rendered dates
are UTC), adaptive execution (runtime broadcast of small directory tables,
partition coalescing and skew-join splitting), Parquet timestamps with
statistics, so that filters on time skip blocks of rows, and no web UI.
"""

from __future__ import annotations

from pyarrow import fs
from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, *, app_name: str = "opslens", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for k, v in RECOMMENDED_CONF.items():
        b = b.config(k, v)
    if shuffle_partitions:
        b = b.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    return b.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Streaming checkpoints, stored intermediate tables and stream-owned tables
    live under it. Where the setting is absent, a folder in the warehouse,
    which all executors share too, takes its place for this session.
    """
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
        spark.conf.set("spark.checkpoint.dir", value)
    return value.rstrip("/")


def open_store(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a shared folder, for small files that tasks read and write themselves, and the path in it.

    Folders come as plain paths, as ``file:/...`` and as URIs of other stores.
    """
    if "://" in folder or folder.startswith("file:"):
        return fs.FileSystem.from_uri(folder)
    return fs.LocalFileSystem(), folder


def cut_lineage(df):
    """Materialise ``df`` in the shared checkpoint folder and return it with a short plan.

    Used for small derived tables that many later plans read (such as a
    cycle's collection decisions), so each reader scans them instead of
    re-planning and recomputing their whole derivation. The checkpoint is
    reliable (it survives executor loss), unlike a local one.
    """
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession) + "/lineage")
    return df.checkpoint(eager=True)
