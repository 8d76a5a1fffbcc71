"""New folders for intermediate tables in the storage that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from opslens.session import checkpoint_root


def new_folder(spark: SparkSession, purpose: str) -> str:
    """The path of a folder that no other run uses, under the session's checkpoint folder."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex}"


def written(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to shared storage and return the stored table, so later plans start from files."""
    spark, folder = df.sparkSession, new_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
