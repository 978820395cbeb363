"""Intermediate tables in the folder that the driver and all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from jobtrail.session import checkpoint_root


def new_path(spark: SparkSession, name: str) -> str:
    """A path below the session's checkpoint folder that nothing else uses.

    A session without one raises an error: executors would not see each other's local folders.
    """
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a frame as a new Parquet table and read it back.

    This computes the frame once and cuts its lineage: a lost executor costs a reread,
    not a recomputation, and later plans see the table's real size.
    """
    spark = df.sparkSession
    path = new_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
