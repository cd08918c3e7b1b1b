"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ..session import checkpoint_dir


def new_folder(spark: SparkSession) -> str:
    """A folder name of its own below the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/tables-{uuid.uuid4().hex}"


def stored(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """The same rows, read back from Parquet in the shared folder.

    They are computed once, lost executors cost nothing, and later plans start afresh:
    neither the lineage nor the constraints that the optimizer has inferred grow with each step of a loop.
    """
    path = new_folder(df.sparkSession)
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
