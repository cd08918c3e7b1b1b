"""Reading the enrichment inputs by table name.

A table called ``name`` lives at ``<base>/<name>.parquet`` (a file or a folder of
part files). Columns keep their stored names; jobs prefix them where they are
merged into a profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .schemas import SCHEMAS


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def zoneless(schema: T.StructType) -> T.StructType:
    """``schema`` with its times as wall-clock times, which the session's time zone doesn't move.

    Files are read with it, whether they hold their times with a time zone or without.
    """
    return T.StructType([T.StructField(f.name, T.TimestampNTZType()) if isinstance(f.dataType, T.TimestampType) else f
                         for f in schema])


def as_declared(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Wall-clock times as the same times of the session's zone, the declared type."""
    return df.select(*[F.col(f.name).cast(f.dataType) if isinstance(f.dataType, T.TimestampType) else f.name for f in schema])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one input table; known tables are read with their declared schema."""
    path, schema = table_path(base, name), SCHEMAS.get(name)
    if schema is None:
        return spark.read.parquet(path)
    return as_declared(spark.read.schema(zoneless(schema)).parquet(path), schema)


class Catalog:
    """Table name -> DataFrame, read lazily from one base location.

    Tables can be overridden, which is how tests and incremental jobs substitute
    a prepared input (for example a stream's accumulated links) for a stored one.
    """

    def __init__(self, spark: SparkSession, base: str | None = None, **tables: DataFrame):
        self.spark = spark
        self.base = base
        self._tables: dict[str, DataFrame] = dict(tables)

    def __call__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.base is None:
                raise KeyError(f"unknown table {name!r}")
            self._tables[name] = read_table(self.spark, self.base, name)
        return self._tables[name]

    def with_table(self, name: str, df: DataFrame) -> "Catalog":
        tables = dict(self._tables)
        tables[name] = df
        return Catalog(self.spark, self.base, **tables)
