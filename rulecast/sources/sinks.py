"""Writing the enrichment outputs.

Every writer is restartable: a partition or version becomes visible only at its
job commit, and rerunning after a stop rewrites exactly what the stopped run
would have written, never doubling it. Writers never delete anything they did
not create in the same run.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def overwrite_partitions(df: DataFrame, path: str, *partition_by: str) -> None:
    """Replace only the partitions present in ``df`` (dynamic partition overwrite)."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_by).parquet(path))


def _progress(path: str) -> str:
    # a leading underscore keeps the progress log out of readers of the table itself
    return f"{path.rstrip('/')}/_committed"


def mark_committed(spark: SparkSession, path: str, column: str, value: str) -> None:
    """Record that partition ``column=value`` of ``path`` has been committed."""
    (spark.createDataFrame([(column, value)], "column string, value string")
     .coalesce(1).write.mode("append").parquet(_progress(path)))


def completed_partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """Values of ``column`` whose partitions of ``path`` are recorded as committed."""
    try:
        log = spark.read.schema("column string, value string").parquet(_progress(path))
        rows = log.where(F.col("column") == column).select("value").distinct().collect()
    except Exception as e:
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return set()
        raise
    return {r[0] for r in rows}


def write_partition(df: DataFrame, path: str, column: str, value: str, sub_partitions: tuple[str, ...] = (),
                    content: str = "") -> None:
    """Write one partition as its own job, then record it as committed, with the
    ``content`` it was made from. A stop between the two only means the partition is
    written again, identically."""
    writer = df.drop(column).write.mode("overwrite")
    if sub_partitions:
        writer = writer.partitionBy(*sub_partitions)
    writer.parquet(f"{path.rstrip('/')}/{column}={value}")
    mark_committed(df.sparkSession, path, column, f"{value}{content}")


def new_version(table_root: str) -> tuple[str, str]:
    """(version id, folder) for a complete new version of a table, ordered by creation time."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%d%H%M%S%f")
    version = f"{stamp}-{uuid.uuid4().hex[:8]}"
    return version, f"{table_root.rstrip('/')}/version={version}"


def write_version(df: DataFrame, table_root: str) -> str:
    """Write ``df`` as a new version and record it committed; readers use the newest
    committed version, so a half-written one is never read. Returns the folder."""
    version, folder = new_version(table_root)
    df.write.mode("errorifexists").parquet(folder)
    mark_committed(df.sparkSession, table_root, "version", version)
    return folder


def latest_version(spark: SparkSession, table_root: str) -> str | None:
    """Newest committed version folder of a versioned table, or None."""
    done = completed_partitions(spark, table_root, "version")
    return f"{table_root.rstrip('/')}/version={max(done)}" if done else None
