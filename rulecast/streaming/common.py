"""Shared pieces of the streaming jobs.

Every job follows one pattern that survives restarts and executor loss:

* the source is a file stream read with the table's declared schema;
* ``foreachBatch`` pre-aggregates each micro-batch and writes it as its own
  ``batch_id=<n>`` partition of an output log, replacing that partition whole;
  a batch replayed after a stop therefore overwrites its own output and never
  doubles it, and Spark's checkpoint decides which batch comes next;
* readers see the table through an aggregating view over the log (merge on
  read), which yields the same rows whatever the batch split or arrival order;
  ``compact`` folds the log into one committed snapshot when it grows, after
  which readers read the snapshot and only the batches written since.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpoint_dir
from ..sources import sinks
from ..sources.tables import as_declared, zoneless


def stream_path(base: str, name: str) -> str:
    """File-stream path of table ``name``: a glob matching ``<name>.parquet``
    whether it is a single file or a folder of part files."""
    return f"{base.rstrip('/')}/{name}.parque[t]"


def read_stream(spark: SparkSession, base: str, name: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(zoneless(schema))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return as_declared(reader.parquet(stream_path(base, name)), schema)


def write_batch(df: DataFrame, log_root: str, batch_id: int) -> None:
    """Write one micro-batch's rows as partition ``batch_id``, replacing it whole."""
    df.write.mode("overwrite").parquet(f"{log_root.rstrip('/')}/batch_id={batch_id}")


def _read_batches(spark: SparkSession, log_root: str, full: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(full).parquet(log_root)
    except Exception as e:  # the log folder does not exist before the first batch
        if "PATH_NOT_FOUND" in str(e) or "does not exist" in str(e):
            return spark.createDataFrame([], full)
        raise


def read_log(spark: SparkSession, log_root: str, schema: T.StructType) -> DataFrame:
    """All batches written so far (empty before the first one): the newest
    compacted snapshot, if any, plus the batches written after it."""
    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    batches = _read_batches(spark, log_root, full)
    done = sinks.completed_partitions(spark, f"{log_root.rstrip('/')}/_compacted", "upto")
    if not done:
        return batches
    upto = max(int(u) for u in done)
    snapshot = _read_batches(spark, f"{log_root.rstrip('/')}/_compacted/upto={upto}", schema)
    return (snapshot.withColumn("batch_id", F.lit(upto).cast("long"))
            .unionByName(batches.where(F.col("batch_id") > F.lit(upto))))


def compact(spark: SparkSession, log_root: str, schema: T.StructType,
            reduce: Callable[[DataFrame], DataFrame], partition_by: tuple[str, ...] = ()) -> int | None:
    """Fold every batch written so far into one snapshot, so readers stop scanning
    old batches (they are skipped by partition pruning; nothing is deleted).

    ``reduce`` maps the log (with ``batch_id``) to the rows that stand for it,
    with the log's columns; its rows are stored under the newest batch id. Run
    it between batches. Returns that batch id, or None for an empty log.
    """
    log = read_log(spark, log_root, schema)
    upto = log.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    folded = reduce(log.where(F.col("batch_id") <= F.lit(upto))).select(*[f.name for f in schema.fields])
    sinks.write_partition(folded.withColumn("upto", F.lit(str(upto))), f"{log_root.rstrip('/')}/_compacted",
                          "upto", str(upto), partition_by)
    return upto


def run_until_caught_up(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process everything available now, batch by batch, then stop."""
    q = (stream.writeStream.foreachBatch(handler)
         .option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start())
    q.awaitTermination()


def run_root(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder.

    The folder comes from ``spark.checkpoint.dir``; only when the session leaves
    it unset (local runs, tests) is a new local temporary folder used.
    """
    base = checkpoint_dir(spark)
    return f"{base.rstrip('/')}/{job}/{uuid.uuid4().hex}"
