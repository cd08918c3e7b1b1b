"""Current value of every stored attribute, maintained from the publication stream.

Per batch the newest publication of each key is kept (greatest dt, then
published_at); the table is the same maximum over all batches. Because the
maximum does not depend on order, a publication arriving late for an older dt
never replaces a newer value, whatever the batch split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ..operators.store import KEY, latest
from ..sources.devices import STORE
from ..sources.schemas import ATTRIBUTE_STORE
from .common import compact, read_log, read_stream, run_root, run_until_caught_up, write_batch

STORE_LOG = T.StructType([
    *[T.StructField(k, T.StringType()) for k in KEY],
    T.StructField("value", T.StringType()),
    T.StructField("dt", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])


def maintain_latest(spark: SparkSession, base: str, out_root: str, max_files_per_trigger: int | None = None) -> None:
    stream = read_stream(spark, base, STORE, ATTRIBUTE_STORE, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(latest(batch), f"{out_root}/latest_log", batch_id)

    run_until_caught_up(stream, handle, f"{out_root}/_checkpoint")


def current_values(spark: SparkSession, out_root: str) -> DataFrame:
    return latest(read_log(spark, f"{out_root}/latest_log", STORE_LOG).drop("batch_id"))


def compact_values(spark: SparkSession, out_root: str) -> int | None:
    return compact(spark, f"{out_root}/latest_log", STORE_LOG, lambda log: latest(log.drop("batch_id")))


def streaming_store_latest(spark: SparkSession, base: str) -> DataFrame:
    """Stream attribute_store publications and return the current value of every key."""
    root = run_root(spark, "streaming_store_latest")
    maintain_latest(spark, base, root)
    return current_values(spark, root)
