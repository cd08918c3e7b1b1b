"""Continuous link validation: a deduplicated link table kept current.

Each micro-batch is validated; invalid rows go to a quarantine log with their
reason, valid rows are reduced to one row per link with its least linked_at.
The link table is the minimum per link over all batches, so late rows (any
lateness) lower ``first_linked_at`` correctly and a link never appears twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators import links as L
from ..sources.devices import RECORDS, SOURCES
from ..sources.schemas import DEVICE_RECORD
from .common import compact, read_log, read_stream, run_root, run_until_caught_up, write_batch

LINK_LOG = T.StructType([
    T.StructField("entity_id", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("raw_id", T.StringType()),
    T.StructField("first_linked_at", T.TimestampType()),
])


def batch_links(batch: DataFrame) -> DataFrame:
    return L.valid_rows(batch, SOURCES).groupBy(
        "entity_id", F.col("raw_table_name").alias("source"), "raw_id"
    ).agg(F.min("linked_at").alias("first_linked_at"))


def ingest_links(spark: SparkSession, base: str, out_root: str, max_files_per_trigger: int | None = None) -> None:
    """Run the ingest over everything available; resumable from ``out_root/_checkpoint``."""
    stream = read_stream(spark, base, RECORDS, DEVICE_RECORD, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch_links(batch), f"{out_root}/links_log", batch_id)
        write_batch(L.quarantine(batch, SOURCES), f"{out_root}/quarantine_log", batch_id)

    run_until_caught_up(stream, handle, f"{out_root}/_checkpoint")


def _fold(log: DataFrame) -> DataFrame:
    return log.groupBy("entity_id", "source", "raw_id").agg(F.min("first_linked_at").alias("first_linked_at"))


def current_links(spark: SparkSession, out_root: str) -> DataFrame:
    """The link table: one row per link with its least linked_at over all batches."""
    return _fold(read_log(spark, f"{out_root}/links_log", LINK_LOG))


def compact_links(spark: SparkSession, out_root: str) -> int | None:
    return compact(spark, f"{out_root}/links_log", LINK_LOG, _fold)


def streaming_link_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Stream device_record through validation and return the resulting link table."""
    root = run_root(spark, "streaming_link_ingest")
    ingest_links(spark, base, root)
    return current_links(spark, root)
