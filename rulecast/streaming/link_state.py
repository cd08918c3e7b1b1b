"""The links that hold now, kept from the streams of links made, dropped and restored.

Both tables are read as one stream of events. Each batch is reduced to the last event of every link it
touches, drops included, and the table is the last event of each link over all batches.
So a late drop removes nothing that was restored since, a late link revives nothing that was
dropped since, and a drop may arrive before the row that made its link.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.link_events import LINK, event_rows, last_event, rejected_events, valid_events
from ..sources.devices import CHANGES, RECORDS, SOURCES
from ..sources.schemas import DEVICE_RECORD, LINK_CHANGE
from .common import compact, read_log, read_stream, run_root, run_until_caught_up, write_batch

EVENT_LOG = T.StructType([
    *[T.StructField(c, T.StringType()) for c in LINK],
    T.StructField("dt", T.StringType()),
    T.StructField("at", T.TimestampType()),
    T.StructField("dropped", T.BooleanType()),
])


def _fold(events: DataFrame) -> DataFrame:
    return events.groupBy(*LINK).agg(last_event().alias("last")).select(*LINK, "last.*")


def maintain_links(spark: SparkSession, base: str, out_root: str, max_files_per_trigger: int | None = None) -> None:
    """Takes in everything available in both streams; resumable from ``out_root/_checkpoint``."""
    rows = event_rows(read_stream(spark, base, RECORDS, DEVICE_RECORD, max_files_per_trigger),
                      read_stream(spark, base, CHANGES, LINK_CHANGE, max_files_per_trigger))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(_fold(valid_events(batch, SOURCES)), f"{out_root}/events_log", batch_id)
        write_batch(rejected_events(batch, SOURCES), f"{out_root}/quarantine_log", batch_id)

    run_until_caught_up(rows, handle, f"{out_root}/_checkpoint")


def holding_links(spark: SparkSession, out_root: str) -> DataFrame:
    """The links whose last event so far makes or restores them, and since when."""
    return (_fold(read_log(spark, f"{out_root}/events_log", EVENT_LOG)).where(~F.col("dropped"))
            .select(*LINK, F.col("at").alias("changed_at")))


def compact_link_state(spark: SparkSession, out_root: str) -> int | None:
    """Folds the log to one event per link; dropped links stay in it, so that late rows can't revive them."""
    return compact(spark, f"{out_root}/events_log", EVENT_LOG, _fold)


def streaming_link_state(spark: SparkSession, base: str) -> DataFrame:
    """Stream device_record and link_change, and return the links that hold at the end."""
    root = run_root(spark, "streaming_link_state")
    maintain_links(spark, base, root)
    return holding_links(spark, root)
