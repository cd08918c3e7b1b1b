"""Hourly counts of arriving valid links, however late they arrive.

Each batch is counted on its own and stored as that batch's partition; a window's count is the
sum over all batches. So no row is ever too late to count, a replayed batch replaces its
own counts, and nothing is kept in memory between batches.

A window counts as closed once a link 31 days past its end has been seen. That is worked out on reading, and a row
that still arrives afterwards corrects the window's count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.time import wall_clock
from ..operators import links as L
from ..sources.devices import RECORDS, SOURCES
from ..sources.schemas import DEVICE_RECORD
from .common import compact, read_log, read_stream, run_root, run_until_caught_up, write_batch

LATENESS = "31 days"

COUNT_LOG = T.StructType([
    T.StructField("source", T.StringType()),
    T.StructField("window_start", T.TimestampType()),
    T.StructField("n_rows", T.LongType()),
    T.StructField("newest", T.TimestampType()),
])


def batch_counts(batch: DataFrame) -> DataFrame:
    """Valid rows per source and hour of the wall clock, and the newest time among them."""
    return (L.valid_rows(batch, SOURCES)
            .groupBy(F.col("raw_table_name").alias("source"), F.date_trunc("hour", "linked_at").alias("window_start"))
            .agg(F.count("*").alias("n_rows"), F.max("linked_at").alias("newest")))


def count_arrivals(spark: SparkSession, base: str, out_root: str, max_files_per_trigger: int | None = None) -> None:
    """Counts everything available; resumable from ``out_root/_checkpoint``."""
    stream = read_stream(spark, base, RECORDS, DEVICE_RECORD, max_files_per_trigger)
    run_until_caught_up(stream, lambda batch, batch_id: write_batch(batch_counts(batch), f"{out_root}/counts_log", batch_id),
                        f"{out_root}/_checkpoint")


def _fold(log: DataFrame) -> DataFrame:
    return log.groupBy("source", "window_start").agg(F.sum("n_rows").alias("n_rows"), F.max("newest").alias("newest"))


def window_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """The count of every window so far, and whether it is closed."""
    counts = _fold(read_log(spark, f"{out_root}/counts_log", COUNT_LOG))
    newest = counts.select(F.max(wall_clock(F.col("newest")))).scalar()
    end = wall_clock(F.col("window_start")) + F.expr("INTERVAL 1 HOUR")
    return counts.select("source", "window_start", "n_rows", (end + F.expr(f"INTERVAL {LATENESS}") <= newest).alias("closed"))


def compact_counts(spark: SparkSession, out_root: str) -> int | None:
    return compact(spark, f"{out_root}/counts_log", COUNT_LOG, _fold)


def link_arrivals_hourly(spark: SparkSession, base: str) -> DataFrame:
    """Stream device_record and return valid link rows per source and hour."""
    root = run_root(spark, "link_arrivals_hourly")
    count_arrivals(spark, base, root)
    return window_counts(spark, root).drop("closed")
