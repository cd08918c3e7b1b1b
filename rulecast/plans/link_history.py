"""How the links between devices and raw records change from snapshot to snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.link_events import LINK, event_rows, last_event, valid_events
from ..sources.devices import CHANGES, RECORDS, SOURCES
from ..sources.tables import read_table


def link_churn(spark: SparkSession, base: str) -> DataFrame:
    """Per snapshot date and source, the links that held before, were added, dropped, or went and came back.

    Works on the snapshots in which something happened to a link, not on every link in every snapshot:
    one row per link and such date, each compared with the link's previous one.
    """
    events = valid_events(event_rows(read_table(spark, base, RECORDS), read_table(spark, base, CHANGES)), SOURCES)
    states = (events.groupBy(*LINK, "dt").agg(last_event().alias("last"), F.bool_or("dropped").alias("ended"), F.bool_or(~F.col("dropped")).alias("began"))
              .withColumn("holds", ~F.col("last.dropped")))
    held = F.coalesce(F.lag("holds").over(Window.partitionBy(*LINK).orderBy("dt")), F.lit(False))
    steps = states.withColumn("held", held)
    counts = steps.groupBy("dt", "source").agg(
        F.count_if(F.col("holds") & ~F.col("held")).alias("added"), F.count_if(~F.col("holds") & F.col("held")).alias("dropped"),
        F.count_if((F.col("holds") == F.col("held")) & F.when(F.col("held"), F.col("ended")).otherwise(F.col("began"))).alias("flapped"))
    # every date has a row for every source: a date's zeros are added before the counts are summed
    zeros = counts.select("dt").distinct().select(
        "dt", F.explode(F.array(*map(F.lit, SOURCES))).alias("source"), *[F.lit(0).cast("long").alias(c) for c in ("added", "dropped", "flapped")])
    whole = counts.unionByName(zeros).groupBy("dt", "source").agg(*[F.sum(c).alias(c) for c in ("added", "dropped", "flapped")])
    by_date = Window.partitionBy("source").orderBy("dt")
    before = F.sum(F.col("added") - F.col("dropped")).over(by_date.rowsBetween(Window.unboundedPreceding, -1))
    return whole.select("dt", "source", F.lag("dt").over(by_date).alias("prev_dt"), F.coalesce(before, F.lit(0)).alias("n_before"),
                        F.col("added").alias("n_added"), F.col("dropped").alias("n_dropped"), F.col("flapped").alias("n_flapped"))
