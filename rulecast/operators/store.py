"""The key-value attribute store: compaction, current values, changes and history.

Store rows are (entity_type, entity_id, column_name, value, dt, published_at).
Reruns publish a key of a snapshot again; the later publication wins. Every
reduction below is an aggregate keyed on the attribute key, pre-aggregated
map-side, so no key's rows are ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEY = ("entity_type", "entity_id", "column_name")


def compact(store: DataFrame) -> DataFrame:
    """Per (key, dt) the row with the greatest published_at; NULL values kept."""
    last = F.max(F.struct("published_at", "value")).alias("_last")
    return store.groupBy(*KEY, "dt").agg(last).select(
        *KEY, "dt", F.col("_last.value").alias("value"), F.col("_last.published_at").alias("published_at"))


def latest(store: DataFrame) -> DataFrame:
    """Per key the row of the greatest dt, then the greatest published_at."""
    newest = F.max(F.struct("dt", "published_at", "value")).alias("_n")
    return store.groupBy(*KEY).agg(newest).select(
        *KEY, F.col("_n.value").alias("value"), F.col("_n.dt").alias("dt"),
        F.col("_n.published_at").alias("published_at"))


def differs(a: Column, b: Column) -> Column:
    """Values differ; two NULLs are equal, NULL and a text differ."""
    return ~a.eqNullSafe(b)


def changes(compacted: DataFrame, from_dt: Column, to_dt: Column) -> DataFrame:
    """Keys added, removed or changed between two snapshots of the store."""
    old = compacted.where(F.col("dt") == from_dt).select(*KEY, F.col("value").alias("old_value"), F.lit(True).alias("_o"))
    new = compacted.where(F.col("dt") == to_dt).select(*KEY, F.col("value").alias("new_value"), F.lit(True).alias("_n"))
    both = old.join(new, list(KEY), "full")
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(differs(F.col("old_value"), F.col("new_value")), F.lit("changed"))
    )
    return both.select(*KEY, change.alias("change"), "old_value", "new_value").where(F.col("change").isNotNull())


def history(compacted: DataFrame) -> DataFrame:
    """Validity intervals: runs of equal values over each key's own snapshots."""
    w = Window.partitionBy(*KEY).orderBy("dt")
    starts = compacted.select(
        *KEY, "dt", "value",
        F.coalesce(differs(F.col("value"), F.lag("value").over(w)) | F.lag("dt").over(w).isNull(),
                   F.lit(True)).alias("_start"),
    )
    runs = starts.withColumn("_run", F.sum(F.col("_start").cast("int")).over(w))
    intervals = runs.groupBy(*KEY, "_run").agg(
        F.min("dt").alias("valid_from"),
        F.count(F.lit(1)).alias("n_snapshots"),
        F.first("value").alias("value"),
    )
    wn = Window.partitionBy(*KEY).orderBy("valid_from")
    return intervals.select(
        *KEY, "value", "valid_from", F.lead("valid_from").over(wn).alias("valid_to"), "n_snapshots")


def failing_runs(checked: DataFrame, entity: str = "entity_id") -> DataFrame:
    """Unbroken runs of failures per entity, over the snapshots in which it was checked.

    ``checked``: (entity, dt, fails), one row per check. ``closed_dt`` is the next check, which passed; null while the run is open.
    """
    in_order = Window.partitionBy(entity).orderBy("dt")
    starts = F.col("fails") & ~F.coalesce(F.lag("fails").over(in_order), F.lit(False))
    runs = checked.select(entity, "dt", "fails", F.sum(starts.cast("int")).over(in_order).alias("_run"), F.lead("dt").over(in_order).alias("_next"))
    return (runs.where("fails").groupBy(entity, "_run")
            .agg(F.min("dt").alias("opened_dt"), F.max("dt").alias("last_failed_dt"), F.max_by("_next", "dt").alias("closed_dt"), F.count("*").alias("n_failed"))
            .drop("_run"))
