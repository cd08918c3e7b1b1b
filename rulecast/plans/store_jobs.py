"""Jobs over the key-value attribute store: reading it back, auditing it and
publishing new context into it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import snapshot_midnight, wall_clock, whole_units_between
from ..operators import store as S
from ..operators.inventory import latest_dt, snapshot
from ..operators.reshape import pivot_context
from ..operators.rules import load_rules
from ..sources import sinks
from ..sources.devices import INVENTORY, RULES, STORE
from ..sources.tables import Catalog, read_table
from .enrichment import DEVICE, all_types_context


def _store(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, STORE)


def latest_context(spark: SparkSession, base: str) -> DataFrame:
    """Current stored value of every attribute key."""
    return S.latest(_store(spark, base))


def store_compact(spark: SparkSession, base: str) -> DataFrame:
    """One row per key and snapshot: its last publication."""
    return S.compact(_store(spark, base))


def write_compacted_store(spark: SparkSession, base: str, out: str) -> list[str]:
    """Rewrite the store compacted, one dt partition per job into ``out``.

    Each snapshot is compacted on its own (partition pruning reads only its
    rows when the store is partitioned by dt) and recorded, when committed, with a checksum
    of its stored rows. A stopped rewrite resumes with the remaining snapshots; one
    that has got further publications since is written again. Returns the dts written.
    """
    store = _store(spark, base)
    digest = F.concat_ws(":", F.lit(""), F.count("*"), F.bit_xor(F.xxhash64(*store.columns)), F.sum(F.hash(*store.columns).cast("long")))
    # one row per snapshot: planning metadata, not data
    contents = {r[0]: r[1] for r in store.groupBy("dt").agg(digest).collect()}
    done = sinks.completed_partitions(spark, out, "dt")
    pending = sorted(d for d, content in contents.items() if f"{d}{content}" not in done)
    for d in pending:
        sinks.write_partition(S.compact(store.where(F.col("dt") == d)), out, "dt", d, content=contents[d])
    return pending


def _two_latest(values: DataFrame, column: str = "dt"):
    """Scalar subqueries for the second greatest and the greatest distinct value."""
    newest = values.select(F.max(column)).scalar()
    second = values.where(F.col(column) < newest).select(F.max(column)).scalar()
    return second, newest


def context_changes(spark: SparkSession, base: str, from_dt: str | None = None, to_dt: str | None = None) -> DataFrame:
    """Attributes added, removed or changed between two store snapshots
    (default the two newest)."""
    store = _store(spark, base)
    second, newest = _two_latest(store)
    f = F.lit(from_dt) if from_dt is not None else second
    t = F.lit(to_dt) if to_dt is not None else newest
    return S.changes(S.compact(store), f, t)


def attribute_history(spark: SparkSession, base: str) -> DataFrame:
    """Validity intervals of every stored attribute."""
    return S.history(S.compact(_store(spark, base)))


def flapping_attributes(spark: SparkSession, base: str, min_changes: int = 2) -> DataFrame:
    """Stored attributes whose value changed at least ``min_changes`` times over the
    snapshots they were published for: unstable rules or inputs to look at.

    Built on the validity intervals; a change is the start of a new interval.
    """
    intervals = S.history(S.compact(_store(spark, base)))
    return (
        intervals.groupBy(*S.KEY)
        .agg((F.count(F.lit(1)) - 1).alias("n_changes"), F.min("valid_from").alias("first_dt"),
             F.max("valid_from").alias("last_change_dt"), F.sum("n_snapshots").alias("n_snapshots"))
        .where(F.col("n_changes") >= F.lit(min_changes))
    )


def attribute_value_trend(spark: SparkSession, base: str) -> DataFrame:
    """Devices per attribute value and snapshot, for tracking classification drift."""
    c = S.compact(_store(spark, base))
    return c.groupBy("entity_type", "column_name", "value", "dt").agg(
        F.count(F.lit(1)).alias("n_entities"))


def late_publications(spark: SparkSession, base: str, max_lag_hours: int = 168) -> DataFrame:
    """Store rows published more than ``max_lag_hours`` after their snapshot date."""
    s = _store(spark, base)
    lag = whole_units_between(snapshot_midnight(F.col("dt")), wall_clock(F.col("published_at")), 3600)
    return (
        s.select("entity_type", "entity_id", "column_name", "dt", "published_at", lag.alias("lag_hours"))
        .where(F.col("lag_hours") > F.lit(max_lag_hours))
    )


def store_orphan_attributes(spark: SparkSession, base: str) -> DataFrame:
    """Stored keys no longer backed by a rule of their type or by any inventory device."""
    keys = _store(spark, base).select(*S.KEY).distinct()
    rules = read_table(spark, base, RULES).select(
        "entity_type", F.col("name").alias("column_name"), F.lit(True).alias("_rule")).distinct()
    devices = read_table(spark, base, INVENTORY).select("entity_id", F.lit(True).alias("_device")).distinct()
    reason = (
        F.when(F.col("_rule").isNull(), F.lit("unknown_rule"))
        .when(F.col("_device").isNull(), F.lit("unknown_entity"))
    )
    return (
        keys.join(rules, ["entity_type", "column_name"], "left")
        .join(devices, "entity_id", "left")
        .select(*S.KEY, reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def stored_consumer_view(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Consumer view rebuilt from the store: snapshot rows with their latest stored
    device attributes pivoted into columns named by the device rules."""
    catalog = Catalog(spark, base)
    names = [r.name for r in load_rules(catalog(RULES), DEVICE)]
    current = S.latest(catalog(STORE)).where(
        (F.col("entity_type") == DEVICE) & F.col("column_name").isin(names))
    wide = pivot_context(current, names)
    snap = snapshot(catalog(INVENTORY), dt)
    return snap.join(wide, "entity_id", "inner").select(*snap.columns, *names)


def approx_distinct_entities_per_value(spark: SparkSession, base: str, lg_k: int = 14) -> DataFrame:
    """Estimated distinct devices that ever carried each stored value.

    Uses mergeable HLL sketches, pre-aggregated map-side with a fixed-size
    buffer per group; small groups are held as exact coupon lists by the sketch.
    """
    s = _store(spark, base)
    return s.groupBy("entity_type", "column_name", "value").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("entity_id", lg_k)).cast("double").alias("est_entities"))


# ---- publishing --------------------------------------------------------------------------


def _publish_dt(catalog: Catalog, dt: str | None):
    return F.lit(dt) if dt is not None else latest_dt(catalog(INVENTORY))


def snapshot_context_publish(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """New store content: all rows of other snapshots unchanged, plus the freshly
    computed context of every entity type for ``dt`` (default the newest)."""
    catalog = Catalog(spark, base)
    the_dt = _publish_dt(catalog, dt)
    kept = catalog(STORE).where(F.col("dt") != the_dt)
    fresh = all_types_context(catalog, dt).select(
        "entity_type", "entity_id", "column_name", "value",
        the_dt.alias("dt"), F.current_timestamp().alias("published_at"))
    return kept.unionByName(fresh)


def write_snapshot_context(spark: SparkSession, base: str, store_path: str, dt: str) -> None:
    """Replace partition ``dt`` of a dt-partitioned store, leaving other snapshots.

    Dynamic partition overwrite stages the new files and swaps the partition at
    job commit, so a stopped run leaves the previous partition in place and a
    rerun replaces it once.
    """
    fresh = all_types_context(Catalog(spark, base), dt).select(
        "entity_type", "entity_id", "column_name", "value",
        F.current_timestamp().alias("published_at"), F.lit(dt).alias("dt"))
    (fresh.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("dt").parquet(store_path))


def context_store_upsert(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Merge fresh context into the current values: insert, update, same or kept."""
    catalog = Catalog(spark, base)
    the_dt = _publish_dt(catalog, dt)
    cur = S.latest(catalog(STORE)).select(*S.KEY, F.col("value").alias("_cv"), F.col("dt").alias("_cdt"),
                                          F.lit(True).alias("_cur"))
    new = all_types_context(catalog, dt).select(*S.KEY, F.col("value").alias("_nv"), F.lit(True).alias("_new"))
    both = cur.join(new, list(S.KEY), "full")
    change = (
        F.when(F.col("_new").isNull(), F.lit("kept"))
        .when(F.col("_cur").isNull(), F.lit("insert"))
        .when(S.differs(F.col("_cv"), F.col("_nv")), F.lit("update"))
        .otherwise(F.lit("same"))
    )
    return both.select(
        *S.KEY,
        F.when(F.col("_new").isNull(), F.col("_cv")).otherwise(F.col("_nv")).alias("value"),
        F.when(F.col("_new").isNull(), F.col("_cdt")).otherwise(the_dt).alias("dt"),
        change.alias("change"),
    )


def write_current_context(spark: SparkSession, base: str, table_root: str, dt: str | None = None) -> str:
    """Replace the current-context table in one commit: the upserted rows are written
    as a new version, which readers see only once it is recorded as committed."""
    return sinks.write_version(context_store_upsert(spark, base, dt), table_root)


def read_current_context(spark: SparkSession, table_root: str) -> DataFrame | None:
    folder = sinks.latest_version(spark, table_root)
    return None if folder is None else spark.read.parquet(folder)


def rule_impact(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Dry run of a context refresh: per entity type, attribute and (stored value,
    new value) pair, how many devices a refresh for ``dt`` would insert or change.

    Read before publishing a changed rule set, to see which classifications it
    moves and how far.
    """
    catalog = Catalog(spark, base)
    cur = S.latest(catalog(STORE)).select(*S.KEY, F.col("value").alias("old_value"), F.lit(True).alias("_cur"))
    new = all_types_context(catalog, dt).select(*S.KEY, F.col("value").alias("new_value"))
    moved = new.join(cur, list(S.KEY), "left").where(
        F.col("_cur").isNull() | S.differs(F.col("old_value"), F.col("new_value")))
    change = F.when(F.col("_cur").isNull(), F.lit("insert")).otherwise(F.lit("update"))
    return moved.groupBy("entity_type", "column_name", "old_value", "new_value", change.alias("change")).agg(
        F.count(F.lit(1)).alias("n_entities"))


def control_check_findings(spark: SparkSession, base: str) -> DataFrame:
    """When each device began to fail the check that a device of high criticality is managed, and when it passed again.

    A device is checked in every snapshot that published both attributes for it; other snapshots neither open nor close a finding.
    """
    value = lambda name: F.max(F.when(F.col("column_name") == name, F.struct("value")))  # null only where nothing was published
    names = ["criticality", "agent_status"]
    rows = _store(spark, base).where((F.col("entity_type") == DEVICE) & F.col("column_name").isin(names))
    both = S.compact(rows).groupBy("entity_id", "dt").agg(*[value(n).alias(n) for n in names]).dropna(subset=names)
    fails = F.col("criticality.value").eqNullSafe("High") & ~F.col("agent_status.value").eqNullSafe("Managed")
    return S.failing_runs(both.select("entity_id", "dt", fails.alias("fails")))
