"""Publishing jobs: the consumer table, key-value context, backfills and the
incrementally maintained profile."""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.time import wall_clock
from ..operators.inventory import all_snapshots, snapshot
from ..operators.profile import merge_records, prefixed
from ..operators.rules import apply_rules, validate_rules
from ..session import checkpoint_dir
from ..sources import sinks
from ..sources.devices import INVENTORY, INVENTORY_COLUMNS, RECORDS, SEEN_AT, SOURCES
from ..sources.intermediate import stored
from ..sources.tables import Catalog
from .enrichment import (DEVICE, consumer_rows, declared_sources, device_links, key_value_context, rule_sets,
                         source_records, with_inventory)
from .profile_audits import changed_entities

#: How long after its time a link or record may still be loaded.
LATENESS = _dt.timedelta(days=31)


def publish_consumer_view(spark: SparkSession, base: str, out: str, dt: str) -> None:
    """Overwrite the published consumer table for snapshot ``dt`` only."""
    sinks.overwrite_partitions(consumer_rows(Catalog(spark, base), dt), out, "dt")


def write_business_context(spark: SparkSession, base: str, out_root: str, dt: str | None = None) -> None:
    """Device key-value context, partitioned by attribute, in the device type's location."""
    kv = key_value_context(Catalog(spark, base), DEVICE, dt)
    kv.write.mode("overwrite").partitionBy("column_name").parquet(f"{out_root.rstrip('/')}/entity_type={DEVICE}")


def write_multi_entity(spark: SparkSession, base: str, out_root: str, dt: str | None = None) -> None:
    """Each entity type's key-value context to its own location, from a plan of its own that
    scans only the sources its rules declare."""
    catalog = Catalog(spark, base)
    for entity_type in sorted(rule_sets(catalog)):
        (key_value_context(catalog, entity_type, dt).write.mode("overwrite").partitionBy("column_name")
         .parquet(f"{out_root.rstrip('/')}/entity_type={entity_type}"))


def backfill_consumer_view(spark: SparkSession, base: str, out: str) -> list[str]:
    """Write the consumer view of every inventory snapshot, one partition per dt.

    Snapshots whose partition already committed are skipped, so a stopped
    backfill resumes with the rest and rewrites none twice. The merged records
    do not depend on the snapshot; they are computed once and checkpointed to
    the shared checkpoint folder for all snapshots. Returns the dts written.
    """
    catalog = Catalog(spark, base)
    inventory = catalog(INVENTORY)
    # snapshot dates are a short list of monthly partitions: planning metadata, not data
    wanted = sorted(r[0] for r in inventory.select("dt").distinct().collect() if r[0] is not None)
    done = sinks.completed_partitions(spark, out, "dt")
    pending = [d for d in wanted if d not in done]
    if not pending:
        return []
    checkpoint_dir(spark)
    rules = rule_sets(catalog).get(DEVICE, [])
    tables = declared_sources(DEVICE, rules)
    merged = merge_records(device_links(catalog), source_records(catalog, tables), SOURCES).checkpoint()
    for dt in pending:
        inv = all_snapshots(inventory.where(F.col("dt") == dt))
        inv = inv.select("entity_id", *prefixed(inv, INVENTORY, exclude=["entity_id"]))
        profile = inv.join(merged, "entity_id")
        validate_rules(profile, rules, reserved=INVENTORY_COLUMNS)
        wide = apply_rules(profile, rules)
        cols = [F.col(f"{INVENTORY}_{c}").alias(c) for c in INVENTORY_COLUMNS if c != "entity_id"]
        sinks.write_partition(wide.select("entity_id", *cols, *[r.name for r in rules]), out, "dt", dt)
    return pending


def newest_event(catalog: Catalog) -> _dt.datetime | None:
    """Latest time at which a link was made or a raw record refreshed, among all rows there now."""
    times = [catalog(RECORDS).agg(F.max(wall_clock(F.col("linked_at"))).alias("t"))]
    times += [catalog(table).agg(F.max(wall_clock(F.col(c))).alias("t")) for table, c in SEEN_AT.items()]
    return reduce(DataFrame.unionByName, times).agg(F.max("t")).first()[0]


def refresh_stored_profile(spark: SparkSession, base: str, table_root: str) -> str:
    """Merge the records of devices changed since the last run into the stored
    profile by entity_id, as a new committed version.

    What is stored are the merged records of every linked device, without its inventory row: stored_profile adds that on
    reading, so devices that a new snapshot adds, changes or removes need no refresh.

    Each version keeps, as ``_since``, the newest event that its run read, less the time that rows
    may load late; the next run takes all changes from there on. Devices merged twice
    stay the same. The first run stores the whole profile.
    """
    catalog = Catalog(spark, base)
    newest = newest_event(catalog)
    previous = sinks.latest_version(spark, table_root)
    since = spark.read.parquet(previous).select(F.max("_since")).first()[0] if previous else None
    links, records = device_links(catalog), source_records(catalog, tuple(SOURCES))
    if since is None:
        merged = merge_records(links, records, SOURCES)
    else:
        changed = stored(changed_entities(catalog, F.lit(since)))
        merged = (spark.read.parquet(previous).drop("_since").join(changed, "entity_id", "left_anti")
                  .unionByName(merge_records(links.join(changed, "entity_id", "left_semi"), records, SOURCES)))
    next_since = newest - LATENESS if newest else None
    return sinks.write_version(merged.withColumn("_since", F.lit(next_since).cast("timestamp_ntz")), table_root)


def stored_profile(spark: SparkSession, base: str, table_root: str, dt: str | None = None) -> DataFrame:
    """The device profile of snapshot ``dt`` (default the newest), from the stored profile's newest version."""
    version = sinks.latest_version(spark, table_root)
    if version is None:
        raise ValueError(f"no stored profile at {table_root}")
    return with_inventory(snapshot(Catalog(spark, base)(INVENTORY), dt), spark.read.parquet(version).drop("_since"))
