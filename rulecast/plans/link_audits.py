"""Link validation and the audits that keep the record-to-device matching honest.

All of them work on the distinct valid link table, keyed on the whole link
(entity_id, source, raw_id) so the one pool device holding a large share of
links never funnels into a single task; per-entity counts are pre-aggregated
map-side before their shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import links as L
from ..operators.existence import existing_records
from ..operators.inventory import snapshot
from ..sources.devices import INVENTORY, RECORDS, SOURCES
from ..sources.tables import read_table


def _links(spark: SparkSession, base: str) -> DataFrame:
    return L.distinct_links(read_table(spark, base, RECORDS), SOURCES)


def _existing(spark: SparkSession, base: str) -> DataFrame:
    return existing_records(lambda t: read_table(spark, base, t), SOURCES)


def _present(c):
    """Trimmed text, NULL when missing or the text 'NULL'."""
    t = F.trim(c)
    return F.when(t != F.lit("NULL"), t)


def link_ingest_validate(spark: SparkSession, base: str) -> DataFrame:
    """Clean, distinct link table with first link time and row count per link."""
    return L.link_table(read_table(spark, base, RECORDS), SOURCES)


def link_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """device_record rows rejected by validation, with the first failing reason."""
    return L.quarantine(read_table(spark, base, RECORDS), SOURCES)


def write_links(spark: SparkSession, base: str, out: str) -> None:
    """Write the clean links partitioned by source and the quarantine beside them.

    Both writes replace their folders whole, so a rerun after a stop leaves the
    same tables.
    """
    link_ingest_validate(spark, base).write.mode("overwrite").partitionBy("source").parquet(f"{out}/links")
    link_quarantine(spark, base).write.mode("overwrite").partitionBy("reason").parquet(f"{out}/link_quarantine")


def unlinked_entities(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Snapshot devices that no valid link reaches."""
    snap = snapshot(read_table(spark, base, INVENTORY), dt)
    linked = _links(spark, base).select("entity_id").distinct()
    return snap.join(linked, "entity_id", "left_anti").select("entity_id", "host_name")


def dangling_links(spark: SparkSession, base: str) -> DataFrame:
    """Valid links whose record does not exist in the source they name."""
    return _links(spark, base).join(_existing(spark, base), ["source", "raw_id"], "left_anti").select(
        "entity_id", "source", "raw_id")


def orphan_raw_records(spark: SparkSession, base: str) -> DataFrame:
    """Raw records no valid link points to."""
    linked = _links(spark, base).select("source", "raw_id").distinct()
    return _existing(spark, base).join(linked, ["source", "raw_id"], "left_anti").select("source", "raw_id")


def raw_id_collisions(spark: SparkSession, base: str) -> DataFrame:
    """Raw ids stored in two or more sources, with the devices links attach to them."""
    shared = (
        _existing(spark, base).groupBy("raw_id")
        .agg(F.count(F.lit(1)).cast("int").alias("n_sources"))
        .where(F.col("n_sources") >= 2)
    )
    owners = _links(spark, base).select("raw_id", "entity_id").distinct()
    return (
        shared.join(owners, "raw_id", "left")
        .groupBy("raw_id", "n_sources")
        .agg(F.count("entity_id").alias("n_entities"))
    )


def ambiguous_links(spark: SparkSession, base: str) -> DataFrame:
    """Raw records linked to two or more devices, with the sorted device list.

    Links are distinct, so the list holds each device once; its length is the
    record's device count, which the report exists to show.
    """
    return (
        _links(spark, base).groupBy("source", "raw_id")
        .agg(F.count(F.lit(1)).alias("n_entities"), F.sort_array(F.collect_list("entity_id")).alias("entity_ids"))
        .where(F.col("n_entities") >= 2)
    )


def unknown_entity_links(spark: SparkSession, base: str) -> DataFrame:
    """Devices named by links but absent from every inventory snapshot."""
    rows = L.valid_rows(read_table(spark, base, RECORDS), SOURCES)
    per_entity = rows.groupBy("entity_id").agg(
        F.count_distinct("raw_table_name", "raw_id").alias("n_links"),
        F.max("linked_at").alias("last_linked_at"),
    )
    known = read_table(spark, base, INVENTORY).select("entity_id").distinct()
    return per_entity.join(known, "entity_id", "left_anti")


def entity_link_counts(spark: SparkSession, base: str) -> DataFrame:
    """Distinct links per device and source, and how many find their record."""
    found = _existing(spark, base).withColumn("found", F.lit(1))
    links = _links(spark, base).join(found, ["source", "raw_id"], "left")
    per_source = [
        F.count(F.when(F.col("source") == s, 1)).alias(f"n_{s}") for s in SOURCES
    ]
    return links.groupBy("entity_id").agg(
        *per_source,
        F.count(F.lit(1)).alias("n_links"),
        F.count("found").alias("n_resolved"),
    )


def link_fanout(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid links per device."""
    return _links(spark, base).groupBy("entity_id").agg(F.count(F.lit(1)).alias("n_links"))


def top_linked_entities(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """The k devices with the most distinct links (the grouping step's skew report)."""
    top = link_fanout(spark, base).orderBy(F.desc("n_links"), F.asc("entity_id")).limit(k)
    # a top-k per partition keeps only k rows, so this unpartitioned window ranks k rows
    w = Window.orderBy(F.desc("n_links"), F.asc("entity_id"))
    return top.select(F.row_number().over(w).alias("rank"), "entity_id", "n_links")


def source_coverage(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Per source, the share of snapshot devices with a linked record found in it."""
    snap = snapshot(read_table(spark, base, INVENTORY), dt).select("entity_id")
    resolved = (
        _links(spark, base).join(_existing(spark, base), ["source", "raw_id"], "left_semi")
        .select("entity_id", "source").distinct()
        .join(snap, "entity_id", "left_semi")
    )
    counts = resolved.groupBy("source").agg(F.count(F.lit(1)).alias("n_devices"))
    n_snapshot = snap.select(F.count(F.lit(1))).scalar()
    names = spark.createDataFrame([(s,) for s in SOURCES], "source string")
    return (
        names.join(counts, "source", "left").withColumn("n_snapshot", n_snapshot)
        .select(
            "source",
            F.coalesce("n_devices", F.lit(0)).alias("n_devices"),
            "n_snapshot",
            F.when(F.col("n_snapshot") > 0, F.coalesce("n_devices", F.lit(0)) / F.col("n_snapshot"))
            .otherwise(F.lit(0.0)).alias("share"),
        )
    )


def record_inventory_mismatch(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Addresses on link rows that differ from the device's snapshot address.

    Link rows are pre-aggregated to (device, address) before meeting the
    snapshot, so a device with very many link rows costs one row per address.
    """
    rows = L.valid_rows(read_table(spark, base, RECORDS), SOURCES)
    seen = (
        rows.select("entity_id", _present(F.col("ip")).alias("record_ip"))
        .where(F.col("record_ip").isNotNull())
        .groupBy("entity_id", "record_ip").agg(F.count(F.lit(1)).alias("n_rows"))
    )
    snap = (
        snapshot(read_table(spark, base, INVENTORY), dt)
        .select("entity_id", _present(F.col("ip")).alias("inventory_ip"))
        .where(F.col("inventory_ip").isNotNull())
    )
    return (
        seen.join(snap, "entity_id")
        .where(F.col("record_ip") != F.col("inventory_ip"))
        .select("entity_id", "inventory_ip", "record_ip", "n_rows")
    )


def device_record_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Complete device_record rows loaded more than once, with their count."""
    df = read_table(spark, base, RECORDS)
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)
