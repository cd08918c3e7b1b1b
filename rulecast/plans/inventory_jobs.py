"""Inventory snapshot ingestion and history, and the current CMDB asset table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.records import current_records
from ..operators.store import differs
from ..sources.devices import INVENTORY, SOURCES
from ..sources.tables import read_table

ATTRIBUTES = ("host_name", "ip", "manufacturer", "domain")
# \z, not $: Java's $ also matches before a trailing line break
ENTITY_ID_PATTERN = "^[0-9A-F]{12}\\z"


def _inventory(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, INVENTORY)


def inventory_rejection_reason() -> F.Column:
    """First reason an inventory row is invalid, NULL when valid: the entity id must
    be 12 upper-case hex digits, dt an existing calendar date written yyyyMMdd."""
    parsed = F.try_to_timestamp(F.col("dt"), F.lit("yyyyMMdd"))
    good_dt = F.col("dt").rlike("^[0-9]{8}\\z") & parsed.isNotNull() & (F.date_format(parsed, "yyyyMMdd") == F.col("dt"))
    return (
        F.when(F.col("entity_id").isNull() | ~F.col("entity_id").rlike(ENTITY_ID_PATTERN), F.lit("bad_entity_id"))
        .when(F.col("dt").isNull() | ~F.coalesce(good_dt, F.lit(False)), F.lit("bad_dt"))
    )


def inventory_ingest_validate(spark: SparkSession, base: str) -> DataFrame:
    """Distinct valid inventory rows with the number of times each was loaded."""
    checked = _inventory(spark, base).withColumn("_reason", inventory_rejection_reason())
    valid = checked.where(F.col("_reason").isNull()).drop("_reason")
    return valid.groupBy(*valid.columns).agg(F.count(F.lit(1)).alias("copies"))


def inventory_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Invalid inventory rows with the first reason each fails."""
    checked = _inventory(spark, base).withColumn("reason", inventory_rejection_reason())
    return checked.where(F.col("reason").isNotNull())


def write_inventory(spark: SparkSession, base: str, out: str) -> None:
    """Write valid snapshots one partition per dt, replacing only the snapshots
    present in this load, and the quarantined rows beside them."""
    (inventory_ingest_validate(spark, base).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("dt").parquet(f"{out}/inventory"))
    inventory_quarantine(spark, base).write.mode("overwrite").parquet(f"{out}/inventory_quarantine")


def inventory_consolidate(spark: SparkSession, base: str) -> DataFrame:
    """One current row per device: each attribute from the newest snapshot that has one."""
    df = _inventory(spark, base)
    newest = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col("dt"))).alias(c) for c in ATTRIBUTES]
    return df.groupBy("entity_id").agg(
        *newest,
        F.min("dt").alias("first_dt"),
        F.max("dt").alias("last_dt"),
        F.count_distinct("dt").alias("n_snapshots"),
    )


def inventory_snapshot_diff(spark: SparkSession, base: str, old_dt: str | None = None, new_dt: str | None = None) -> DataFrame:
    """Devices added, removed or changed between two snapshots (default the two newest)."""
    df = _inventory(spark, base)
    newest = df.select(F.max("dt")).scalar()
    second = df.where(F.col("dt") < newest).select(F.max("dt")).scalar()
    o_dt = F.lit(old_dt) if old_dt is not None else second
    n_dt = F.lit(new_dt) if new_dt is not None else newest
    old = df.where(F.col("dt") == o_dt).dropDuplicates(["entity_id"]).select(
        "entity_id", *[F.col(c).alias(f"o_{c}") for c in ATTRIBUTES], F.lit(True).alias("_o"))
    new = df.where(F.col("dt") == n_dt).dropDuplicates(["entity_id"]).select(
        "entity_id", *[F.col(c).alias(f"n_{c}") for c in ATTRIBUTES], F.lit(True).alias("_n"))
    both = old.join(new, "entity_id", "full")
    changed = F.filter(
        F.array(*[F.when(differs(F.col(f"o_{c}"), F.col(f"n_{c}")), F.lit(c)) for c in sorted(ATTRIBUTES)]),
        lambda x: x.isNotNull(),
    )
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(F.size(changed) > 0, F.lit("changed"))
    )
    empty = F.array().cast("array<string>")
    return both.select(
        "entity_id", change.alias("change"),
        F.when(F.col("_o").isNull() | F.col("_n").isNull(), empty).otherwise(changed).alias("changed_columns"),
    ).where(F.col("change").isNotNull())


def retired_devices(spark: SparkSession, base: str) -> DataFrame:
    """Devices missing from the newest snapshot, with their last snapshot."""
    df = _inventory(spark, base)
    newest = df.select(F.max("dt")).scalar()
    last = df.groupBy("entity_id").agg(F.max(F.struct("dt", "host_name")).alias("_l"))
    return last.select("entity_id", F.col("_l.dt").alias("last_dt"), F.col("_l.host_name").alias("host_name")).where(
        F.col("last_dt") < newest)


def ip_changes(spark: SparkSession, base: str) -> DataFrame:
    """Address changes from each snapshot of a device to its next one with an address."""
    t = F.trim(F.col("ip"))
    df = (
        _inventory(spark, base)
        .select("entity_id", "dt", F.when(t != F.lit("NULL"), t).alias("ip"))
        .where(F.col("ip").isNotNull())
        .dropDuplicates(["entity_id", "dt"])
    )
    w = Window.partitionBy("entity_id").orderBy("dt")
    return (
        df.select("entity_id", F.lag("dt").over(w).alias("prev_dt"), "dt",
                  F.lag("ip").over(w).alias("prev_ip"), "ip")
        .where(F.col("prev_ip").isNotNull() & (F.col("prev_ip") != F.col("ip")))
    )


def cmdb_asset_current(spark: SparkSession, base: str) -> DataFrame:
    """Newest version of every CMDB asset, with the number of versions."""
    return current_records(read_table(spark, base, "cmdb_asset"), SOURCES["cmdb_asset"], with_versions=True)


def write_cmdb_asset_current(spark: SparkSession, base: str, out: str) -> None:
    """Materialize the current assets as the table enrichment jobs read."""
    cmdb_asset_current(spark, base).drop("versions").write.mode("overwrite").parquet(out)
