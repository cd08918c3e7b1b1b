"""Matching raw records to the devices of an inventory snapshot, the step that links come from."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.inventory import all_snapshots, latest_dt
from ..operators.matching import count_matches, match_key, match_text
from ..operators.records import current_records
from ..sources.devices import INVENTORY, RECORDS, SOURCES
from ..sources.schemas import DEVICE_RECORD
from ..sources.tables import Catalog, table_path

#: The column of each source that names its host, and whether the name includes the domain.
HOST_NAMES = {"cmdb_asset": ("fqdn", True), "scan_host": ("name", False), "agent_report": ("hostname", False)}


def _snapshot(catalog: Catalog, dt: str | None) -> DataFrame:
    inventory = catalog(INVENTORY)
    return all_snapshots(inventory.where(F.col("dt") == (F.lit(dt) if dt is not None else latest_dt(inventory))))


def match_records(catalog: Catalog, dt: str | None = None) -> DataFrame:
    """Every raw record with its device, if exactly one fits.

    A record's namesakes are the devices with its host name; scanned hosts and agents know only the part before the first
    dot. Among several namesakes a scanned host's address decides, if one of them has it, and a scanned host without
    namesakes is looked up by address alone.
    """
    host, short = match_text(F.col("host_name")), match_text(F.substring_index(F.trim("host_name"), ".", 1))
    ip = match_text(F.col("ip"))
    devices = _snapshot(catalog, dt).select("entity_id", F.array(
        match_key("host", host), match_key("name", short), match_key("both", short, ip), match_key("ip", ip)).alias("keys"))
    parts = []
    for source, (column, whole) in HOST_NAMES.items():
        name = match_text(F.col(column))
        address = match_text(F.col("ip")) if source == "scan_host" else F.lit(None).cast("string")
        parts.append(current_records(catalog(source), SOURCES[source]).select(
            F.lit(source).alias("source"), "raw_id", match_key("host" if whole else "name", name).alias("name"),
            match_key("both", name, address).alias("both"), match_key("ip", address).alias("ip")))
    found = count_matches(reduce(DataFrame.unionByName, parts), devices, ["name", "both", "ip"])
    way = (F.when(F.col("n_name") == 0, F.lit("ip")).when((F.col("n_name") > 1) & (F.col("n_both") > 0), F.lit("name_ip")).otherwise(F.lit("name")))
    pick = lambda prefix: F.when(F.col("way") == "ip", F.col(f"{prefix}_ip")).when(F.col("way") == "name_ip", F.col(f"{prefix}_both")).otherwise(F.col(f"{prefix}_name"))
    matched = found.withColumn("way", way).select("source", "raw_id", pick("only").alias("entity_id"), "way", pick("n").alias("n_candidates"))
    return matched.select("source", "raw_id", "entity_id", F.when(F.col("entity_id").isNotNull(), F.col("way")).alias("matched_on"), "n_candidates")


def matched_links(catalog: Catalog, dt: str | None = None) -> DataFrame:
    """The matched pairs as device_record rows, with the device's attributes and the time of matching."""
    pairs = match_records(catalog, dt).where(F.col("entity_id").isNotNull())
    return (pairs.select("entity_id", "raw_id", F.col("source").alias("raw_table_name"), F.current_timestamp().alias("linked_at"))
            .join(_snapshot(catalog, dt), "entity_id").select(*[f.name for f in DEVICE_RECORD]))


def write_matched_links(spark: SparkSession, base: str, out: str, dt: str | None = None) -> None:
    """Adds the links of snapshot ``dt`` (default the newest) to the device_record table below ``out``, where the
    enrichment jobs read them. Matching a snapshot again adds its links again, which these jobs count once."""
    matched_links(Catalog(spark, base), dt).write.mode("append").parquet(table_path(out, RECORDS))


def match_raw_records(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Every raw record with the device of snapshot ``dt`` (default the newest) that its name and address point to,
    how it was matched, and how many devices came into question."""
    return match_records(Catalog(spark, base), dt)
