"""Which device held which network address."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.time import snapshot_midnight, wall_clock
from ..operators.links import distinct_links, valid_rows
from ..sources.devices import INVENTORY, RECORDS, SOURCES
from ..sources.tables import read_table


def consecutive(holdings: DataFrame, *keys: str) -> DataFrame:
    """``holdings`` (ip, entity_id, held_from, last_seen, n_sightings) with those of one device joined that follow each other within ``keys``."""
    order = Window.partitionBy(*keys).orderBy("held_from", "entity_id")
    changed = F.coalesce(F.lag("entity_id").over(order) != F.col("entity_id"), F.lit(True))
    return (holdings.withColumn("_changed", changed.cast("long")).withColumn("_run", F.sum("_changed").over(order))
            .groupBy(*keys, "_run", "entity_id")
            .agg(F.min("held_from").alias("held_from"), F.max("last_seen").alias("last_seen"), F.sum("n_sightings").alias("n_sightings"))
            .drop("_run"))


def address_holders(spark: SparkSession, base: str) -> DataFrame:
    """Each stretch of time in which an address was seen at one device only, so that alerts that carry only an address find theirs.

    A device is seen at an address by the inventory (at midnight of the snapshot), by the matcher and by the scanner.
    Addresses seen very often are first reduced day by day, so no task sorts all sightings of one address.
    """
    inventory, records, scans = (read_table(spark, base, t) for t in (INVENTORY, RECORDS, "scan_host"))
    ip = F.trim("ip").alias("ip")

    def seen(df: DataFrame, at: Column) -> DataFrame:
        return df.select(ip, "entity_id", at.alias("held_from"))

    scanned = distinct_links(records, ["scan_host"]).select("entity_id", "raw_id").join(scans.select("raw_id", "ip", "last_scanned"), "raw_id")
    sightings = (seen(inventory, snapshot_midnight(F.col("dt")))
                 .unionByName(seen(valid_rows(records, SOURCES), wall_clock(F.col("linked_at"))))
                 .unionByName(seen(scanned, wall_clock(F.col("last_scanned"))))
                 .where("ip not in ('', 'NULL') and held_from is not null").distinct()
                 .select("*", F.col("held_from").alias("last_seen"), F.lit(1).cast("long").alias("n_sightings"), F.to_date("held_from").alias("_day")))
    holdings = consecutive(consecutive(sightings, "ip", "_day").drop("_day"), "ip")
    following = F.lead("held_from").over(Window.partitionBy("ip").orderBy("held_from", "entity_id"))
    return holdings.select("ip", "entity_id", F.col("held_from").cast("timestamp"), F.col("last_seen").cast("timestamp"),
                           following.cast("timestamp").alias("held_to"), "n_sightings")
