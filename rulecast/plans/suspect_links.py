"""Links that nothing speaks for."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.existence import existing_records
from ..operators.link_events import LINK, event_rows, last_event, valid_events
from ..sources.devices import CHANGES, INVENTORY, RECORDS, SOURCES
from ..sources.tables import Catalog
from .identity import identity_key, record_keys, short_host


def unsupported_links(spark: SparkSession, base: str) -> DataFrame:
    """Worklist of probably wrong links: those that hold now, but whose record shares no host name or address with its device,
    and no serial number, host name or address with another record of the device.

    ``reason`` is 'no_marks' if the record has none of these, else 'no_agreement'. Records of a device are not compared with
    each other: each mark is counted once per device, so a device with very many links costs no more than its links.
    """
    catalog = Catalog(spark, base)
    events = valid_events(event_rows(catalog(RECORDS), catalog(CHANGES)), SOURCES)
    held = events.groupBy(*LINK).agg(last_event().alias("last")).where("not last.dropped").select(*LINK)
    links = held.join(existing_records(catalog, SOURCES), ["source", "raw_id"]).withColumn("node", F.concat_ws(":", "source", "raw_id"))

    def address(df: DataFrame, of: str) -> DataFrame:
        return df.select(of, F.concat(F.lit("ip:"), identity_key(F.col("ip"))).alias("key"))

    scans = catalog("scan_host").withColumn("node", F.concat(F.lit("scan_host:"), "raw_id"))
    marks = record_keys(spark, base).unionByName(address(scans, "node")).where("key is not null").distinct()
    inventory = catalog(INVENTORY)
    hosts = inventory.select("entity_id", F.concat(F.lit("host:"), identity_key(short_host(F.col("host_name")))).alias("key"))
    devices = hosts.unionByName(address(inventory, "entity_id")).where("key is not null")
    marked = links.join(marks, "node").select("entity_id", "node", "key")
    # the device itself counts as one more record that bears its marks
    agreed = (marked.unionByName(devices.withColumn("node", F.lit("")), allowMissingColumns=True).groupBy("entity_id", "key")
              .agg((F.min("node") != F.max("node")).alias("agreed")))
    support = marked.join(agreed, ["entity_id", "key"]).groupBy("entity_id", "node").agg(F.bool_or("agreed").alias("supported"))
    return (links.join(support, ["entity_id", "node"], "left").where("supported is null or not supported")
            .select(*LINK, F.when(F.col("supported").isNull(), "no_marks").otherwise("no_agreement").alias("reason")))
