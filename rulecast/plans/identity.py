"""Identity clusters of raw records and the duplicate devices they reveal.

Records of all sources are linked when they share a normalized serial number or
short host name; the connected components are the identity clusters. Devices
whose links reach the same cluster are likely one machine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.classifiers import NULL_MARKER
from ..operators import links as L
from ..operators.graph import connected_components
from ..sources.devices import RECORDS, SOURCES
from ..sources.intermediate import stored
from ..sources.tables import read_table


def identity_key(value: Column) -> Column:
    """Trimmed, upper-cased key; NULL when missing, empty or the 'NULL' marker."""
    k = F.upper(F.trim(value))
    return F.when((k != F.lit("")) & (k != F.lit(NULL_MARKER)), k)


def short_host(fqdn: Column) -> Column:
    return F.split(fqdn, "[.]").getItem(0)


def record_keys(spark: SparkSession, base: str) -> DataFrame:
    """(node, key) of every serial number and host name of the raw records, of any version; ``node`` is source:raw_id."""
    specs = {
        "cmdb_asset": [("serial", F.col("serial_number")), ("host", short_host(F.col("fqdn")))],
        "scan_host": [("host", F.col("name"))],
        "agent_report": [("serial", F.col("serial_number")), ("host", F.col("hostname"))],
    }
    parts = []
    for table, keys in specs.items():
        df = read_table(spark, base, table)
        node = F.concat(F.lit(f"{table}:"), F.col("raw_id"))
        for kind, expr in keys:
            parts.append(df.where(F.col("raw_id").isNotNull()).select(
                node.alias("node"), F.concat(F.lit(f"{kind}:"), identity_key(expr)).alias("key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("key").isNotNull())


def _nodes(spark: SparkSession, base: str) -> DataFrame:
    parts = [read_table(spark, base, t).where(F.col("raw_id").isNotNull())
             .select(F.lit(t).alias("source"), "raw_id") for t in SOURCES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.distinct().withColumn("node", F.concat_ws(":", "source", "raw_id"))


def record_clusters(spark: SparkSession, base: str) -> DataFrame:
    """(source, raw_id, cluster_id) of every raw record; ``cluster_id`` is the cluster's smallest source:raw_id."""
    comp = connected_components(_nodes(spark, base).select("node"), record_keys(spark, base))
    parts = F.split("node", ":", 2)
    return comp.select(parts[0].alias("source"), parts[1].alias("raw_id"), F.col("component").alias("cluster_id"))


def device_identity_clusters(spark: SparkSession, base: str) -> DataFrame:
    """Every raw record with its identity cluster (smallest source:raw_id) and size."""
    clusters = stored(record_clusters(spark, base))
    sizes = clusters.groupBy("cluster_id").agg(F.count(F.lit(1)).alias("cluster_size"))
    return clusters.join(sizes, "cluster_id").select("source", "raw_id", "cluster_id", "cluster_size")


def duplicate_entity_candidates(spark: SparkSession, base: str) -> DataFrame:
    """Devices linked to records of a shared identity cluster, grouped transitively."""
    clusters = record_clusters(spark, base)
    links = L.distinct_links(read_table(spark, base, RECORDS), SOURCES)
    reach = stored(links.join(clusters, ["source", "raw_id"]).select(
        F.col("entity_id").alias("node"), F.col("cluster_id").alias("key")).distinct())
    comp = stored(connected_components(reach.select("node").distinct(), reach))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    return (comp.join(sizes, "component").where(F.col("group_size") >= 2)
            .select(F.col("node").alias("entity_id"), F.col("component").alias("group_id"), "group_size"))
