"""Rule-set maintenance and the individual classification rules.

The classification queries evaluate one rule shape each on the merged profile,
reading only the sources that rule needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import classifiers as C
from ..operators.rules import check_rules, load_rule_sets, required_sources as first_mentions
from ..sources.devices import INVENTORY, INVENTORY_COLUMNS, RULES, SOURCES
from ..sources.tables import Catalog, read_table
from .enrichment import build_profile


def required_sources(spark: SparkSession, base: str) -> DataFrame:
    """Per entity type, the distinct declared tables ranked by first mention."""
    rules = read_table(spark, base, RULES).dropDuplicates(["entity_type", "position"])
    mentions = rules.select("entity_type", "position", F.posexplode("sources").alias("pos", "source"))
    first = mentions.groupBy("entity_type", "source").agg(F.min(F.struct("position", "pos")).alias("at"))
    w = Window.partitionBy("entity_type").orderBy("at")
    return first.select("entity_type", "source", F.row_number().over(w).cast("int").alias("rank"))


def rule_validation(spark: SparkSession, base: str) -> DataFrame:
    """Status of every stored rule: duplicate_name, reserved_name, unresolved,
    not_scalar or ok, first failure wins.

    Each rule is analysed (never executed) against the profile its entity type
    would build from the tables its rules declare.
    """
    catalog = Catalog(spark, base)
    out = []
    for entity_type, rules in load_rule_sets(catalog(RULES)).items():
        declared = first_mentions(rules)
        tables = [t for t in declared[1:] if t in SOURCES]
        profile = build_profile(catalog, None, tables)
        positions = (
            catalog(RULES).where(F.col("entity_type") == entity_type)
            .dropDuplicates(["position"]).orderBy("position").select("position").collect()
        )
        statuses = check_rules(profile, rules, reserved=INVENTORY_COLUMNS)
        out += [(entity_type, p["position"], r.name, s) for p, r, s in zip(positions, rules, statuses)]
    return spark.createDataFrame(out, "entity_type string, position int, name string, status string")


def _profile(spark: SparkSession, base: str, dt: str | None, tables) -> DataFrame:
    return build_profile(Catalog(spark, base), dt, tables)


def classify_by_pattern(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """device_type from the CMDB operating-system text."""
    p = _profile(spark, base, dt, ["cmdb_asset"])
    return p.select("entity_id", F.col("cmdb_asset_os").alias("os"), C.device_type(F.col("cmdb_asset_os")).alias("device_type"))


def map_attribute(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """criticality mapped from the derived device_type."""
    p = _profile(spark, base, dt, ["cmdb_asset"])
    t = p.select("entity_id", C.device_type(F.col("cmdb_asset_os")).alias("device_type"))
    return t.select("entity_id", "device_type", C.criticality(F.col("device_type")).alias("criticality"))


def classify_cross_source(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """bu from a CMDB serial and a scanner class that meet on the merged profile row."""
    p = _profile(spark, base, dt, ["cmdb_asset", "scan_host"])
    return p.select(
        "entity_id",
        F.col("cmdb_asset_serial_number").alias("serial_number"),
        F.col("scan_host_sys_class_name").alias("scan_class"),
        C.business_unit(F.col("cmdb_asset_serial_number"), F.col("scan_host_sys_class_name")).alias("bu"),
    )


def source_priority(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """class_name: the CMDB class, else the scanner class, else Unknown."""
    p = _profile(spark, base, dt, ["cmdb_asset", "scan_host"])
    return p.select(
        "entity_id",
        C.class_name(F.col("cmdb_asset_sys_class_name"), F.col("scan_host_sys_class_name")).alias("class_name"),
    )


# Scanner operating-system texts (lower case) of legacy systems.
LEGACY_OS_PATTERN = "windows (xp|vista|7)|server 2012"


def scan_device_context(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """exposure and host_label of every profiled device, from scanner data."""
    p = _profile(spark, base, dt, ["scan_host"])
    os_ = F.col("scan_host_os")
    exposure = (
        F.when(os_.isNull() | (os_ == F.lit(C.NULL_MARKER)), F.lit("Unscanned"))
        .when(F.lower(os_).rlike(LEGACY_OS_PATTERN), F.lit("Legacy"))
        .otherwise(F.lit("Current"))
    )
    host_label = F.coalesce(
        C.present(F.trim(F.col("scan_host_name"))),
        F.upper(F.split(F.col(f"{INVENTORY}_host_name"), "[.]").getItem(0)),
        F.lit("UNNAMED"),
    )
    return p.select("entity_id", exposure.alias("exposure"), host_label.alias("host_label"))
