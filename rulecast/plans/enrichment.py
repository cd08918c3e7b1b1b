"""Rule-driven entity enrichment, end to end.

    links --join each declared source--> first non-null per entity and column  = profile
    profile --ordered rules-->                                             wide context
    wide context --unpivot-->                                         key-value context
    inventory snapshot + wide context -->                                 consumer view

Every job here takes the input location and builds one lazy plan; nothing but
the rule table (configuration) reaches the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..model import Rule, RuleSetError, Source
from ..operators import links as L
from ..operators.inventory import all_snapshots, snapshot
from ..operators.profile import merge_members, merge_records, prefixed
from ..operators.records import current_records
from ..operators.reshape import as_text, unpivot_context
from ..operators.rules import apply_rules, load_rule_sets, required_sources, validate_rules
from ..sources.devices import INVENTORY, INVENTORY_COLUMNS, RECORDS, RULES, SEEN_AT, SOURCES
from ..sources.tables import Catalog

DEVICE = "device"


def device_links(catalog: Catalog) -> DataFrame:
    """Distinct valid links of device_record: (entity_id, source, raw_id)."""
    return L.distinct_links(catalog(RECORDS), SOURCES)


def source_records(catalog: Catalog, tables: Sequence[str]) -> dict[str, DataFrame]:
    """Current records of the given raw sources, in the given order."""
    return {t: current_records(catalog(t), SOURCES[t]) for t in tables}


def profile_from(
    inventory: DataFrame,
    links: DataFrame,
    records: Mapping[str, DataFrame],
    sources: Mapping[str, Source],
    inventory_table: str = INVENTORY,
    keep_orphans: bool = False,
    match_source: bool = True,
    origins: Mapping[str, str] | None = None,
) -> DataFrame:
    """Profile of any entity type from DataFrames: ``inventory`` has one row per
    entity keyed ``entity_id``; ``links`` is (entity_id, source, raw_id);
    ``records`` maps each source table to its current records. Inventory columns
    are prefixed with ``inventory_table``, source columns with their table."""
    merged = merge_records(links, records, sources, keep_orphans=keep_orphans, match_source=match_source, origins=origins)
    return with_inventory(inventory, merged, inventory_table, keep_orphans)


def with_inventory(inventory: DataFrame, merged: DataFrame, inventory_table: str = INVENTORY, keep_orphans: bool = False) -> DataFrame:
    """The inventory's entities that ``merged`` has a row for, with their prefixed columns before the merged ones."""
    inv = inventory.select("entity_id", *prefixed(inventory, inventory_table, exclude=["entity_id"]))
    if keep_orphans:  # one join for both, as a union would merge the records twice
        profile = (merged.join(inv.withColumn("_listed", F.lit(True)), "entity_id", "left")
                   .where(F.col("_listed") | F.col("entity_id").isNull()))
    else:
        profile = inv.join(merged, "entity_id", "inner")
    return profile.select(*inv.columns, *[c for c in merged.columns if c != "entity_id"])


def build_profile(
    catalog: Catalog,
    dt: str | None = None,
    tables: Sequence[str] = tuple(SOURCES),
    keep_orphans: bool = False,
    match_source: bool = True,
    every_snapshot: bool = False,
    origins: bool = False,
) -> DataFrame:
    """One row per linked device of snapshot ``dt``: prefixed inventory columns plus
    one value per source column, chosen from the device's linked records.

    ``every_snapshot``: one row per linked device and snapshot instead. The merged
    records do not depend on the snapshot, so they are computed once and joined
    to all snapshot rows. ``origins``: also which record each value came from (see merge_records).
    """
    inv = all_snapshots(catalog(INVENTORY)) if every_snapshot else snapshot(catalog(INVENTORY), dt)
    return profile_from(inv, device_links(catalog), source_records(catalog, tables), SOURCES,
                        keep_orphans=keep_orphans, match_source=match_source, origins=SEEN_AT if origins else None)


def build_record_profile(catalog: Catalog, inventory: str, tables: Sequence[str]) -> DataFrame:
    """Profile of the current records of source ``inventory`` as entities of their own.

    A record is linked to whatever the devices are linked to that it belongs to. Devices are merged first,
    so one with very many links and several records never multiplies them.
    """
    records = current_records(catalog(inventory), SOURCES[inventory]).withColumnRenamed(SOURCES[inventory].id_column, "entity_id")
    if not tables:
        return records.select("entity_id", *prefixed(records, inventory, exclude=["entity_id"]))
    links = device_links(catalog)
    devices = merge_records(links.where(F.col("source").isin(list(tables))), source_records(catalog, tables), SOURCES, origins=SEEN_AT)
    members = links.where(F.col("source") == inventory).select(F.col("raw_id").alias("group"), "entity_id")
    return with_inventory(records, merge_members(members, devices).withColumnRenamed("group", "entity_id"), inventory)


def rule_sets(catalog: Catalog) -> dict[str, list[Rule]]:
    return load_rule_sets(catalog(RULES))


def declared_inventory(entity_type: str, rules: Sequence[Rule]) -> str:
    """The type's inventory: the first table its rules declare, the device inventory or a raw source."""
    first = (required_sources(rules) or [INVENTORY])[0]
    if first != INVENTORY and first not in SOURCES:
        raise RuleSetError(f"entity type {entity_type!r}: unknown inventory {first!r}")
    return first


def declared_sources(entity_type: str, rules: Sequence[Rule]) -> list[str]:
    """Raw sources the type's rules declare besides its inventory."""
    declared = required_sources(rules)
    declared_inventory(entity_type, rules)
    unknown = [t for t in declared[1:] if t not in SOURCES]
    if unknown:
        culprit = next(r.name for r in rules if set(r.sources) & set(unknown))
        raise RuleSetError(f"rule {culprit!r} declares unknown source(s) {unknown}")
    return declared[1:]


def wide_context(
    catalog: Catalog, entity_type: str = DEVICE, dt: str | None = None,
    rules: Sequence[Rule] | None = None, every_snapshot: bool = False,
) -> tuple[DataFrame, list[Rule]]:
    """Profile of the type's declared sources with one column per rule added."""
    if rules is None:
        rules = rule_sets(catalog).get(entity_type, [])
    rules = list(rules)
    inventory, tables = declared_inventory(entity_type, rules), declared_sources(entity_type, rules)
    if inventory == INVENTORY:
        profile, reserved = build_profile(catalog, dt, tables, every_snapshot=every_snapshot), INVENTORY_COLUMNS
    else:
        profile, reserved = build_record_profile(catalog, inventory, tables), ("entity_id", *catalog(inventory).columns)
    validate_rules(profile, rules, reserved=reserved)
    return apply_rules(profile, rules), rules


def key_value_context(catalog: Catalog, entity_type: str = DEVICE, dt: str | None = None) -> DataFrame:
    wide, rules = wide_context(catalog, entity_type, dt)
    return unpivot_context(wide, [r.name for r in rules])


def consumer_rows(catalog: Catalog, dt: str | None = None, every_snapshot: bool = False) -> DataFrame:
    """Snapshot inventory rows of linked devices with every device attribute as a column."""
    wide, rules = wide_context(catalog, DEVICE, dt, every_snapshot=every_snapshot)
    inv = [F.col(f"{INVENTORY}_{c}").alias(c) for c in INVENTORY_COLUMNS if c != "entity_id"]
    return wide.select("entity_id", *inv, *[F.col(r.name) for r in rules])


def all_types_context(catalog: Catalog, dt: str | None = None) -> DataFrame:
    """Key-value context of every entity type, each from its own rules and sources.

    One plan for all types: the records are merged once over the union of the
    declared sources (each profile column is chosen independently, so a type's
    columns equal those of its own merge), every source is scanned once, and
    the rows of all types are produced by a single unpivot. Each type's rules
    are validated against a profile holding only the inventory and its own
    declared sources, and its results are renamed apart before the next type's
    rules run, so no rule sees another type's columns or results. Types with an inventory of
    their own have a plan of their own.
    """
    every = sorted(rule_sets(catalog).items())
    sets = [(t, rules) for t, rules in every if declared_inventory(t, rules) == INVENTORY]
    others = [key_value_context(catalog, t).select(F.lit(t).alias("entity_type"), "entity_id", "column_name", "value")
              for t, rules in every if declared_inventory(t, rules) != INVENTORY]
    return reduce(DataFrame.unionByName, [_device_types_context(catalog, sets, dt), *others])


def _device_types_context(catalog: Catalog, sets: Sequence[tuple[str, list[Rule]]], dt: str | None) -> DataFrame:
    if not sets:
        return catalog.spark.createDataFrame(
            [], "entity_type string, entity_id string, column_name string, value string")
    declared = {t: declared_sources(t, rules) for t, rules in sets}
    union = [s for s in SOURCES if any(s in d for d in declared.values())]
    wide = build_profile(catalog, dt, union)
    inventory_cols = [c for c in wide.columns if c == "entity_id" or c.startswith(f"{INVENTORY}_")]
    outputs = []
    for i, (entity_type, rules) in enumerate(sets):
        own = [c for c in wide.columns if any(c.startswith(f"{t}_") for t in declared[entity_type])]
        validate_rules(wide.select(*inventory_cols, *own), rules, reserved=INVENTORY_COLUMNS)
        # a result may bear the name of a column that only other types declare
        hidden = {r.name: f"_hidden_{r.name}" for r in rules if r.name in wide.columns}
        wide = apply_rules(wide.withColumnsRenamed(hidden), rules)
        for r in rules:
            alias = f"_t{i}_{r.name}"
            outputs.append((entity_type, r.name, alias))
            wide = wide.withColumn(alias, as_text(wide, r.name))
        wide = wide.drop(*[r.name for r in rules]).withColumnsRenamed({v: k for k, v in hidden.items()})
    rows = F.explode(F.array(*[
        F.struct(F.lit(t).alias("entity_type"), F.lit(n).alias("column_name"), F.col(a).alias("value"))
        for t, n, a in outputs
    ])).alias("kv")
    return wide.select("entity_id", rows).select("kv.entity_type", "entity_id", "kv.column_name", "kv.value")


# ---- jobs taking (spark, input location) ---------------------------------------------------


def entity_profile(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Merged device profile of snapshot ``dt`` (default the newest)."""
    return build_profile(Catalog(spark, base), dt)


def profile_keep_orphans(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Device profile plus one NULL-id row merging the records no link points to."""
    return build_profile(Catalog(spark, base), dt, keep_orphans=True)


def business_context(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Key-value device context: one row per profiled device and device rule."""
    return key_value_context(Catalog(spark, base), DEVICE, dt)


def consumer_view(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Flagship: the inventory snapshot with every device attribute attached."""
    return consumer_rows(Catalog(spark, base), dt)


def multi_entity(spark: SparkSession, base: str, dt: str | None = None) -> DataFrame:
    """Key-value context of every entity type in the rule table."""
    return all_types_context(Catalog(spark, base), dt)
