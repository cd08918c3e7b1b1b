"""Enrichment of any entity type, with table names and keys given by the caller.

The device jobs are this with the device tables filled in. Here the inventory,
the link table and the raw sources are DataFrames from a ``Catalog``; ids may be
of any orderable type and are never cast.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..model import Entity, RuleSetError, Source
from ..operators.records import current_records
from ..operators.reshape import unpivot_context
from ..operators.rules import apply_rules, required_sources, validate_rules
from ..sources.tables import Catalog
from .enrichment import profile_from


class Enrichment(NamedTuple):
    profile: DataFrame
    wide: DataFrame
    key_values: DataFrame
    consumer: DataFrame


def consolidate_inventory(inventory: DataFrame, order_column: str) -> DataFrame:
    """One row per entity from an inventory that repeats ids (several snapshots):
    each column is the non-null value of the row with the greatest ``order_column``."""
    cols = [c for c in inventory.columns if c != "entity_id"]
    return inventory.groupBy("entity_id").agg(*[
        F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order_column))).alias(c) for c in cols])


def enrich(catalog: Catalog, entity: Entity, links: DataFrame, sources: Mapping[str, Source],
           keep_orphans: bool = False, inventory_order: str | None = None) -> Enrichment:
    """Profile, wide context, key-value context and consumer view of one entity type.

    ``links``: (entity_id, source, raw_id). ``sources``: how to read each raw
    table the rules may declare. The inventory's ``entity.id_column`` becomes
    ``entity_id``; its other columns are prefixed with the inventory's name.

    ``inventory_order``: the inventory may repeat ids; the rules then see one
    consolidated row per entity (newest value per column by this column), while
    the consumer view attaches the attributes to every inventory row.
    """
    rules = list(entity.rules)
    declared = list(entity.sources) or required_sources(rules)
    tables = [t for t in declared if t != entity.inventory]
    unknown = [t for t in tables if t not in sources]
    if unknown:
        raise RuleSetError(f"entity type {entity.name!r}: no source definition for {unknown}")
    inventory = catalog(entity.inventory).withColumnRenamed(entity.id_column, "entity_id")
    per_entity = inventory if inventory_order is None else consolidate_inventory(inventory, inventory_order)
    records = {t: current_records(catalog(t), sources[t]) for t in tables}
    profile = profile_from(per_entity, links, records, sources, inventory_table=entity.inventory,
                           keep_orphans=keep_orphans)
    validate_rules(profile, rules, reserved=inventory.columns)
    wide = apply_rules(profile, rules)
    names = [r.name for r in rules]
    key_values = unpivot_context(wide.select("entity_id", *names), names)
    consumer = inventory.join(wide.select("entity_id", *names), "entity_id")
    return Enrichment(profile, wide.select("entity_id", *names), key_values, consumer)
