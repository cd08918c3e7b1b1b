"""Merging linked raw records into one profile row per entity.

Plan shape: the current records of all sources are one table keyed by source and raw
id, which the narrow link table joins once. Both sides of that join are shuffled
for it alone, so adaptive execution can split a record that very many entities
share. The joined rows are then aggregated once
by entity id. Every profile column is chosen independently as the non-null value
of the linked record with the smallest ordering key, using ``min_by``, which
Spark pre-aggregates map-side; a device owning a large share of all links is
therefore combined inside each map task before the shuffle instead of landing
whole in one reducer. The inventory is joined after the aggregation, one row per
entity on both sides.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..model import Source

_LINK_ID = "_link_raw_id"


def prefixed(df: DataFrame, table: str, exclude: Sequence[str] = ()) -> list[Column]:
    """Columns of ``df`` renamed ``<table>_<column>``, skipping ``exclude``."""
    return [F.col(c).alias(f"{table}_{c}") for c in df.columns if c not in exclude]


def payload_columns(records: Mapping[str, DataFrame], sources: Mapping[str, Source]) -> list[str]:
    """Profile column names contributed by the given sources, in source order."""
    names = []
    for table, df in records.items():
        rid = sources[table].id_column
        names += [f"{table}_{c}" for c in df.columns if c != rid]
    return names


def _order_key(table: str, source: Source) -> Column:
    if not source.order_by:
        return F.col(_LINK_ID)
    return F.struct(*[F.col(f"{table}_{c}") for c in source.order_by], F.col(_LINK_ID))


def _no_entity() -> Column:
    return F.lit(None).cast("string").alias("entity_id")


def _unlinked(ids: DataFrame, found: DataFrame, on: Sequence[str]) -> DataFrame:
    """The keys of ``found`` that ``ids`` lacks, with a NULL entity id.

    Only keys are compared, so the records themselves are shuffled once, with those that are linked.
    """
    keys = ids.select(*on, F.lit(True).alias("linked")).unionByName(found.select(*on, F.lit(False).alias("linked")))
    return (keys.where(F.col(_LINK_ID).isNotNull()).groupBy(*on).agg(F.max("linked").alias("linked")).where(~F.col("linked"))
            .select(_no_entity(), *on))


def merge_records(
    links: DataFrame,
    records: Mapping[str, DataFrame],
    sources: Mapping[str, Source],
    keep_orphans: bool = False,
    match_source: bool = True,
    origins: Mapping[str, str] | None = None,
) -> DataFrame:
    """One row per linked entity with every source column chosen independently.

    ``links``: (entity_id, source, raw_id). ``records``: current records per source
    table, in profile column order. A column takes the non-null value of the record
    with the smallest ordering key (by default its raw id as a string); NULL when no
    linked record has one. Entities whose links find no record keep a row of NULLs.

    ``keep_orphans`` adds the records that no link points to as one more row with a
    NULL entity id. ``match_source=False`` matches on raw id alone, as id-only
    matching systems do (records of colliding ids then reach the wrong entities).

    ``origins``: each source's time column. Every source column then has a companion, named by ``origin``, that tells which
    record its value came from: (order, raw_id, seen_at), null where the value is.
    """
    cols = payload_columns(records, sources)
    if not cols:
        return links.select("entity_id").distinct()
    found = None
    for table, df in records.items():
        rid = sources[table].id_column
        side = df.select(F.lit(table).alias("source"), F.col(rid).alias(_LINK_ID), *prefixed(df, table, exclude=[rid]))
        found = side if found is None else found.unionByName(side, allowMissingColumns=True)
    on = ["source", _LINK_ID] if match_source else [_LINK_ID]
    ids = links.select("entity_id", "source", F.col("raw_id").alias(_LINK_ID)).select("entity_id", *on)
    if keep_orphans:
        ids = ids.unionByName(_unlinked(ids, found, on))
    rows = ids.join(found if match_source else found.drop("source"), on, "left")
    if keep_orphans:  # no link can name a record without an id
        rows = rows.unionByName(found.where(F.col(_LINK_ID).isNull()).select(_no_entity(), *[c for c in found.columns if c in rows.columns]))

    aggs = []
    for table, df in records.items():
        key = _order_key(table, sources[table])
        rid = sources[table].id_column
        for c in df.columns:
            if c == rid:
                continue
            name = f"{table}_{c}"
            aggs.append(F.min_by(F.col(name), F.when(F.col(name).isNotNull(), key)).alias(name))
            if origins is not None:
                record = F.struct(key.alias("order"), F.col(_LINK_ID).alias("raw_id"), F.col(f"{table}_{origins[table]}").alias("seen_at"))
                aggs.append(F.min(F.when(F.col(name).isNotNull(), record)).alias(origin(name)))
    kept = cols if origins is None else [*cols, *map(origin, cols)]
    return rows.groupBy("entity_id").agg(*aggs).select("entity_id", *kept)


def origin(column: str) -> str:
    """Name of the column that tells where a profile column's value came from."""
    return f"_from_{column}"


def merge_members(members: DataFrame, merged: DataFrame) -> DataFrame:
    """One merged row per group of entities, from their own merged rows (with origins).

    ``members``: (group, entity_id). A group's value comes from the record that merging all its entities' links at once
    would choose, but an entity's links are merged once, however many groups it is in.
    """
    cols = [c for c in merged.columns if origin(c) in merged.columns]
    return members.join(merged, "entity_id").groupBy("group").agg(*[F.min_by(c, origin(c)).alias(c) for c in cols])
