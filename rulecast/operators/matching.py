"""Matching records to entities by keys that may be missing, shared or wrong.

Entities are counted per key before any record meets them: what a match needs to know of a key is how many
entities have it, and which one if it is only one. So a name or an address that
thousands of devices and records share costs one row, never all their pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NULL_MARKER = "NULL"


def match_text(value: Column) -> Column:
    """A name or address as it is compared: trimmed and in upper case, null if nothing or 'NULL' is left."""
    text = F.upper(F.trim(value))
    return F.when((text != "") & (text != NULL_MARKER), text)


def match_key(kind: str, *parts: Column) -> Column:
    """A key of its ``kind`` that only equal parts give; null if a part is."""
    return F.concat(F.lit(kind), *[F.concat(F.lit(":"), F.length(p), F.lit(":"), p) for p in parts])


def count_matches(records: DataFrame, entities: DataFrame, key_columns: list[str]) -> DataFrame:
    """Adds to each record, for every key column, ``n_<column>``, the entities with that key, and ``only_<column>``,
    the entity if it is the only one.

    ``records``: columns identifying a record, and the key columns; ``entities``: ``entity_id`` and ``keys``, an array. Null keys
    match nothing, and aren't brought together either.
    """
    # Grouped by kind as well, so that the join below shuffles both sides for itself and a key of very many records can be split.
    known = (entities.select("entity_id", F.explode(F.array_compact("keys")).alias("key"))
             .groupBy(F.substring_index("key", ":", 1).alias("kind"), "key").agg(F.count("*").alias("n"), F.min("entity_id").alias("first")).drop("kind"))
    ids = [c for c in records.columns if c not in key_columns]
    # The first entry matches nothing and keeps records without any key.
    entries = F.array(F.struct(F.lit("").alias("name"), F.concat(F.lit("-"), *[F.col(c) for c in ids]).alias("key")),
                      *[F.struct(F.lit(c).alias("name"), F.col(c).alias("key")) for c in key_columns])
    asked = records.select(*ids, F.inline(F.filter(entries, lambda e: e["key"].isNotNull())))
    own = lambda c, value: F.max(F.when(F.col("name") == c, value))
    return asked.join(known, "key", "left").groupBy(*ids).agg(*[
        x for c in key_columns for x in (F.coalesce(own(c, F.col("n")), F.lit(0)).alias(f"n_{c}"),
                                         own(c, F.when(F.col("n") == 1, F.col("first"))).alias(f"only_{c}"))])
