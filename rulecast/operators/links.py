"""Entity-to-record links: validation, quarantine and the distinct link table.

A link row is usable when it names an entity, a raw id and one of the known
sources spelled exactly. Everything downstream matches records on
(source, raw_id), so ids that collide across sources never cross over.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rejection_reason(sources: Iterable[str]) -> Column:
    """First reason a device_record row fails validation, NULL when it is valid."""
    known = list(sources)
    return (
        F.when(F.col("entity_id").isNull(), F.lit("missing_entity_id"))
        .when(F.col("raw_id").isNull(), F.lit("missing_raw_id"))
        .when(~F.coalesce(F.col("raw_table_name").isin(known), F.lit(False)), F.lit("unknown_source"))
    )


def valid_rows(records: DataFrame, sources: Iterable[str]) -> DataFrame:
    """device_record rows that pass validation, repeats kept."""
    known = list(sources)
    return records.where(
        F.col("entity_id").isNotNull()
        & F.col("raw_id").isNotNull()
        & F.col("raw_table_name").isin(known)
    )


def quarantine(records: DataFrame, sources: Iterable[str]) -> DataFrame:
    """Rejected device_record rows with the first reason each one fails."""
    return (
        records.select(
            "entity_id", "raw_id", "raw_table_name", "linked_at",
            rejection_reason(sources).alias("reason"),
        )
        .where(F.col("reason").isNotNull())
    )


def distinct_links(records: DataFrame, sources: Iterable[str]) -> DataFrame:
    """One row per distinct valid (entity_id, source, raw_id)."""
    return (
        valid_rows(records, sources)
        .select("entity_id", F.col("raw_table_name").alias("source"), "raw_id")
        .distinct()
    )


def link_table(records: DataFrame, sources: Iterable[str]) -> DataFrame:
    """Clean link table: distinct valid links with first link time and row count.

    The aggregation is keyed on the whole link, so a device holding a large share
    of all links still spreads over many tasks.
    """
    return (
        valid_rows(records, sources)
        .groupBy("entity_id", F.col("raw_table_name").alias("source"), "raw_id")
        .agg(F.min("linked_at").alias("first_linked_at"), F.count(F.lit(1)).alias("n_rows"))
    )
