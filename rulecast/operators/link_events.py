"""Links over time: the events that make, drop and restore them.

A device_record row makes its link; a link_change row drops or restores one. Events of a link
are ordered by snapshot date, then time, a drop last among equals, and the last one tells
whether the link holds. The maximum of this order is all that has to be kept of a link, so it can
be taken over any split of the events, late and repeated ones included.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .links import rejection_reason

LINK = ("entity_id", "source", "raw_id")


def event_rows(records: DataFrame, changes: DataFrame) -> DataFrame:
    """The rows of both tables in one form: ids, ``dt``, ``at``, and ``dropped``, true if the link ends. Works on streams too."""
    ids = ["entity_id", "raw_id", "raw_table_name", "dt"]
    made = records.select(*ids, F.col("linked_at").alias("at"), F.lit(False).alias("dropped"))
    return made.unionByName(changes.select(*ids, F.col("changed_at").alias("at"), (~F.col("linked")).alias("dropped")))


def valid_events(rows: DataFrame, sources: Iterable[str]) -> DataFrame:
    """Events that name an entity, a record and a known source."""
    return (rows.where(rejection_reason(sources).isNull())
            .select("entity_id", F.col("raw_table_name").alias("source"), "raw_id", "dt", "at", "dropped"))


def rejected_events(rows: DataFrame, sources: Iterable[str]) -> DataFrame:
    """The other rows, with the first reason each one fails."""
    return rows.withColumn("reason", rejection_reason(sources)).where(F.col("reason").isNotNull())


def last_event() -> Column:
    """Aggregate: the (dt, at, dropped) of a link's last event."""
    return F.max(F.struct("dt", "at", "dropped"))
