"""Inventory snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def latest_dt(inventory: DataFrame) -> Column:
    """The greatest snapshot date, as a scalar subquery (no job while planning)."""
    return inventory.select(F.max("dt")).scalar()


def snapshot(inventory: DataFrame, dt: str | None = None) -> DataFrame:
    """Rows of snapshot ``dt`` (default the newest), one per entity.

    Rows equal in (entity_id, dt) are copies, so dropping duplicates by entity id
    within one snapshot keeps the data whole; the result is hash-partitioned by
    entity id, ready for the join with per-entity results.
    """
    cond = F.col("dt") == (F.lit(dt) if dt is not None else latest_dt(inventory))
    return inventory.where(cond).dropDuplicates(["entity_id"])


def all_snapshots(inventory: DataFrame) -> DataFrame:
    """Every snapshot row once: rows equal in (entity_id, dt) are copies."""
    return inventory.dropDuplicates(["entity_id", "dt"])
