"""Which (source, raw_id) pairs exist in the raw sources."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def existing_records(read: Callable[[str], DataFrame], tables: Iterable[str], id_column: str = "raw_id") -> DataFrame:
    """Distinct (source, raw_id) over the given tables; any stored version counts."""
    parts = [read(t).select(F.lit(t).alias("source"), F.col(id_column).alias("raw_id")) for t in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col("raw_id").isNotNull()).distinct()
