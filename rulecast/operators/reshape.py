"""Wide context <-> key-value rows.

Key-value rows let a new rule add rows instead of changing a table schema.
Values are stored as text: atomic results are cast to string (integers become
plain decimal digits), nested ones are written as JSON. Pivoting back takes the
attribute names from the caller, so the output schema never depends on the data
and no discovery job runs while the plan is built.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def as_text(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.StructType, T.ArrayType, T.MapType)):
        return F.to_json(F.col(name))
    return F.col(name).cast("string")


def unpivot_context(
    wide: DataFrame,
    names: Sequence[str],
    key: str | Sequence[str] = "entity_id",
    name_column: str = "column_name",
    value_column: str = "value",
) -> DataFrame:
    """One row per (key, attribute), NULL values kept."""
    keys = [key] if isinstance(key, str) else list(key)
    if not names:
        return wide.select(*keys, F.lit(None).cast("string").alias(name_column),
                           F.lit(None).cast("string").alias(value_column)).where(F.lit(False))
    texts = wide.select(*keys, *[as_text(wide, n).alias(n) for n in names])
    return texts.unpivot(keys, list(names), name_column, value_column)


def pivot_context(
    key_values: DataFrame,
    names: Sequence[str],
    key: str = "entity_id",
    types: Mapping[str, T.DataType] | None = None,
    name_column: str = "column_name",
    value_column: str = "value",
) -> DataFrame:
    """One row per key with one column per given name, in the given order.

    ``types`` casts text values back to the rules' own types (a stored text that
    does not parse becomes NULL rather than failing the job). Absent attributes
    are NULL. Implemented as a conditional aggregate per name, which Spark
    pre-aggregates map-side.
    """
    aggs = []
    for n in names:
        v = F.max(F.when(F.col(name_column) == F.lit(n), F.col(value_column)))
        if types and n in types and types[n] != T.StringType():
            v = v.try_cast(types[n])
        aggs.append(v.alias(n))
    return key_values.groupBy(key).agg(*aggs)
