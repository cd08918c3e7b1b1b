"""Columns by which the records of different tables can be matched."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.devices import INVENTORY, SOURCES
from ..sources.tables import read_table

#: The tables compared by default, with the column that identifies a record.
TABLES = {INVENTORY: "entity_id", **{name: source.id_column for name, source in SOURCES.items()}}


def column_values(df: DataFrame, table: str, id_column: str) -> DataFrame:
    """(value, side) of every distinct value of the text columns of ``df``; ``side`` names the column and says if a single id has the value."""
    names = [name for name, kind in df.dtypes if kind == "string" and name not in (id_column, "dt")]
    if not names:
        return df.sparkSession.createDataFrame([], "value string, side struct<table string, column string, single boolean>")
    cells = F.array(*[F.struct(F.lit(name).alias("column"), F.trim(F.col(name)).alias("value"))
                      for name in names])
    return (df.select(F.col(id_column).alias("id"), F.inline(cells)).where("value not in ('', 'NULL')")
            .withColumn("value", F.translate("value", ascii_uppercase, ascii_lowercase))
            .groupBy("column", "value").agg((F.min("id") == F.max("id")).alias("single"))
            .select("value", F.struct(F.lit(table).alias("table"), "column", "single").alias("side")))


def link_key_candidates(spark: SparkSession, base: str, tables: Mapping[str, str] = TABLES) -> DataFrame:
    """Per pair of text columns of two ``tables`` (name: id column) that share values: how many values each has, how many both,
    and how many of these belong to a single record on either side, which makes them good keys.

    A value's columns are brought together once, so the work grows with the distinct values and not with the records that share them.
    """
    values = reduce(DataFrame.unionByName, [column_values(read_table(spark, base, t), t, i) for t, i in tables.items()])
    sides = values.groupBy("value").agg(F.collect_list("side").alias("sides"))  # at most one for each column
    pairs = (sides.select(F.explode("sides").alias("a"), "sides").select("a", F.explode("sides").alias("b"))
             .where("a.table < b.table or (a.table = b.table and a.column = b.column)")
             .groupBy(*[F.col(f"{s}.{c}").alias(f"{c}_{s}") for s in "ab" for c in ("table", "column")])
             .agg(F.count("*").alias("n_shared"), F.count_if(F.col("a.single") & F.col("b.single")).alias("n_unique")))
    own = pairs.where("table_a = table_b")
    sizes = [own.select(F.col("table_a").alias(f"table_{s}"), F.col("column_a").alias(f"column_{s}"), F.col("n_shared").alias(f"n_values_{s}")) for s in "ab"]
    return (pairs.where("table_a != table_b").join(sizes[0], ["table_a", "column_a"]).join(sizes[1], ["table_b", "column_b"])
            .select("table_a", "column_a", "table_b", "column_b", "n_values_a", "n_values_b", "n_shared", "n_unique"))
