"""Running totals over groups of any size, and names for sources that may be null."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders when a running total is computed.
BUCKET_ROWS = 20_000


def keyed(source: str = "source") -> Column:
    """A text that names the source and is never null (a null source has a name of its own)."""
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def running_total(df: DataFrame, group: str, order: list[str], tie: str, value: str) -> DataFrame:
    """Adds, per row, ``before``: the sum of ``value`` over the earlier rows of its
    ``group``, and ``total``: the sum over the whole group.

    Rows are ordered by a hash of ``order``, then by ``order`` and ``tie``, so a group's
    rows come shuffled but always in the same way. Each task orders one bucket of
    about BUCKET_ROWS rows; only the buckets' sums are ordered per group, so a group
    may hold any share of the rows.
    """
    buckets = max(1, -(-df.count() // BUCKET_ROWS))
    df = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    inside = Window.partitionBy(group, "_bucket").orderBy(*order, tie).rowsBetween(Window.unboundedPreceding, -1)
    of_group = Window.partitionBy(group)
    offsets = (df.groupBy(group, "_bucket").agg(F.sum(value).alias("_sum"))
               .withColumn("total", F.sum("_sum").over(of_group))
               .withColumn("_offset", F.sum("_sum").over(
                   of_group.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)))
               .drop("_sum"))
    return (df.withColumn("_inside", F.sum(value).over(inside))
            .join(offsets, [group, "_bucket"])
            .withColumn("before", F.coalesce("_inside", F.lit(0)) + F.coalesce("_offset", F.lit(0)))
            .drop("_bucket", "_inside", "_offset"))
