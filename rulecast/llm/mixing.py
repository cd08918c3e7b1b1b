"""Mixing sources to target weights with a low-discrepancy schedule.

Every source's documents are shuffled and laid end to end, and the source is cut
into blocks of equally many words. Slot i of the schedule takes the point i * golden
ratio modulo 1; the sources divide the unit interval by the slots they are due, so
any stretch of slots holds them in their proportions. A source's slots take its blocks
in turn, from the first again after the last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulecast.sources.intermediate import stored
from rulecast.sources.tables import read_table

from .totals import keyed, running_total

WEIGHTS = (5, 2, 1)
#: The most often that any word may be taken.
REPEATS = 3
BLOCK_WORDS = 1024
#: Blocks that even a small source is cut into (if it has so many words), for a close match of its target.
LEAST_BLOCKS = 512
WORD = r"[^\x20\x09-\x0D]+"

#: Slot i lies at i * _STEP / _CIRCLE modulo 1: the golden ratio to nine digits, in exact integers.
_STEP, _CIRCLE = 618_033_989, 1_000_000_000
#: Slots ranked by one task; parts of the unit interval in which slots look for their source.
_STRETCH, _CELLS = 1 << 16, 1024


def block_words(source_size: Column) -> Column:
    """Words in each block of a source; its last block may have fewer."""
    return F.greatest(F.lit(1), F.least(F.lit(BLOCK_WORDS), F.floor(source_size / LEAST_BLOCKS)))


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS) -> DataFrame:
    """(queue, source, source_size, block_words, target) of every source in ``sizes`` (source, size).

    Sources in code-point order, null last, have ``weights`` in turn, and share as many
    words as there are in all. A target stops at ``repeats`` times the source's size; what it
    leaves goes to the others by weight. Then every open target is the same multiple of
    its weight: the largest multiple found when the sources are filled in the order in
    which they reach their limit.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * repeats
    # One row per source from here on.
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
               .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))),
                                                  (F.row_number().over(order) - 1) % len(weights) + 1)))
    filling = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last())
    earlier, everyone = filling.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    open_weight = F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    return (sources.withColumn("block_words", block_words(F.col("source_size"))).withColumn("level", left / open_weight)
            .withColumn("level", F.max("level").over(everyone))
            .select(keyed().alias("queue"), "source", "source_size", "block_words",
                    F.least(limit.cast("double"), F.col("level") * F.col("weight")).alias("target")))


def schedule(targets: DataFrame, repeats: int = REPEATS) -> DataFrame:
    """(slot, queue, block): which block of which source each slot takes.

    ``slot`` runs over the whole mix; blocks are numbered from 0 within their source.
    """
    spark, everyone, order = targets.sparkSession, Window.partitionBy(), Window.orderBy("queue")
    arcs = stored(targets.where("source_size > 0").withColumn("due", F.col("target") / F.col("block_words"))
                  .withColumn("all_due", F.sum("due").over(everyone))
                  .withColumn("high", F.sum("due").over(order) / F.col("all_due") * _CIRCLE)
                  .withColumn("low", F.coalesce(F.lag("high").over(order), F.lit(0.0)))
                  .select("queue", F.ceil(F.col("source_size") / F.col("block_words")).alias("blocks"), "all_due", "low", "high"))
    slots = round(arcs.agg(F.max("all_due")).first()[0] or 0)
    width = _CIRCLE // _CELLS + 1
    cells = arcs.withColumn("cell", F.explode(F.sequence(F.floor(F.col("low") / width), F.floor(F.col("high") / width))))
    taken = (spark.range(slots).select(F.col("id").alias("slot"), (F.col("id") * _STEP % _CIRCLE).alias("point"))
             .withColumn("cell", F.floor(F.col("point") / width)).join(cells, "cell")
             .where((F.col("point") >= F.col("low")) & (F.col("point") < F.col("high")))
             .select("slot", "queue", "blocks", F.floor(F.col("slot") / _STRETCH).alias("stretch")))
    in_stretch = Window.partitionBy("queue", "stretch").orderBy("slot")
    before = Window.partitionBy("queue").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (taken.groupBy("queue", "stretch").agg(F.count("*").alias("n"))
               .select("queue", "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")))
    return (taken.withColumn("rank", F.row_number().over(in_stretch) - 1).join(offsets, ["queue", "stretch"])
            .withColumn("rank", F.col("rank") + F.col("before"))
            .where(F.col("rank") < F.col("blocks") * repeats)
            .select("slot", "queue", (F.col("rank") % F.col("blocks")).alias("block")))


class Mix:
    """The mix of ``docs`` (``doc_id``, ``source``, ``text``); the same rows give the same mix.

    ``documents``: ``row``, ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``;
    ``row`` numbers the rows of ``docs`` as Spark reads them, so rows that share a ``doc_id``
    stay apart. ``slots``: the words ``start`` to ``start + length`` of a row that each slot
    takes. A text without words is never taken.
    """

    def __init__(self, docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, repeats: int = REPEATS):
        sizes = stored(docs.select(
            F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64("text").alias("digest"), "source",
            keyed().alias("queue"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
        targets = stored(source_targets(sizes, weights, repeats))
        self.documents = sizes.drop("digest").join(targets.select("queue", "source_size", "target"), "queue").drop("queue")
        words = F.col("block_words")
        parts = (running_total(sizes.where("size > 0").drop("source"), "queue", ["doc_id", "digest"], "row", "size")
                 .withColumn("block_words", block_words(F.col("total")))
                 .withColumn("block", F.explode(F.sequence(F.floor(F.col("before") / words),
                                                           F.floor((F.col("before") + F.col("size") - 1) / words))))
                 .withColumn("start", F.greatest(F.lit(0), F.col("block") * words - F.col("before")))
                 .withColumn("length", F.least("size", (F.col("block") + 1) * words - F.col("before")) - F.col("start"))
                 .select("queue", "block", "row", "start", "length"))
        self.slots = schedule(targets, repeats).join(parts, ["queue", "block"]).select("slot", "row", "start", "length")

    def taken(self) -> DataFrame:
        """``documents`` with ``taken``: the words that the mix takes of each, repeats counted."""
        taken = self.slots.groupBy("row").agg(F.sum("length").alias("taken"))
        return self.documents.join(taken, "row", "left").fillna(0, ["taken"])


def mixed_documents(spark: SparkSession, location: str) -> DataFrame:
    """How much of every document a mix of all sources by weight 5, 2, 1 takes."""
    return (Mix(read_table(spark, location, "documents")).taken()
            .select("doc_id", "size", "source_size", "target", "taken", "source"))
