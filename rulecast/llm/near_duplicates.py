"""Near-duplicate documents: a Jaccard join of word shingles with token-combination prefixes.

Two documents link when their sets of five-word shingles have a Jaccard similarity of
0.75 or more. Documents with equal sets are one node. Each set's prefix is its PREFIX
smallest shingles in the order of their hashes (all of them, if it has no more), in
which similar sets have most shingles in common. A shingle that few prefixes hold is a
key by itself. A frequent one would bring together everything that quotes a common passage,
so frequent shingles only count in combination: two neighbours in the prefix order make
a key, and only for sets whose prefix has so many frequent ones that these alone could link it.

Similar sets share nine or more prefix shingles, and two neighbouring ones, but for a
chance of about 1 in 10^8 per pair; for sets within PREFIX, always.

The sets of a key are not paired with each other. They are compared, whole, with a pivot, at
first the set with the most common content. What links joins its component; keys whose sets are
all in one component are done, and the others get a new pivot for as long as that settles many of
them. So a group of thousands of near copies costs little more than a few comparisons each.

Sets that quote the same text but don't link remain. The shingles that only one of them holds
are counted: no other set can share them, which bounds a set's similarity to any other, and sets whose
bound is too low are left out. The rest of each key is cut into blocks, which meet pairwise. A task
compares all sets of two blocks at once, and returns only links that connect what is similar.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rulecast.operators.graph import components_of_links
from rulecast.sources.intermediate import stored
from rulecast.sources.tables import read_table

from .words import Words, buffers, mix

#: Shingles in a prefix, and how many of them similar sets share at least.
PREFIX, COMMON = 32, 9
#: Prefixes that a shingle may be in and still count as rare.
RARE = 16
#: Comparisons in one task's group: a pivot with more is sent out as often as needed.
GROUP = 256
#: Sets of a block, and about how many shingles they have together.
BLOCK_SETS, BLOCK_SHINGLES = 2048, 1 << 20
#: Another pivot is tried while the last one left at most this share of the sets unsettled.
WORTHWHILE = 0.7


def digest(shingles: np.ndarray) -> int:
    """A signed 64-bit hash of a set of shingles."""
    return int((mix(shingles + np.uint64(1)).sum(keepdims=True) + np.uint64(len(shingles))).view(np.int64)[0])


def shingle_profiles(docs: DataFrame) -> DataFrame:
    """(doc_id, n, set, prefix) of every whole text; ``set`` is null for a text without words."""

    def profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in buffers(batch["text"]):
                sets = Words(data, offsets).shingles()
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].slice(rows.start, len(sets)), pa.array([len(s) for s in sets], pa.int64()),
                     pa.array([digest(s) if len(s) else None for s in sets], pa.int64()),
                     pa.array([s[:PREFIX].view(np.int64) for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n", "set", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(profiles, "doc_id long, n long, set long, prefix array<long>")


def least_common(n: str = "n"):
    """Prefix shingles that a set of ``n`` shares with any similar one."""
    return F.least(F.lit(COMMON), F.ceil(F.col(n) * 0.75))


def index_keys(sets: DataFrame) -> DataFrame:
    """(key, set, n, common): the single shingles and combinations by which similar sets meet.

    ``common`` is higher for sets with more common content.
    """
    tokens = sets.select("set", "n", F.explode("prefix").alias("token"))
    held = stored(tokens.groupBy("token").agg(F.count("*").alias("sets")).where("sets > 1"))
    shared = (tokens.join(held, "token").groupBy("set", "n")
              .agg(F.sort_array(F.collect_list(F.struct("token", (F.col("sets") > RARE).alias("frequent")))).alias("shared"),
                   F.sum("sets").alias("common"))
              # what a set shares with all others together bounds what it shares with one
              .where(F.size("shared") >= least_common()))
    frequent = F.transform(F.filter("shared", lambda x: x["frequent"]), lambda x: x["token"])
    rare = F.transform(F.filter("shared", lambda x: ~x["frequent"]), lambda x: x["token"])
    pairs = F.transform(F.arrays_zip(F.slice("frequent", 1, F.greatest(F.size("frequent") - 1, F.lit(0))).alias("a"),
                                     F.slice("frequent", 2, PREFIX).alias("b")), lambda x: F.xxhash64(x["a"], x["b"]))
    return (shared.select("set", "n", "common", rare.alias("rare"), frequent.alias("frequent"))
            .withColumn("combined", F.when(F.size("frequent") >= least_common(), pairs).otherwise(F.array().cast("array<long>")))
            .select(F.explode(F.concat("rare", "combined")).alias("key"), "set", "n", "common"))


def linkable(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """The ``keys`` of sets that share enough shingles with the others in ``keys`` to be similar to one."""

    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["set"].to_numpy()
            for rows, data, offsets in buffers(batch["text"]):
                found = [s if len(s) and digest(s) == name else s[:0]
                         for name, s in zip(names[rows], Words(data, offsets).shingles())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(found).view(np.int64)), pa.array(np.repeat(names[rows], [len(s) for s in found]))],
                    ["shingle", "set"])

    held = texts.join(stored(keys.select("set").distinct()), "set").select("set", "text").mapInArrow(shingles, "shingle long, set long")
    own = stored(held.groupBy("shingle").agg(F.count("*").alias("sets"), F.min("set").alias("set")).where("sets = 1")
                 .groupBy("set").agg(F.count("*").alias("own")))
    return keys.join(own, "set", "left").where((F.col("n") - F.coalesce("own", F.lit(0))) * 4 >= F.col("n") * 3).drop("own")


def linked_pairs(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The ``pairs`` (a, b) of sets whose whole shingle sets are similar enough to link."""
    groups = pairs.groupBy("b").agg(F.ceil(F.count("*") / GROUP).alias("parts"))
    sent = pairs.join(groups, "b").withColumn("part", F.pmod(F.xxhash64("a"), F.col("parts")))
    members = sent.select("b", "part", F.col("a").alias("set"), F.lit(1).alias("place"))
    pivots = sent.select("b", "part", F.col("b").alias("set"), F.lit(0).alias("place")).distinct()
    needed = stored(members.unionByName(pivots))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, pivot = None, np.zeros(0, np.uint64)
        for batch in batches:
            b, part, name, place = (batch[c].to_pylist() for c in ("b", "part", "set", "place"))
            links = []
            for rows, data, offsets in buffers(batch["text"]):
                for i, s in enumerate(Words(data, offsets).shingles(), rows.start):
                    if not len(s) or digest(s) != name[i]:
                        continue  # another row with the same doc_id
                    if place[i] == 0:
                        group, pivot = (b[i], part[i]), s
                    elif group == (b[i], part[i]):
                        found = pivot[np.minimum(np.searchsorted(pivot, s), len(pivot) - 1)] == s
                        both = int(found.sum())
                        if 100 * both >= 75 * (len(s) + len(pivot) - both):
                            links.append((name[i], b[i]))
            yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in links], pa.int64()) for k in (0, 1)], ["a", "b"])

    return (texts.join(needed, "set").select("b", "part", "place", "set", "text")
            .repartition("b", "part").sortWithinPartitions("b", "part", "place")
            .mapInArrow(compared, "a long, b long").distinct())


def connecting_links(sets: list[np.ndarray]) -> list[tuple[int, int]]:
    """Links (i, j) between similar ``sets`` that connect all those connected by similarity."""
    sizes = np.array([len(s) for s in sets])
    _, column, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = held[column] > 1
    row, column = np.repeat(np.arange(len(sets)), sizes)[shared], column[shared]
    order = np.argsort(column, kind="stable")
    row, column = row[order], (np.cumsum(np.diff(column[order], prepend=-1) > 0) - 1)
    both = np.zeros((len(sets), len(sets)), np.float32)  # whole numbers below 2^24 are exact
    for lo in range(0, int(column[-1]) + 1 if len(column) else 0, BLOCK_SETS):
        part = slice(*np.searchsorted(column, (lo, lo + BLOCK_SETS)))
        holds = np.zeros((len(sets), BLOCK_SETS), np.float32)
        holds[row[part], column[part] - lo] = 1
        both += holds @ holds.T
    links, free = [], np.ones(len(sets), bool)
    for first in range(len(sets)):
        ahead = [first] if free[first] else []
        free[first] = False
        while ahead:
            i = ahead.pop()
            shares = both[i].astype(np.int64)
            found = np.flatnonzero(free & (100 * shares >= 75 * (sizes[i] + sizes - shares)))
            free[found] = False
            links += [(i, j) for j in found]
            ahead += found.tolist()
    return links


def links_in_blocks(texts: DataFrame, keys: DataFrame) -> DataFrame:
    """Links (a, b) that connect the similar sets of each key."""
    # Near copies share many keys. One is enough of those that hold the same sets.
    size = F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_SHINGLES)).cast("int")
    groups = (keys.groupBy("key").agg(F.count("*").alias("sets"), F.sum(F.xxhash64("set").cast("decimal(20,0)")).alias("members"), size.alias("parts"))
              .where("sets > 1").groupBy("sets", "members", "parts").agg(F.min("key").alias("key")).select("key", "parts"))
    own = F.pmod(F.xxhash64("set"), F.col("parts")).cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: (x != F.col("own")) | (F.col("parts") == 1))
    sent = stored(keys.join(stored(groups), "key").withColumn("own", own).select("key", "set", "own", F.explode(others).alias("other"))
                  .select("key", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "set"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            found = connecting_links(list(held.values())) if len(held) > 1 else []
            names = list(held)
            return pa.RecordBatch.from_arrays([pa.array([names[x[k]] for x in found], pa.int64()) for k in (0, 1)], ["a", "b"])

        group, held = None, {}
        for batch in batches:
            places, names = list(zip(*(batch[c].to_pylist() for c in ("key", "low", "high")))), batch["set"].to_pylist()
            for rows, data, offsets in buffers(batch["text"]):
                for i, s in enumerate(Words(data, offsets).shingles(), rows.start):
                    if places[i] != group:
                        yield links()
                        group, held = places[i], {}
                    if len(s) and digest(s) == names[i]:  # else another row with the same doc_id
                        held[names[i]] = s
        yield links()

    return (texts.join(sent, "set").select("key", "low", "high", "set", "text")
            .repartition("key", "low", "high").sortWithinPartitions("key", "low", "high")
            .mapInArrow(compared, "a long, b long").distinct())


def unsettled(keys: DataFrame, components: DataFrame) -> DataFrame:
    """``keys`` whose sets are in several components, with each set's ``component``."""
    members = (keys.join(components.withColumnRenamed("node", "set"), "set", "left")
               .withColumn("component", F.coalesce("component", "set")))
    open_keys = (members.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                 .where("low != high").select("key"))
    return members.join(stored(open_keys), "key")


def near_duplicate_links(docs: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Links (a, b) that connect all similar ``sets``, and each linked set's component (node, component)."""
    spark = docs.sparkSession
    keys = stored(index_keys(sets))
    # The texts of sets that may have a similar one, read from the documents once for all steps. A row
    # whose doc_id has several texts may bring another set's text, which is noticed where it is read.
    wanted = keys.select("set").distinct().join(sets.select("set", "doc_id"), "set")
    texts = stored(docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").select("set", "text"))
    prefixes = sets.select("set", "prefix")
    links = spark.createDataFrame([], "a long, b long")
    components = spark.createDataFrame([], "node long, component long")
    members, drawn, before = stored(unsettled(keys, components)), 0, None
    while (left := members.count()) and (before is None or left <= before * WORTHWHILE):
        place = F.xxhash64(F.lit(drawn), "set") if drawn else -F.col("common")
        pivots = stored(members.groupBy("key").agg(F.min(F.struct(place.alias("place"), "set", "n", "component")).alias("pivot")))
        # Sets of n and m shingles that share s of them are similar if s / (n + m - s) is 3 / 4 or more.
        met = (members.join(pivots, "key").where(F.col("component") != F.col("pivot.component"))
               .where(F.least("n", "pivot.n") * 4 >= F.greatest("n", "pivot.n") * 3)
               .select(F.col("set").alias("a"), F.col("pivot.set").alias("b"), "n").distinct())
        likely = (met.join(prefixes.toDF("a", "prefix_a"), "a").join(prefixes.toDF("b", "prefix_b"), "b")
                  .where(F.size(F.array_intersect("prefix_a", "prefix_b")) >= least_common()).select("a", "b"))
        links = stored(links.unionByName(linked_pairs(texts, stored(likely))))
        components = stored(components_of_links(links))
        members, drawn, before = stored(unsettled(members.drop("component"), components)), drawn + 1, left
    if left:
        rest = stored(linkable(texts, members.drop("component")))
        rest = stored(unsettled(rest, components))
        links = stored(links.unionByName(links_in_blocks(texts, rest)).distinct())
        components = stored(components_of_links(links))
    return links, components


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id, n_links) of every row of ``docs`` (``doc_id``, ``text``).

    ``component_id``: the smallest ``doc_id`` reachable by links, the document's own included;
    ``n_links``: differing texts that the search linked directly to this one. A null
    or empty text has no shingles and links with nothing. Rows with one ``doc_id`` and
    several texts stay separate rows.
    """
    profiles = stored(shingle_profiles(docs))
    sets = stored(profiles.where("set is not null").groupBy("set").agg(
        F.min("doc_id").alias("doc_id"), F.min("n").alias("n"), F.first("prefix").alias("prefix")))
    links, components = near_duplicate_links(docs, sets)
    counts = links.select(F.explode(F.array("a", "b")).alias("set")).groupBy("set").agg(F.count("*").alias("n_links"))
    named = (sets.select("set", "doc_id").join(components.withColumnRenamed("node", "set"), "set", "left")
             .withColumn("component", F.coalesce("component", "set")))
    first = stored(named.groupBy("component").agg(F.min("doc_id").alias("component_id")))
    of_set = stored(named.join(first, "component").join(counts, "set", "left").select("set", "component_id", "n_links"))
    return (profiles.join(of_set, "set", "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def document_near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """Every document with the component of near duplicates that it belongs to."""
    return near_duplicates(read_table(spark, location, "documents"))
