"""Approximate nearest neighbours by inner product, with balanced posting lists.

A bounded sample is halved again and again into equal clusters, whose centres stand for
posting lists of about LIST vectors. A graph of neighbouring centres, held in memory,
finds the lists near a vector. Vectors at a boundary go to several lists; a query reads the
lists with the closest centres, and compares itself with all their vectors exactly. How many
it reads is measured in each run: a sample of queries is compared with all vectors, and as
many lists are read as find RECALL of the sample's true neighbours. The closest lists are
read first. Later ones return only what beats the top list found until then, so a query gets
a few rows from each step and not a top list from every posting list.

Inner products become distances by one more coordinate, which gives all vectors the same
length. Equal vectors are one entry with its smallest ids, all that a top list can hold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rulecast.sources.intermediate import stored
from rulecast.sources.tables import read_table

#: Vectors of a posting list, on average; the centres' number and the sample they come from are bounded.
LIST, MOST_LISTS, SAMPLE_VECTORS = 256, 8192, 65_536
#: How much farther than the closest centre another may be for a vector to be in its list, and the most lists it is in.
NEAR_VECTOR, COPIES = 1.05, 4
#: Share of the true neighbours that the lists read must hold, and the queries it is measured on.
RECALL, SAMPLE_QUERIES = 0.97, 256
#: Lists that a query reads at least, so that its top list fills.
LEAST_READS = 8
#: How many times as many lists have been read after each step as before it.
STEP = 4
#: Neighbours of a centre in the graph (as many again are drawn at random), and vectors or queries compared at once.
DEGREE, BLOCK = 16, 2048


@dataclass
class Centres:
    """Cluster centres and the graph that leads to those near a point."""

    points: np.ndarray
    graph: np.ndarray

    def nearest(self, x: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` closest centres found for each row of ``x``, closest first, with their distances.

        Every row walks the graph from the same start: it expands its closest centre
        not yet expanded and keeps the ``beam`` best, until these are all expanded.
        """
        rows, count = np.arange(len(x)), len(self.points)
        beam = min(beam, count)
        found = np.tile(np.linspace(0, count - 1, beam).astype(np.int64), (len(x), 1))
        distance = self._distance(x, found)
        expanded = np.zeros(found.shape, bool)
        while not expanded.all():
            best = np.where(expanded, np.inf, distance).argmin(1)
            ahead = self.graph[found[rows, best]]
            expanded[rows, best] = True
            new = np.where((ahead[:, :, None] == found[:, None, :]).any(2), np.inf, self._distance(x, ahead))
            found, distance = np.c_[found, ahead], np.c_[distance, new]
            expanded = np.c_[expanded, np.isinf(new)]
            keep = np.argsort(distance, axis=1, kind="stable")[:, :beam]
            found, distance, expanded = (np.take_along_axis(a, keep, 1) for a in (found, distance, expanded))
        return found, distance

    def by_closeness(self, queries: np.ndarray) -> np.ndarray:
        """All centres for each query vector, closest first."""
        x = (queries / np.linalg.norm(queries, axis=1, keepdims=True)).astype(np.float32)
        return np.argsort(-(x @ self.points[:, :-1].T), axis=1, kind="stable")

    def _distance(self, x: np.ndarray, centres: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(2 - 2 * np.einsum("nd,nkd->nk", x, self.points[centres]), 0))


def on_sphere(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors divided by the longest length, with the coordinate that makes them unit length."""
    x = vectors / longest
    return np.c_[x, np.sqrt(np.maximum(1 - (x * x).sum(1), 0))].astype(np.float32)


def balanced_centres(x: np.ndarray, lists: int) -> Centres:
    """Halves the points at the median between two means until there are ``lists`` clusters, and links their centres."""
    rng = np.random.default_rng(1)
    clusters = [np.arange(len(x))]
    while len(clusters) < lists:
        halves = []
        for rows in clusters:
            means = x[rng.choice(rows, 2, replace=len(rows) < 2)]
            for _ in range(4):
                side = np.argsort(x[rows] @ (means[1] - means[0]), kind="stable")
                parts = np.array_split(rows[side], 2)
                means = np.array([x[p].mean(0) if len(p) else means[0] for p in parts])
            halves += [p for p in parts if len(p)]
        if len(halves) == len(clusters):
            break
        clusters = halves
    points = np.array([x[rows].mean(0) for rows in clusters])
    points /= np.maximum(np.linalg.norm(points, axis=1, keepdims=True), 1e-12)
    degree = min(DEGREE, len(points))
    near = np.concatenate([np.argsort(-(points[i:i + BLOCK] @ points.T), axis=1)[:, :degree] for i in range(0, len(points), BLOCK)])
    return Centres(points, np.c_[near, rng.integers(0, len(points), (len(points), degree))])


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, vector) of the rows whose ``embedding`` is finite, not zero, and as long as most."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), vector.alias("vector")).where(
        finite & F.exists("vector", lambda v: v != 0) & F.col("vec_id").isNotNull())
    sizes = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return rows.where(F.size("vector") == (sizes[0] if sizes else 0))


def closest(vectors: pd.DataFrame, queries: pd.DataFrame, k: int) -> list[tuple[int, int, int, float]]:
    """(query's place, vector's place, id, score) of the ``k`` + 1 best ids for each query, exactly.

    Queries may have a ``least`` score, below which nothing is returned.
    """
    scores = np.stack(queries["vector"]) @ np.stack(vectors["vector"]).T
    ids, out = vectors["ids"].to_list(), []
    least = queries["least"].to_numpy() if "least" in queries else np.full(len(queries), -np.inf)
    for q, score in enumerate(scores):
        edge = max(least[q], np.partition(score, -k - 1)[-k - 1] if len(score) > k else -np.inf)
        found = sorted((-score[i], v, i) for i in np.flatnonzero(score >= edge) for v in ids[i])[:k + 1]
        out += [(q, i, v, -s) for s, v, i in found]
    return out


def lists_to_read(placed: DataFrame, sample: pd.DataFrame, centres: Centres, k: int) -> int:
    """How many of the closest lists hold RECALL of the ``k`` true neighbours of the ``sample`` of queries.

    ``placed`` has all vectors with their ``lists``; ``sample`` has ``query_id`` and ``vector``.
    """
    if sample.empty:
        return LEAST_READS
    place = np.argsort(centres.by_closeness(np.stack(sample["vector"])), axis=1)

    def needed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                lists = batch["lists"].to_list()
                yield pd.DataFrame([(q, v, s, place[q, lists[i]].min() + 1) for q, i, v, s in closest(batch, sample, k)],
                                   columns=["query", "vec_id", "score", "reads"])

    own = placed.sparkSession.createDataFrame([(n, int(i)) for n, i in enumerate(sample["query_id"])], "query long, query_id long")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    true = (placed.select("lists", "ids", "vector").mapInPandas(needed, "query long, vec_id long, score double, reads long")
            .join(F.broadcast(own), "query").where("vec_id != query_id").withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))
    reads = np.sort([row["reads"] for row in true.select("reads").collect()])
    return max(LEAST_READS, int(reads[int(np.ceil(RECALL * len(reads))) - 1])) if len(reads) else LEAST_READS


def compared(placed: DataFrame, queries: DataFrame, centres: Centres, first: int, last: int, k: int) -> DataFrame:
    """(key, vec_id, score) of the best vectors for each query in its lists from place ``first`` to ``last`` by closeness.

    ``placed`` has all vectors with their ``lists``; ``queries`` has ``key``, ``vector`` and the ``least`` score to return.
    """
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK):
                part = batch.slice(lo, BLOCK)
                lists = centres.by_closeness(np.array(part["vector"].to_pylist(), np.float64))[:, first:last]
                row = pa.array(np.repeat(np.arange(len(lists)), lists.shape[1]))
                yield pa.RecordBatch.from_arrays([pa.array(lists.ravel()), *(c.take(row) for c in part.columns)], ["list", *part.schema.names])

    postings = placed.select(F.explode("lists").alias("list"), "ids", "vector", "key")
    probes = stored(queries.mapInArrow(choose, "list long, key string, vector array<double>, least double"))
    # Long lists and lists with many queries are cut into blocks that meet pairwise.
    blocks = lambda df, name: df.groupBy("list").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias(name))
    cut = stored(blocks(postings, "p").join(blocks(probes, "q"), "list"))
    parts = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    own = lambda n: F.pmod(F.xxhash64("key"), F.col(n)).cast("int")
    postings = postings.join(cut, "list").withColumn("of_p", own("p")).withColumn("of_q", parts("q")).drop("p", "q", "key")
    probes = probes.join(cut, "list").withColumn("of_q", own("q")).withColumn("of_p", parts("p")).drop("p", "q")

    def best(lists: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = closest(lists, queries, k) if len(lists) and len(queries) else []
        return pd.DataFrame([(queries["key"].iat[q], v, s) for q, _, v, s in found], columns=["key", "vec_id", "score"])

    return (postings.groupBy("list", "of_p", "of_q").cogroup(probes.groupBy("list", "of_p", "of_q"))
            .applyInPandas(best, "key string, vec_id long, score double"))


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """The ``k`` nearest found of every row of ``vectors`` (``vec_id``, ``embedding``) whose id is divisible by ``every``.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; equal scores go by ``vec_id``. Null, zero and non-finite vectors take no part.
    """
    keyed = usable_vectors(vectors).withColumn("key", F.concat_ws("-", F.xxhash64("vector"), F.hash("vector")))
    first = Window.partitionBy("key").orderBy("vec_id")
    distinct = stored(keyed.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1).groupBy("key").agg(
        F.sort_array(F.collect_list("vec_id")).alias("ids"), F.first("vector").alias("vector")))
    queries = stored(keyed.where(F.col("vec_id") % every == 0).select("key", F.col("vec_id").alias("query_id")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, v: s + v * v))
    count, longest = distinct.agg(F.count("*"), F.max(norm)).first()
    if not count:
        return keyed.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    sample = distinct.orderBy("key").limit(SAMPLE_VECTORS).select("vector").toArrow()["vector"]
    points = on_sphere(np.array(sample.to_pylist(), np.float64), longest)
    centres = balanced_centres(points, min(MOST_LISTS, max(1, count // LIST)))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lo in range(0, batch.num_rows, BLOCK):
                part = batch.slice(lo, BLOCK)
                x = on_sphere(np.array(part["vector"].to_pylist(), np.float64), longest)
                lists, distance = (a[:, :COPIES] for a in centres.nearest(x, 4 * COPIES))
                near = distance <= distance[:, :1] * NEAR_VECTOR
                near[:, 0] = True
                yield pa.RecordBatch.from_arrays([pa.array([row[n] for row, n in zip(lists, near)], pa.list_(pa.int64())), *part.columns],
                                                 ["lists", *part.schema.names])

    asked = stored(distinct.join(queries.groupBy("key").agg(F.min("query_id").alias("query_id")), "key").select("key", "query_id", "vector"))
    placed = stored(distinct.mapInArrow(place, "lists array<long>, key string, ids array<long>, vector array<double>"))
    reads = lists_to_read(placed, asked.orderBy("key").limit(SAMPLE_QUERIES).toPandas(), centres, k)

    top, first = None, 0
    while first < reads:
        last = min(reads, max(LEAST_READS, first * STEP))
        least = F.lit(float("-inf"))
        if top is not None:
            full = top.groupBy("key").agg(F.min("score").alias("least"), F.count("*").alias("n")).where(F.col("n") > k).drop("n")
            least = F.coalesce("least", least)
        probes = (asked if top is None else asked.join(full, "key", "left")).select("key", "vector", least.alias("least"))
        found = compared(placed, probes, centres, first, last, k)
        # The same pair from two lists may differ in the last bit of its score.
        found = (found if top is None else found.unionByName(top)).groupBy("key", "vec_id").agg(F.max("score").alias("score"))
        best = Window.partitionBy("key").orderBy(F.desc("score"), "vec_id")
        top = stored(found.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k + 1).drop("place"))
        first = last
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return (queries.join(top, "key").where("query_id != vec_id").withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    return nearest_neighbours(read_table(spark, location, "embeddings"))
