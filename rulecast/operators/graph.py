"""Connected components by repeated star contraction, as DataFrame joins.

In each round every node looks at the first of its neighbours and itself, where nodes
with more links come first, and a hash drawn anew each round orders those with about as
many. Nodes whose first neighbour is its own first join it; the links between joined
nodes disappear, and the rest go on. The centre of a star takes in all of it at once, a
constant share of a chain joins per round, and settled components take no part in
later ones. The loop ends when no link is left. Each node joins another at most once, so
its last centre is looked up afterwards, from the last round back to the first, and no round
handles nodes that joined before it.

Neighbours are reduced by map-side combined aggregations, and joins run between
stored tables, so adaptive execution can split the keys of nodes with very many links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.intermediate import stored


def components_of_links(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (``a``, ``b``): the smallest node reachable."""
    open_links = stored(links.where("a != b").distinct())
    rounds = []
    while not open_links.isEmpty():
        ends = open_links.unionByName(open_links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        few = stored(ends.groupBy(F.col("a").alias("b")).agg((-F.floor(F.log2(F.count("*")))).cast("int").alias("few")))
        rank = F.struct("few", F.xxhash64(F.lit(len(rounds) + 1), "b").alias("drawn"), F.col("b").alias("node")).alias("rank")
        first = (ends.join(few, "b").select("a", rank).unionByName(few.select(F.col("b").alias("a"), rank))
                 .groupBy("a").agg(F.min("rank")["node"].alias("low")).withColumnRenamed("a", "node"))
        centres = first.where("node = low").select("low")
        joined = stored(first.where("node != low").join(centres, "low").select("node", F.col("low").alias("to")))
        rounds.append(joined)
        for end in ("a", "b"):
            open_links = (open_links.join(joined.withColumnRenamed("node", end), end, "left")
                          .withColumn(end, F.coalesce("to", end)).drop("to"))
        open_links = stored(open_links.where("a != b").distinct())
    if not rounds:
        return open_links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = rounds.pop().withColumnRenamed("to", "label")
    while rounds:
        later = labels.withColumnRenamed("node", "to")
        labels = stored(rounds.pop().join(later, "to", "left").select("node", F.coalesce("label", "to").alias("label")).unionByName(labels))
    smallest = stored(labels.groupBy("label").agg(F.min("node").alias("least")).select("label", F.least("label", "least").alias("component")))
    return labels.join(smallest, "label").select("node", "component").unionByName(smallest.withColumnRenamed("label", "node"))


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component): nodes that share a key are connected, and connection is transitive.

    ``nodes``: column ``node``; ``edges``: columns ``node``, ``key``. ``component`` is the smallest
    node connected to the node; nodes without edges form their own component.
    """
    edges = stored(edges.select("node", "key").distinct())
    first = stored(edges.groupBy("key").agg(F.min("node").alias("a")))
    links = edges.join(first, "key").select("a", F.col("node").alias("b"))
    found = stored(components_of_links(links))
    return (nodes.select("node").distinct().join(found, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component")))
