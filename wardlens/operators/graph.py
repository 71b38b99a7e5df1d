"""Connected components of large graphs by alternating star contractions.

Every round hangs each node's larger neighbours below its smallest neighbour
(large star), then its smaller neighbours and itself below the smallest of them
(small star). Both steps keep the components and never add edges beyond a
constant factor, and the number of rounds grows with the logarithm of the graph
however the ids are ordered along a path. At the end every node points straight
at the smallest id of its component.

Each step is an aggregation followed by a join. The aggregated side is stored
before it is joined, so adaptive execution can split the edges of a very busy
node over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.sources.workdir import Scratch


def _large_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    both = edges.select("child", "parent").union(edges.select("parent", "child")).toDF("node", "other")
    smallest = scratch.store(both.groupBy("node").agg(F.min("other").alias("low")))
    return (
        both.join(smallest, "node")
        .where(F.col("other") > F.col("node"))
        .select(F.col("other").alias("child"), F.least("node", "low").alias("parent"))
        .distinct()
    )


def _small_star(edges: DataFrame, scratch: Scratch) -> DataFrame:
    smallest = scratch.store(edges.groupBy("child").agg(F.min("parent").alias("low")))
    moved = (
        edges.join(smallest, "child")
        .where(F.col("parent") > F.col("low"))
        .select(F.col("parent").alias("child"), F.col("low").alias("parent"))
    )
    return moved.union(smallest.select("child", "low")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Row count and order-free checksum of an edge table, to see whether a round changed it."""
    return tuple(
        edges.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(child, parent))")).first()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component_id)`` for every node that has a link to another node.

    ``links`` holds two columns of one comparable type, the ends of each link in
    any order; links to oneself and links with a NULL end are ignored.
    ``component_id`` is the smallest node id reachable, itself included.
    """
    scratch = Scratch(links.sparkSession)
    a, b = (F.col(c) for c in links.columns[:2])
    edges = scratch.store(
        links.where(a.isNotNull() & b.isNotNull() & (a != b))
        .select(F.greatest(a, b).alias("child"), F.least(a, b).alias("parent"))
        .distinct()
    )
    before = _digest(edges)
    while before[0]:
        edges = scratch.store(_small_star(scratch.store(_large_star(edges, scratch)), scratch))
        after = _digest(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("parent").alias("node")).distinct()
    components = (
        edges.select(F.col("child").alias("node"), F.col("parent").alias("component_id"))
        .union(roots.select("node", F.col("node").alias("component_id")))
        .checkpoint()
    )
    scratch.remove()
    return components


def bipartite_components(edges: DataFrame, left: str, right: str, min_shared: int = 1) -> DataFrame:
    """``(left, component_id, component_size)`` for every left node that has an edge.

    Left nodes that share at least ``min_shared`` right nodes are linked. For one, linking each
    of them to the right node's smallest left node gives the same components as linking every
    pair, with one row per edge. ``component_id`` is the smallest left id
    connected to the node through links, itself included.
    """
    e = edges.select(left, right).where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct().checkpoint()
    if min_shared > 1:
        links = overlap_links(e, left, right, min_shared)
    else:
        hubs = e.groupBy(right).agg(F.min(left).alias("_hub")).checkpoint()
        links = e.join(hubs, right).select(left, "_hub")
    components = connected_components(links)
    labels = (
        e.select(left)
        .distinct()
        .join(components.withColumnRenamed("node", left), left, "left")
        .select(left, F.coalesce("component_id", left).alias("component_id"))
        .checkpoint()
    )
    sizes = labels.groupBy("component_id").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "component_id").select(left, "component_id", "component_size")


def overlap_links(edges: DataFrame, left: str, right: str, min_shared: int) -> DataFrame:
    """``(a, b)``, ``a < b``, for every two left nodes with at least ``min_shared`` right nodes in common.

    Each left node sets aside its ``min_shared - 1`` busiest right nodes. Two left nodes that
    share ``min_shared`` still meet in another one, so the busiest right nodes form no pairs.
    Pairs that share enough without the nodes set aside are done; for the others, those few nodes are
    looked up among the partner's. The result is exact. ``edges`` are distinct and without NULL.
    """
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r"))
    busy = e.join(e.groupBy("r").agg(F.count(F.lit(1)).alias("n")), "r")
    # Spark keeps only the first rows of each group before it shuffles them.
    place = F.row_number().over(Window.partitionBy("l").orderBy(F.desc("n"), "r"))
    aside = busy.withColumn("place", place).where(F.col("place") < min_shared).select("l", "r").checkpoint()
    rest = e.join(aside, ["l", "r"], "left_anti")
    pairs = (
        rest.select(F.col("l").alias("a"), "r")
        .join(rest.select(F.col("l").alias("b"), "r"), "r")
        .where("a < b")
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("n"))
        .checkpoint()
    )
    open_pairs = pairs.where(F.col("n") < min_shared)
    # A node set aside by either end counts when the other end has it too.
    looked_up = [
        open_pairs.join(aside.withColumnRenamed("l", own), own).join(e.withColumnRenamed("l", other), [other, "r"])
        .select("a", "b", "r")
        for own, other in (("a", "b"), ("b", "a"))
    ]
    more = looked_up[0].union(looked_up[1]).distinct().groupBy("a", "b").agg(F.count(F.lit(1)).alias("more"))
    return (
        pairs.join(more, ["a", "b"], "left")
        .where(F.col("n") + F.coalesce("more", F.lit(0)) >= min_shared)
        .select("a", "b")
    )
