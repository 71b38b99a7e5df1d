"""Comparing all rows that share a hash bucket, in blocks that stay small however full a bucket is.

Every row has one bucket per hash table. Buckets with the same members are kept
once, in the earliest table that has them. A full bucket is split into blocks and
every pair of blocks is a group of its own, so no task holds more than two
blocks. Links are counted where they are found and reduced to a spanning forest,
so the output grows with the rows, not with their pairs. Two rows that meet in
several tables are counted in the first of them only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.operators.graph import connected_components
from wardlens.sources.workdir import Scratch

GROUP = ["bucket", "row_block", "col_block"]
# Rows of one side that are compared at a time within a task.
STRIPE = 512


def bucket_blocks(keys: DataFrame, scratch: Scratch, block_rows: int, block_size: int) -> DataFrame:
    """``(id, table, bucket, block, row_block, col_block)``: the groups that each row takes part in.

    ``keys`` holds ``id``, ``size`` and ``codes``, an array with the row's bucket in
    each table. A block holds about ``block_rows`` rows or a total ``size`` of
    ``block_size``, whichever is less. Rows alone in all their buckets drop out.
    """
    members = keys.select("id", "size", F.posexplode("codes").alias("table", "bucket"))
    full = (
        members.groupBy("bucket")
        .agg(
            F.min("table").alias("table"),
            F.count(F.lit(1)).alias("n"),
            F.sum("size").alias("size"),
            F.expr("bit_xor(xxhash64(id))").alias("set_a"),
            F.expr("bit_xor(xxhash64(1, id))").alias("set_b"),
        )
        .where("n > 1")
        .groupBy("n", "size", "set_a", "set_b")
        .agg(F.min(F.struct("table", "bucket")).alias("first"))
    )
    n_blocks = F.ceil(F.greatest(F.col("n") / block_rows, F.col("size") / block_size)).cast("int").alias("n_blocks")
    full = scratch.store(full.select("first.table", "first.bucket", n_blocks))
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    return (
        members.drop("table", "size")
        .join(full, "bucket")
        .withColumn("block", F.pmod(F.xxhash64(F.lit(2), "id"), "n_blocks").cast("int"))
        .select("id", "table", "bucket", "block", other)
        .select(
            "id", "table", "bucket", "block",
            F.least("block", "other").alias("row_block"), F.greatest("block", "other").alias("col_block"),
        )
    )


def met_before(a: np.ndarray, b: np.ndarray, table: int) -> np.ndarray:
    """Whether each row of ``a`` and each of ``b`` share a bucket in a table before ``table``."""
    met = np.zeros((len(a), len(b)), dtype=bool)
    for t in range(table):
        met |= a[:, t, None] == b[None, :, t]
    return met


def spanning_links(links: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ids with a link, each beside the smallest id that these links lead to."""
    turned = np.ascontiguousarray(links.T)
    open_a, open_b = links.any(axis=1), links.any(axis=0)
    nodes, roots = [], []
    while open_a.any():
        part_a, part_b, fresh = [], [], np.array([open_a.argmax()])
        while len(fresh):
            open_a[fresh] = False
            part_a.append(a[fresh])
            reached = np.flatnonzero(links[fresh].any(axis=0) & open_b)
            open_b[reached] = False
            part_b.append(b[reached])
            fresh = np.flatnonzero(turned[reached].any(axis=0) & open_a)
        part = np.concatenate(part_a + part_b)
        nodes.append(part)
        roots.append(np.full(len(part), part.min()))
    return np.concatenate(nodes), np.concatenate(roots)


def paired_blocks(queries: DataFrame, vectors: DataFrame, query_rows: int, vector_rows: int) -> DataFrame:
    """Both tables in groups, one for every block of queries with every block of vectors of one length.

    Both hold ``row``, a unique number, ``embedding`` and the same further columns; ``is_query``
    tells them apart. Blocks hold about ``query_rows`` and ``vector_rows`` rows. Every group
    lies in one partition, sorted for ``complete_groups``.
    """
    n_queries = max(1, -(-queries.count() // query_rows))
    n_vectors = max(1, -(-vectors.count() // vector_rows))

    def dealt(rows: DataFrame, own: str, n_own: int, other: str, n_other: int) -> DataFrame:
        return rows.select(
            "*",
            F.size("embedding").alias("bucket"),
            F.pmod(F.xxhash64("row"), F.lit(n_own)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other),
            F.lit(own == "row_block").alias("is_query"),
        )

    work = dealt(queries, "row_block", n_queries, "col_block", n_vectors).unionByName(
        dealt(vectors, "col_block", n_vectors, "row_block", n_queries)
    )
    return work.repartition(*GROUP).sortWithinPartitions(*GROUP)


def complete_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """One table per group from batches sorted by group, whatever batches a group spans."""
    kept: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.stack([batch.column(c).to_numpy() for c in GROUP], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(batch)]
        for start, stop in zip(cuts, cuts[1:]):
            key = tuple(keys[start])
            if kept and key != last:
                yield pa.Table.from_batches(kept)
                kept = []
            kept.append(batch.slice(start, stop - start))
            last = key
    if kept:
        yield pa.Table.from_batches(kept)


def count_links(
    rows: DataFrame, unpack: Callable[[pa.Table], dict], linked: Callable[[dict, dict, np.ndarray], np.ndarray]
) -> DataFrame:
    """``(id, n_links, root)`` per row and group in which the row has a link.

    ``rows`` holds the columns of ``bucket_blocks`` plus ``codes``, ``weight`` and the
    payload. ``unpack`` turns a group into arrays by row; ``linked`` takes two such sets
    and the pairs still to be decided, and says which of these are links. A link adds
    the other row's ``weight`` to ``n_links``.
    """

    def stripes(a: dict, b: dict, table: int, same: bool) -> np.ndarray:
        parts = []
        for start in range(0, len(a["id"]), STRIPE):
            stripe = {k: v[start : start + STRIPE] for k, v in a.items()}
            undecided = ~met_before(stripe["codes"], b["codes"], table)
            if same:
                undecided &= np.arange(start, start + len(undecided))[:, None] < np.arange(len(b["id"]))
            parts.append(linked(stripe, b, undecided) if undecided.any() else undecided)
        links = np.concatenate(parts)
        return links | links.T if same else links

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in complete_groups(batches):
            table, row_block, col_block = (group[c][0].as_py() for c in ("table", "row_block", "col_block"))
            arrays = {c: group[c].to_numpy() for c in ("id", "weight", "block")}
            arrays["codes"] = group["codes"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
            arrays |= unpack(group)
            same = row_block == col_block
            side = arrays.pop("block") == row_block
            a = {k: v[side] for k, v in arrays.items()}
            b = a if same else {k: v[~side] for k, v in arrays.items()}
            if not len(a["id"]) or not len(b["id"]):
                continue
            links = stripes(a, b, table, same)
            if not links.any():
                continue
            nodes, roots = spanning_links(links, a["id"], b["id"])
            counts = [(a["id"], links @ b["weight"])] + ([] if same else [(b["id"], links.T @ a["weight"])])
            ids, n_links = (np.concatenate(x) for x in zip(*counts))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(np.concatenate([ids, nodes])),
                    pa.array(np.concatenate([n_links, np.zeros(len(nodes), dtype=np.int64)])),
                    pa.array(np.concatenate([ids, roots])),
                ],
                ["id", "n_links", "root"],
            )

    grouped = rows.repartition(*GROUP).sortWithinPartitions(*GROUP)
    return grouped.mapInArrow(compare, "id long, n_links long, root long")


def link_classes(members: DataFrame, reps: DataFrame, found: DataFrame, scratch: Scratch) -> DataFrame:
    """``(id, n_links, class_id)`` per row of ``members`` (``id, rep``).

    ``reps`` holds each representative's ``id``, its number of copies as ``weight`` and their
    smallest ``first_id``; ``found`` the links between representatives. Copies of one are
    linked with each other and with all that it is linked with. ``class_id`` is the smallest
    member id that links lead to.
    """
    found = scratch.store(found)
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n"))
    classes = connected_components(found.select("id", "root")).withColumnRenamed("node", "id")
    linked = scratch.store(counts.join(classes, "id").join(reps.select("id", "first_id"), "id"))
    smallest = scratch.store(linked.groupBy("component_id").agg(F.min("first_id").alias("class_id")))
    linked = linked.join(smallest, "component_id").select("id", "n", "class_id")
    per_rep = scratch.store(
        reps.join(linked, "id", "left").select(
            F.col("id").alias("rep"),
            (F.col("weight") - 1 + F.coalesce("n", F.lit(0))).alias("n_links"),
            F.coalesce("class_id", "first_id").alias("class_id"),
        )
    )
    return members.join(per_rep, "rep").select("id", "n_links", "class_id")
