"""Near-duplicate vectors by Euclidean p-stable hashing and exact cosine checks.

Vectors of length one with a cosine near one lie close together. Random
projections, shifted and cut into steps, therefore mostly give them the same whole
numbers. Each hash table joins several projections into one bucket; vectors that
share a bucket in any table are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, erf, exp, log, log1p, pi, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.blocks import bucket_blocks, count_links, link_classes
from wardlens.sources.workdir import Scratch

STEP = 2.0
# Unrelated vectors that a vector may expect to meet in one hash table (fewer make too many small groups), and the share of links at the least cosine that may be missed.
MOST_MET, MOST_MISSED = 400, 1e-3
BLOCK_ROWS = 2048


def same_step(cosine: float) -> float:
    """Probability that one random projection puts two unit vectors of this cosine into the same step."""
    distance = max(sqrt(2 - 2 * cosine), 1e-9)
    ratio = STEP / distance
    return erf(ratio / sqrt(2)) - sqrt(2 / pi) / ratio * (1 - exp(-(ratio**2) / 2))


def table_sizes(n: int, min_cosine: float) -> tuple[int, int]:
    """Projections per hash table, and tables, for ``n`` vectors.

    More vectors get more projections, so that a vector meets as few unrelated ones as
    before, and more tables, so that as few links as before are missed.
    """
    projections = max(1, ceil(log(max(n, 1) / MOST_MET) / -log(same_step(0.0))))
    tables = ceil(log(MOST_MISSED) / log1p(-min(same_step(min_cosine) ** projections, 1 - 1e-12)))
    return projections, max(1, tables)


def bucket_codes(unit: np.ndarray, projections: int, tables: int, seed: int = 0) -> np.ndarray:
    """One bucket code per row and hash table."""
    rng = np.random.default_rng(seed)
    directions = rng.standard_normal((unit.shape[1], tables * projections))
    shifts = rng.uniform(0, STEP, tables * projections)
    steps = np.floor((unit @ directions + shifts) / STEP).astype(np.int64).astype(np.uint64)
    factors = rng.integers(1, 1 << 63, (tables, projections), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return (steps.reshape(-1, tables, projections) * factors).sum(axis=2, dtype=np.uint64).astype(np.int64)


def unit_rows(vectors: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows scaled to length one, in double precision."""
    flat = pa.chunked_array(vectors).combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    rows = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def near_duplicate_vectors(vectors: DataFrame, min_cosine: float = 0.93) -> DataFrame:
    """Link vectors of ``vectors`` (``vec_id, embedding, label``) with equal labels and a cosine of at least ``min_cosine``.

    Returns one row per input row: ``vec_id, n_links, component_id, kept``, where
    ``component_id`` is the smallest ``vec_id`` reachable over links and ``kept``
    marks the vector that has it.

    Vectors that are NULL, zero, empty or hold NULL or non-finite components, and rows
    with a NULL label or ``vec_id``, link with nothing. Vectors of different lengths are
    never linked. Rows that repeat a ``vec_id`` count as vectors of their own. Other
    columns are ignored; an empty table gives no rows.
    """
    scratch = Scratch(vectors.sparkSession)
    e = F.col("embedding").cast("array<double>")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.coalesce(finite & F.exists(e, lambda x: x != 0), F.lit(False)) & F.col("label").isNotNull()
    rows = vectors.select("vec_id", "label", e.alias("embedding"), (usable & F.col("vec_id").isNotNull()).alias("usable"))
    same = [F.xxhash64("label", "embedding").alias("hash_a"), F.xxhash64(F.lit(1), "label", "embedding").alias("hash_b")]
    rows = scratch.store(rows.select("*", *same))
    reps = scratch.store(
        rows.where("usable")
        .groupBy("hash_a", "hash_b")
        .agg(
            F.min("vec_id").alias("first_id"), F.count(F.lit(1)).alias("weight"),
            F.first("label").alias("label"), F.first("embedding").alias("embedding"),
        )
        .withColumn("id", F.monotonically_increasing_id())
    )

    projections, tables = table_sizes(reps.count(), min_cosine)

    def with_codes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in np.unique(lengths := batch.column("embedding").value_lengths().to_numpy()):
                part = batch.filter(pa.array(lengths == length))
                codes = bucket_codes(unit_rows(part.column("embedding")), projections, tables)
                lists = pa.ListArray.from_arrays(np.arange(0, codes.size + 1, tables, dtype=np.int32), codes.ravel())
                yield pa.RecordBatch.from_arrays([part.column("id"), lists], ["id", "hashes"])

    hashed = reps.select("id", "embedding").mapInArrow(with_codes, "id long, hashes array<long>")
    # Only vectors of one label and length may meet in a bucket.
    codes = F.transform("hashes", lambda h, t: F.xxhash64(h, t, "label", F.size("embedding")))
    coded = scratch.store(reps.join(hashed, "id").select("id", "weight", "embedding", F.lit(1).alias("size"), codes.alias("codes")))
    groups = bucket_blocks(coded.select("id", "size", "codes"), scratch, BLOCK_ROWS, BLOCK_ROWS)

    found = count_links(
        groups.join(coded.drop("size"), "id"),
        lambda group: {"unit": unit_rows(group["embedding"])},
        lambda a, b, undecided: undecided & (a["unit"] @ b["unit"].T >= min_cosine),
    )
    members = (
        rows.where("usable")
        .join(reps.select("hash_a", "hash_b", F.col("id").alias("rep")), ["hash_a", "hash_b"])
        .select(F.col("vec_id").alias("id"), "rep")
    )
    alone = rows.where("NOT usable").select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    linked = link_classes(members, reps, found, scratch).toDF("vec_id", "n_links", "component_id")
    result = linked.union(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))).checkpoint()
    scratch.remove()
    return result
