"""Exact top-k inner-product search over whole-number vectors, grouped by length.

Queries and vectors are dealt into blocks, and every pair of blocks is one group of
work. Within a group the vectors are sorted by length into buckets, longest first.
The best scores a query has so far give each next bucket a cosine that a vector in
it must reach. If that is above one, the bucket is skipped. If it is high, the
query's largest coordinate bounds that coordinate of every match, which leaves a
slice of the bucket's sorted coordinate list; else only length bounds the slice.
All that remain are verified by their full products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.blocks import complete_groups, paired_blocks
from wardlens.llm.vectors import numbered_vectors
from wardlens.sources.workdir import Scratch

QUERY_BLOCK, VECTOR_BLOCK = 8192, 16384
BUCKET_ROWS = 1024
# Below this cosine a coordinate bounds too little to be worth a look-up.
COORDINATE_COSINE = 0.6
SLACK = 1e-9


class LengthBucket:
    """Vectors of similar length with a sorted list of each coordinate of their directions."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, lengths: np.ndarray):
        self.ids, self.rows, self.lengths = ids, rows, lengths
        unit = rows / np.maximum(lengths, 1e-300)[:, None]
        self.order = np.argsort(unit, axis=0)
        self.sorted = np.take_along_axis(unit, self.order, axis=0)

    def candidates(self, unit: np.ndarray, length: float, worst: float) -> np.ndarray | slice | None:
        """Rows that may score at least ``worst`` with a query of this direction and length."""
        if worst <= 0 or length == 0:
            return slice(None)
        cosine = worst / (length * self.lengths[0]) if self.lengths[0] else np.inf
        if cosine > 1 + SLACK:
            return None
        if cosine < COORDINATE_COSINE:
            return slice(0, int(np.searchsorted(-self.lengths, -worst / length * (1 - SLACK), side="right")))
        cosine = min(cosine, 1.0)
        f = int(np.abs(unit).argmax())
        middle, reach = unit[f] * cosine, np.sqrt((1 - cosine**2) * max(0.0, 1 - unit[f] ** 2)) + SLACK
        # Directions closer than the bound lie nearer to the query's own coordinate, up to one.
        low = middle - reach if unit[f] > -cosine else -1.0
        high = middle + reach if unit[f] < cosine else 1.0
        return self.order[slice(*np.searchsorted(self.sorted[:, f], [low - SLACK, high + SLACK])), f]


def best_matches(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
    """Query number, vector id and score of each query's ``k`` best vectors, ties to smaller ids.

    ``own`` holds each query's row number, ``rows`` those of the vectors; a row is not its own match.
    """
    lengths = np.linalg.norm(vectors, axis=1)
    order = np.argsort(-lengths, kind="stable")
    parts = [order[i : i + BUCKET_ROWS] for i in range(0, len(order), BUCKET_ROWS)]
    buckets = [(rows[p], LengthBucket(ids[p], vectors[p], lengths[p])) for p in parts]
    found = []
    for number, (row, query) in enumerate(zip(own, queries)):
        length = float(np.linalg.norm(query))
        unit = query / length if length else query
        best_ids, best_scores = np.empty(0, dtype=np.int64), np.empty(0)
        for bucket_rows, bucket in buckets:
            worst = best_scores[-1] if len(best_scores) == k else -np.inf
            near = bucket.candidates(unit, length, worst)
            if near is None:
                continue
            near_ids, scores = bucket.ids[near], bucket.rows[near] @ query
            good = (scores >= worst) & (bucket_rows[near] != row)
            all_ids = np.concatenate([best_ids, near_ids[good]])
            all_scores = np.concatenate([best_scores, scores[good]])
            top = np.lexsort((all_ids, -all_scores))[:k]
            best_ids, best_scores = all_ids[top], all_scores[top]
        found.append((np.full(len(best_ids), number), best_ids, best_scores))
    return tuple(np.concatenate(x) for x in zip(*found))


def top_products(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each of its rows where ``is_query`` holds.

    ``vectors`` holds ``vec_id`` and ``embedding``, an array of whole numbers. Returns ``query_id,
    rank, vec_id, score``, ranks from 1, ties to the smaller ``vec_id``; fewer rows where
    there are fewer candidates. A row is never its own match. Scores are exact up to 2**53.

    Vectors that are NULL or empty, hold NULL components or have a NULL ``vec_id`` take
    no part, nor do pairs of different lengths. Rows that repeat a ``vec_id`` are
    candidates each and queries each, with ranks of their own. Other columns are ignored;
    an empty table gives no rows.
    """
    scratch = Scratch(vectors.sparkSession)
    asks = F.coalesce(is_query, F.lit(False)).alias("asks")
    rows = numbered_vectors(vectors.select("vec_id", "embedding", asks), scratch)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in complete_groups(batches):
            ids, own, asks = (group[c].to_numpy() for c in ("vec_id", "row", "is_query"))
            vectors = group["embedding"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
            if asks.any() and not asks.all():
                number, near, scores = best_matches(vectors[asks], own[asks], own[~asks], ids[~asks], vectors[~asks], k)
                columns = [own[asks][number], ids[asks][number], near, scores.astype(np.int64)]
                yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["row", "query_id", "vec_id", "score"])

    found = paired_blocks(rows.where("asks").drop("asks"), rows.drop("asks"), QUERY_BLOCK, VECTOR_BLOCK).mapInArrow(
        search, "row long, query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(Window.partitionBy("row").orderBy(F.desc("score"), "vec_id"))
    best = found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score").checkpoint()
    scratch.remove()
    return best
