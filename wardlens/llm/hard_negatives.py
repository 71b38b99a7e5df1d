"""Hard negatives for contrastive training, read off one sorted stream of scores.

An anchor's positives are its best-scoring rows of the same label. A hard negative is
a row of another label that scores almost as high as a positive, but no higher.
Scores of pairs are sorted by anchor and falling score. A task reads this stream
once: every positive opens a window, and each following negative goes to all windows
that it falls in, so an anchor's pairs are never held together.

Most pairs never enter the stream. A first pass over all pairs finds the positives;
a second one keeps, of every block of vectors, only the negatives that may be among
the first of some window.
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

ANCHOR_BLOCK, VECTOR_BLOCK = 8192, 16384
# Anchors whose scores with a block of vectors are held at a time.
STRIPE = 128
PAIRS = "anchor long, anchor_id long, score long, is_negative boolean, vec_id long"


def best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest allowed scores; of equal scores the first places."""
    places = np.flatnonzero(allowed)
    if len(places) > k:
        kept = scores[places]
        places = places[kept >= np.partition(kept, len(kept) - k)[len(kept) - k]]
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def pair_scores(anchors: DataFrame, vectors: DataFrame, n_positives: int, n_negatives: int, least_percent: int) -> DataFrame:
    """Scored pairs of each anchor that may count, in the columns of ``PAIRS``.

    Without known positives these are the best rows of the anchor's label. Where
    ``anchors`` holds the scores of its positives in ``windows``, they are the best
    rows of other labels in each window.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in complete_groups(batches):
            # Equal scores go to the smaller id, so that ids lie in order.
            group = group.sort_by("vec_id")
            asks = group["is_query"].to_numpy()
            if not asks.any() or asks.all():
                continue
            ids, rows, labels = (group[c].to_numpy() for c in ("vec_id", "row", "label"))
            vectors = group["embedding"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
            windows = group["windows"].filter(pa.array(asks)).to_pylist()
            asking, asked = np.flatnonzero(asks), np.flatnonzero(~asks)
            others, found = vectors[asked], []
            for start in range(0, len(asking), STRIPE):
                stripe = asking[start : start + STRIPE]
                for i, scores in enumerate(vectors[stripe] @ others.T):
                    anchor, same = stripe[i], labels[asked] == labels[stripe[i]]
                    if windows[start + i] is None:
                        taken = best(scores, same & (rows[asked] != rows[anchor]), n_positives)
                    else:
                        near = [
                            best(scores, ~same & (scores <= top) & (100 * scores >= least_percent * top), n_negatives)
                            for top in set(windows[start + i])
                        ]
                        taken = np.unique(np.concatenate(near))
                    found.append((np.full(len(taken), anchor), asked[taken], scores[taken]))
            anchor, other, scores = (np.concatenate(x) for x in zip(*found))
            columns = [rows[anchor], ids[anchor], scores.astype(np.int64), labels[anchor] != labels[other], ids[other]]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), ["anchor", "anchor_id", "score", "is_negative", "vec_id"])

    if "windows" not in anchors.columns:
        anchors = anchors.withColumn("windows", F.lit(None).cast("array<long>"))
    vectors = vectors.withColumn("windows", F.lit(None).cast("array<long>"))
    return paired_blocks(anchors, vectors, ANCHOR_BLOCK, VECTOR_BLOCK).mapInArrow(score, PAIRS)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, n_positives: int = 5, n_negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """Hard negatives for every positive of the rows of ``vectors`` (``vec_id, embedding, label``) where ``is_anchor`` holds.

    ``embedding`` holds whole numbers and a score is an inner product, exact up to 2**53. An
    anchor's positives are the ``n_positives`` other rows of its label with the highest
    scores. Each has up to ``n_negatives`` hard negatives: the highest-scoring rows of other
    labels with at most the positive's score and at least ``least_percent`` hundredths of it.
    Ties go to the smaller ``vec_id``. Returns ``anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score``, ranks from 1; positives without a hard negative give no rows.

    ``label`` is a whole number. Rows whose vector is NULL or empty, holds NULL components, or whose
    label or ``vec_id`` is NULL take no part, nor do pairs of different lengths. Rows that
    repeat a ``vec_id`` count each, as anchor, positive and negative. Other columns are ignored;
    an empty table gives no rows.
    """
    scratch = Scratch(vectors.sparkSession)
    chosen = vectors.where(F.col("label").isNotNull()).select(
        "vec_id", "embedding", F.col("label").cast("long").alias("label"), F.coalesce(is_anchor, F.lit(False)).alias("asks")
    )
    rows = numbered_vectors(chosen, scratch)
    anchors, rows = rows.where("asks").drop("asks"), rows.drop("asks")

    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "vec_id")
    positives = pair_scores(anchors, rows, n_positives, n_negatives, least_percent)
    positives = positives.withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= n_positives)
    positives = scratch.store(positives.drop("_place"))
    # At most `n_positives` scores per anchor.
    windows = positives.groupBy(F.col("anchor").alias("row")).agg(F.collect_set("score").alias("windows"))
    negatives = pair_scores(scratch.store(anchors.join(windows, "row")), rows, n_positives, n_negatives, least_percent)

    def read_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for row, anchor_id, score, is_negative, vec_id in zip(*(column.to_pylist() for column in batch.columns)):
                if row != anchor:
                    anchor, windows = row, []
                if not is_negative:
                    windows.append([vec_id, score, 0])
                    continue
                for window in windows:
                    positive_id, top, n = window
                    if n < n_negatives and 100 * score >= least_percent * top:
                        window[2] += 1
                        found.append((anchor_id, positive_id, n + 1, vec_id, top, score))
            columns = list(zip(*found)) or [()] * 6
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    # Of equal scores the positive comes first, as its window includes its own score.
    stream = positives.union(negatives).repartition("anchor").sortWithinPartitions(
        "anchor", F.desc("score"), "is_negative", "vec_id"
    )
    mined = stream.mapInArrow(
        read_windows,
        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
    ).checkpoint()
    scratch.remove()
    return mined
