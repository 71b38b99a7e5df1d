"""Near-duplicate documents: Jaccard join on word n-grams with Bayesian pruning of candidates.

Every text becomes a set of hashed n-grams of its words and a row of MinHash values.
Bands of MinHash values bring candidates together. Their values are then compared
a few at a time: a pair is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below a tolerance. Pairs that last are
verified on the whole n-gram sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.blocks import bucket_blocks, count_links, link_classes
from wardlens.sources.workdir import Scratch

# Two texts of similarity 0.8 agree in at least one of the bands with probability 0.99995.
BANDS, BAND_VALUES = 25, 5
HASHES = 128
# MinHash values compared between two looks at the posterior, and the tolerance for dropping a pair.
LOOK_EVERY, TOLERANCE = 32, 1e-6
BLOCK_ROWS, BLOCK_NGRAMS = 2048, 1 << 21
# N-grams that one matrix product of the exact check covers.
MATRIX_COLUMNS = 8192

ODD_BASE = 0x9E3779B97F4A7C15
rng = np.random.default_rng(20)
HASH_XOR = rng.integers(0, 1 << 32, HASHES, dtype=np.uint32)
HASH_FACTOR = rng.integers(0, 1 << 31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
BAND_FACTOR = rng.integers(0, 1 << 63, (BANDS, BAND_VALUES), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACE_FACTOR = rng.integers(0, 1 << 63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def byte_powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse, modulo 2**64."""
    forth, back = np.full(n, ODD_BASE, dtype=np.uint64), np.full(n, pow(ODD_BASE, -1, 1 << 64), dtype=np.uint64)
    forth[0] = back[0] = 1
    return np.cumprod(forth, dtype=np.uint64), np.cumprod(back, dtype=np.uint64)


def normal_words(text: str) -> str:
    """Lower-case words with one space between."""
    return " ".join(text.lower().split())


def text_key(words: str) -> bytes:
    """128-bit digest that stands for a text: equal texts share it, and different ones practically never do."""
    return hashlib.blake2b(words.encode(), digest_size=16).digest()


def ngram_hashes(words: str, n: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``n`` words; a shorter text is one run. Empty without words."""
    if not words:
        return np.empty(0, dtype=np.uint64)
    data = np.frombuffer(words.encode(), dtype=np.uint8)
    forth, back = byte_powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data + np.uint64(1)) * forth[: len(data)], out=sums[1:])
    ends = np.append(np.flatnonzero(data == 32), len(data))
    starts = np.append(0, ends[:-1] + 1)
    # The same word gives the same value wherever it stands.
    word = mix((sums[ends] - sums[starts]) * back[starts])
    n = min(n, len(word))
    runs = len(word) - n + 1
    total = np.full(runs, n, dtype=np.uint64)
    for i in range(n):
        total += word[i : i + runs] * PLACE_FACTOR[i]
    return np.unique(mix(total))


def minhash_values(ngrams: np.ndarray) -> np.ndarray:
    low = (ngrams >> np.uint64(32)).astype(np.uint32)[:, None]
    values = np.full(HASHES, np.iinfo(np.uint32).max, dtype=np.uint32)
    for start in range(0, len(low), 1024):
        np.minimum(values, ((low[start : start + 1024] ^ HASH_XOR) * HASH_FACTOR).min(axis=0), out=values)
    return values


def band_codes(values: np.ndarray) -> np.ndarray:
    bands = values[: BANDS * BAND_VALUES].reshape(BANDS, BAND_VALUES).astype(np.uint64)
    return mix((bands * BAND_FACTOR).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


@lru_cache(maxsize=8)
def fewest_matches(threshold: float) -> dict[int, int]:
    """For each number of values compared, the matches below which a pair is dropped.

    With a uniform prior, the posterior probability of a similarity of at least
    ``threshold`` after ``k`` of ``m`` matches is that of at most ``k`` successes in
    ``m + 1`` draws with probability ``threshold``.
    """
    fewest = {}
    for m in range(LOOK_EVERY, HASHES + 1, LOOK_EVERY):
        posterior, k = (1 - threshold) ** (m + 1), 0
        while posterior < TOLERANCE:
            k += 1
            posterior += comb(m + 1, k) * threshold**k * (1 - threshold) ** (m + 1 - k)
        fewest[m] = k
    return fewest


def shared_ngrams(a: list[np.ndarray], b: list[np.ndarray]) -> np.ndarray:
    """Number of n-grams that each set of ``a`` shares with each of ``b``."""
    flat_a, flat_b = np.concatenate(a), np.concatenate(b)
    common = np.intersect1d(flat_a, flat_b)
    shared = np.zeros((len(a), len(b)), dtype=np.float32)

    def places(flat: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        at = np.searchsorted(common, flat)
        known = common[np.minimum(at, len(common) - 1)] == flat
        return np.repeat(np.arange(len(sets)), [len(s) for s in sets])[known], at[known]

    if len(common):
        (row_a, at_a), (row_b, at_b) = places(flat_a, a), places(flat_b, b)
        for start in range(0, len(common), MATRIX_COLUMNS):
            width = min(MATRIX_COLUMNS, len(common) - start)
            has = []
            for row, at, n in ((row_a, at_a, len(a)), (row_b, at_b, len(b))):
                inside = (at >= start) & (at < start + width)
                matrix = np.zeros((n, width), dtype=np.float32)
                matrix[row[inside], at[inside] - start] = 1
                has.append(matrix)
            shared += has[0] @ has[1].T
    return shared


def similar_texts(a: dict, b: dict, undecided: np.ndarray, threshold: float) -> np.ndarray:
    """Which undecided pairs have a Jaccard similarity of at least ``threshold``."""
    size_a, size_b = a["n_ngrams"], b["n_ngrams"]
    # A similarity of t needs sizes within a factor of t.
    undecided &= np.minimum(size_a[:, None], size_b) >= threshold * np.maximum(size_a[:, None], size_b)
    i, j = np.nonzero(undecided)
    matches = np.zeros(len(i), dtype=np.int64)
    for m, fewest in fewest_matches(threshold).items():
        part = slice(m - LOOK_EVERY, m)
        matches += (a["values"][i, part] == b["values"][j, part]).sum(axis=1)
        lasting = matches >= fewest
        i, j, matches = i[lasting], j[lasting], matches[lasting]
    links = np.zeros_like(undecided)
    if len(i):
        rows, columns = np.unique(i), np.unique(j)
        shared = shared_ngrams([a["ngrams"][r] for r in rows], [b["ngrams"][c] for c in columns])
        both = shared[np.searchsorted(rows, i), np.searchsorted(columns, j)].astype(np.float64)
        links[i, j] = both >= threshold * (size_a[i] + size_b[j] - both) - 1e-9
    return links


def near_duplicate_texts(docs: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """Join the texts of ``docs`` (``doc_id, text``) whose sets of ``n``-word runs have a Jaccard similarity of at least ``threshold``.

    Returns one row per input row: ``doc_id, n_links, class_id``: how many other
    documents it is linked with, and the smallest ``doc_id`` reachable over links.
    Case and white space do not count. Exact copies are compared once for all.

    A text shorter than ``n`` words is a single run. NULL texts and texts without
    words link with nothing, and so do rows with a NULL ``doc_id``. Rows that repeat a
    ``doc_id`` count as documents of their own. Other columns are ignored; an
    empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            same, sizes, codes = [], [], []
            for text in batch.column(1):
                words = normal_words(text.as_py() or "")
                ngrams = ngram_hashes(words, n)
                same.append(text_key(words) if words else None)
                sizes.append(len(ngrams))
                codes.append(band_codes(minhash_values(ngrams)) if words else None)
            columns = [batch.column(0), pa.array(same, pa.binary()), pa.array(sizes, pa.int64()), pa.array(codes, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "same", "size", "codes"])

    texts = docs.select("doc_id", "text")
    sketches = scratch.store(texts.mapInArrow(sketch, "id long, same binary, size long, codes array<long>"))
    worded = sketches.where(F.col("same").isNotNull() & F.col("id").isNotNull())
    reps = scratch.store(
        worded.groupBy("same").agg(
            F.min("id").alias("first_id"), F.count(F.lit(1)).alias("weight"), F.first("size").alias("size"), F.first("codes").alias("codes")
        ).withColumn("id", F.monotonically_increasing_id())
    )
    groups = scratch.store(bucket_blocks(reps.select("id", "size", "codes"), scratch, BLOCK_ROWS, BLOCK_NGRAMS))

    def unfold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [normal_words(text.as_py() or "") for text in batch.column(1)]
            sets = [ngram_hashes(w, n) for w in words]
            values = [minhash_values(s).tobytes() for s in sets]
            blobs = [pa.array([s.tobytes() for s in sets], pa.binary()), pa.array(values, pa.binary())]
            yield pa.RecordBatch.from_arrays([pa.array(map(text_key, words), pa.binary()), *blobs], ["same", "ngrams", "values"])

    candidates = reps.join(groups.select("id").distinct(), "id", "left_semi").select(F.col("first_id").alias("doc_id"))
    payload = texts.join(scratch.store(candidates.distinct()), "doc_id", "left_semi")
    # Rows that repeat both id and text give the same payload.
    payload = payload.mapInArrow(unfold, "same binary, ngrams binary, values binary").dropDuplicates(["same"])
    payload = payload.join(reps.select("id", "same"), "same").drop("same")

    def unpack(group: pa.Table) -> dict:
        ngrams = np.empty(len(group), dtype=object)
        ngrams[:] = [np.frombuffer(x.as_py(), dtype=np.uint64) for x in group["ngrams"]]
        values = np.frombuffer(b"".join(group["values"].to_pylist()), dtype=np.uint32).reshape(-1, HASHES)
        return {"ngrams": ngrams, "values": values, "n_ngrams": np.array([len(s) for s in ngrams])}

    found = count_links(
        groups.join(reps.select("id", "weight", "codes"), "id").join(payload, "id"),
        unpack,
        lambda a, b, undecided: similar_texts(a, b, undecided, threshold),
    )
    members = worded.select("id", "same").join(reps.select("same", F.col("id").alias("rep")), "same").select("id", "rep")
    wordless = sketches.where(F.col("same").isNull() | F.col("id").isNull())
    result = (
        link_classes(members, reps, found, scratch)
        .union(wordless.select("id", F.lit(0).cast("long"), "id"))
        .toDF("doc_id", "n_links", "class_id")
        .checkpoint()
    )
    scratch.remove()
    return result


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, n: int = 5) -> DataFrame:
    """The rows of ``docs`` (``doc_id, text``) with one row of each class of near duplicates, the first as stored.

    Rows count each, also where they repeat a ``doc_id`` or have none. NULL texts and texts without words all
    stay. A numbered copy of ``docs``, which the result reads, remains in the checkpoint folder.
    """
    scratch = Scratch(docs.sparkSession)
    numbered = scratch.store(docs.withColumn("_row", F.monotonically_increasing_id()))
    classes = near_duplicate_texts(numbered.select(F.col("_row").alias("doc_id"), "text"), threshold, n)
    copies = classes.where("doc_id != class_id").select(F.col("doc_id").alias("_row"))
    return numbered.join(copies, "_row", "left_anti").select(*docs.columns)
