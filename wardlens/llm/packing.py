"""Best-fit packing of tokenised documents into fixed-length training sequences.

Only the histogram of piece lengths decides how sequences are composed, so the
plan is made once over at most ``max_tokens`` numbers. It approximates the
configuration linear program: how often to use each pattern of lengths that fits
one sequence, so that every piece is covered by the fewest sequences. Lengths
carry multiplicative weights that fall as they get covered; a knapsack dynamic
program finds the pattern worth most under the current weights. Pattern counts
are then rounded down and the few pieces left over are placed best-fit.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardlens.llm.tokens import text_encoder
from wardlens.sources.workdir import Scratch

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
# A very common length is numbered in this many independent parts.
RANK_PARTS = 64
# Share of a length's pieces that one step of the linear program may cover, and how fast weights fall.
STEP_SHARE = 1.0
WEIGHT_DECAY = 0.3
# Long pieces are worth this much more than their share of a sequence, as they are harder to place.
LONG_BONUS = 0.02
# Patterns that leave room give up this many sequences each, whose pieces are placed again.
REOPENED = 4


def cut_starts(n_ids: int, max_tokens: int) -> range | list[int]:
    """Where a document's pieces begin: full pieces at the end, the shorter one first."""
    first = n_ids % max_tokens
    return ([0] if first else []) + list(range(first, n_ids, max_tokens))


def document_pieces(docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int) -> DataFrame:
    """One row per piece of every document, with the checksum of its ids."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer_path)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.append(encode(text.as_py()), end_id).astype("<u4")
                for i, start in enumerate(starts := cut_starts(len(ids), max_tokens)):
                    stop = starts[i + 1] if i + 1 < len(starts) else len(ids)
                    rows.append((doc_id, i, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
            columns = list(zip(*rows)) or [[]] * 5
            kinds = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(columns, kinds)], ["doc_id", "piece", "start", "length", "ids_crc32"]
            )

    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).mapInArrow(pieces, PIECE_SCHEMA)


def most_valuable_pattern(value: np.ndarray, left: np.ndarray) -> dict[int, int]:
    """Lengths, with repeats, that fit one sequence and have the highest total value (unbounded knapsack).

    ``value[l]`` is the value of length ``l``; no length is used more often than ``left[l]``.
    """
    room = len(value) - 1
    best, pick = np.zeros(room + 1), np.zeros(room + 1, dtype=int)
    for c in range(1, room + 1):
        total = best[c - 1 :: -1] + value[1 : c + 1]
        at = int(total.argmax())
        best[c], pick[c] = total[at], at + 1
    pattern: Counter[int] = Counter()
    while room > 0:
        length = int(pick[room])
        if value[length] > 0 and pattern[length] < left[length]:
            pattern[length] += 1
        room -= length
    return dict(+pattern)


def plan_patterns(counts: dict[int, int], max_tokens: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths in one sequence, number of such sequences)`` covering every counted piece exactly once."""
    need = np.zeros(max_tokens + 1)
    for length, n in counts.items():
        need[length] = n
    left, amounts = need.copy(), Counter()
    share = np.arange(max_tokens + 1) / max_tokens
    share *= 1 + LONG_BONUS * share
    while (open_lengths := left >= 1).any():
        covered = 1 - left / np.maximum(need, 1)
        pattern = most_valuable_pattern(np.where(open_lengths, share * np.exp(-WEIGHT_DECAY * covered), 0), left)
        most = min(left[length] / k for length, k in pattern.items())
        amount = max(1.0, most * STEP_SHARE) if most > 1 else most
        amounts[tuple(sorted((x for x, k in pattern.items() for _ in range(k)), reverse=True))] += amount
        for length, k in pattern.items():
            left[length] -= amount * k
    rest, plan = need.astype(int), []
    for pattern, amount in amounts.items():
        n = int(amount + 1e-6) - REOPENED * (sum(pattern) < max_tokens)
        if n > 0:
            plan.append((pattern, n))
            for length in pattern:
                rest[length] -= n
    return plan + best_fit(np.repeat(np.arange(max_tokens + 1), rest)[::-1], max_tokens)


def best_fit(lengths: np.ndarray, max_tokens: int) -> list[tuple[tuple[int, ...], int]]:
    """Each piece, longest first, goes to the sequence that it leaves with the least room."""
    open_by_room: dict[int, list[list[int]]] = {}
    for length in map(int, lengths):
        room = min((r for r, seqs in open_by_room.items() if r >= length and seqs), default=None)
        sequence = open_by_room[room].pop() if room is not None else []
        sequence.append(length)
        open_by_room.setdefault((max_tokens if room is None else room) - length, []).append(sequence)
    done = Counter(tuple(s) for seqs in open_by_room.values() for s in seqs)
    return list(done.items())


def pattern_slots(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """Runs of places for each length: the ``first``-th piece on sits in ``sequence`` on, at ``offset``."""
    rows, sequence, used = [], 0, Counter()
    for pattern, n in plan:
        offset = 0
        for length in pattern:
            rows.append((length, used[length], sequence, offset))
            used[length] += n
            offset += length
        sequence += n
    return pd.DataFrame(rows, columns=["length", "first", "sequence", "offset"], dtype="int64").sort_values(
        ["length", "first"], ignore_index=True
    )


def pack_documents(docs: DataFrame, tokenizer_path: str, max_tokens: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack every document of ``docs`` (``doc_id``, ``text``) into sequences of at most ``max_tokens`` ids.

    A document is its text's ids and ``end_id``. Documents longer than a sequence
    are cut into full pieces, the first of which may be shorter. Returns one row
    per piece: ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.

    A NULL or empty text is packed as its ``end_id`` alone. Rows that repeat a
    ``doc_id`` are packed once each, and a NULL ``doc_id`` is kept. Other columns
    are ignored; an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession)
    part = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(RANK_PARTS)).alias("_part")
    pieces = scratch.store(document_pieces(docs, tokenizer_path, max_tokens, end_id).select("*", part))
    parts = pieces.where(F.col("length") < max_tokens).groupBy("length", "_part").agg(F.count(F.lit(1)).alias("_n")).toPandas()
    parts = parts.sort_values(["length", "_part"], ignore_index=True)
    before = np.zeros((max_tokens + 1, RANK_PARTS), dtype="int64")
    before[parts["length"], parts["_part"]] = parts.groupby("length")["_n"].cumsum() - parts["_n"]
    slots = pattern_slots(plan_patterns(parts.groupby("length")["_n"].sum().to_dict(), max_tokens))
    span = 1 << 44  # more than there are pieces of one length
    slot_keys = (slots["length"] * span + slots["first"]).to_numpy()

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batches:
            length, part, rank = (rows.column(c).to_numpy() for c in ("length", "_part", "_rank"))
            rank = before[length, part] + rank
            slot = slots.iloc[np.searchsorted(slot_keys, length * span + rank, side="right") - 1]
            sequence = slot["sequence"].to_numpy() + rank - slot["first"].to_numpy()
            # The pieces' own columns pass through as they are, NULL ids beside large ones too.
            columns = [*rows.columns[:5], pa.array(sequence), pa.array(slot["offset"].to_numpy())]
            yield pa.RecordBatch.from_arrays(columns, names)

    names = [*pieces.columns[:5], "sequence_id", "offset"]
    # A full piece is a sequence of its own and needs no place in a plan.
    full = pieces.where(F.col("length") == max_tokens).select(
        *pieces.columns[:5], (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    rank = (F.row_number().over(Window.partitionBy("length", "_part").orderBy("doc_id", "piece")) - 1).cast("long")
    placed = (
        pieces.where(F.col("length") < max_tokens)
        .withColumn("_rank", rank)
        .mapInArrow(place, f"{PIECE_SCHEMA}, sequence_id long, offset long")
        .union(full)
        .checkpoint()
    )
    scratch.remove()
    return placed
