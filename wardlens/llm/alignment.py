"""How the tokens of two vocabularies line up over the same texts, in whole Arrow columns.

Both tokenizers encode a text; the lengths of their tokens' bytes add up to places where
tokens end. Joining the ends of both sides shows where they meet, which cuts the text
into groups, and between two neighbouring ends exactly one token of each side overlaps the
other: a link. How many documents link a pair of ids is counted over the corpus: each chunk
of documents counts its own pairs, Spark adds these up, and every chunk gets back the totals
of just the pairs that it holds. The links of single documents are never joined row by row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardlens.llm.tokens import SPLIT_PATTERN, exceeds_fast_encoder, load_vocabulary
from wardlens.sources.workdir import Scratch

# Bytes of text that are aligned at a time, small enough for a processor's cache, and that share one table of pair counts.
SLICE_BYTES, CHUNK_BYTES = 1 << 19, 4 << 20
PAIR = 1 << 32
ALIGNED = "chunk long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<int>"


class Side:
    """One tokenizer: encodes texts, and knows the bytes and the written form of every id."""

    def __init__(self, token_bytes: list[bytes], separators: tuple[str, str]):
        self.bytes = pa.array(token_bytes, pa.large_binary())
        # Each id in decimal, followed by the sign for "more of this side" or by that for "end of this side".
        width = len(str(len(token_bytes))) + 1
        written = np.array([[f"{i}{s}" for i in range(len(token_bytes))] for s in separators], dtype=f"S{width}")
        self.written = written.view(np.uint8).reshape(*written.shape, width)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        raise NotImplementedError


class ByteLevelSide(Side):
    """A byte-level BPE file; the text gets a leading space, and special strings are plain text."""

    def __init__(self, path: str, separators: tuple[str, str]):
        ids = load_vocabulary(path).ids
        names = [b""] * (max(ids.values()) + 1)
        for name, i in ids.items():
            names[i] = name
        super().__init__(names, separators)
        self.fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=ids, special_tokens={})
        self.full = Tokenizer.from_file(path)
        self.full.encode_special_tokens = True

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [
            np.array(self.full.encode(" " + t, add_special_tokens=False).ids, dtype=np.int64) if exceeds_fast_encoder(t)
            else self.fast.encode_to_numpy(" " + t, disallowed_special=()).astype(np.int64)
            for t in texts
        ]


class PieceSide(Side):
    """A sentencepiece model, which puts the leading space itself."""

    def __init__(self, path: str, separators: tuple[str, str]):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        ids = range(self.model.get_piece_size())
        super().__init__(
            [
                bytes([int(self.model.id_to_piece(i)[3:5], 16)]) if self.model.is_byte(i)
                else self.model.id_to_piece(i).replace("▁", " ").encode()
                for i in ids
            ],
            separators,
        )

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(ids, dtype=np.int64) for ids in self.model.encode(texts, num_threads=1)]


@lru_cache(maxsize=1)
def sides(byte_level_path: str, piece_path: str) -> tuple[Side, Side]:
    return ByteLevelSide(byte_level_path, (",", "|")), PieceSide(piece_path, (",", ";"))


def offsets(counts: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(counts)])


def token_ends(side: Side, texts: list[str], expected: list[bytes], starts: np.ndarray) -> tuple[np.ndarray, pa.Table]:
    """Which texts the tokens spell byte for byte, and ``doc, end, id`` of every token.

    ``expected`` holds the texts' bytes, which begin at ``starts`` when laid end to end; ``end`` counts along these.
    """
    ids = side.encode(texts)
    lists = pa.LargeListArray.from_arrays(offsets(np.array([len(x) for x in ids])), np.concatenate(ids))
    spelt = side.bytes.take(lists.flatten())
    total = np.concatenate([[0], pc.cumulative_sum(pc.binary_length(spelt)).to_numpy()])
    bounds = total[lists.offsets.to_numpy()]
    data = memoryview(spelt.buffers()[2] or b"").cast("B")
    same = np.array([data[i:j] == text for i, j, text in zip(bounds, bounds[1:], expected)])
    doc = pc.list_parent_indices(lists)
    # Running totals that start anew with every document, at the place of its own bytes.
    end = total[1:] + (starts[:-1] - bounds[:-1])[doc.to_numpy()]
    return same, pa.table({"doc": doc, "end": end, "id": lists.flatten()})


def group_digests(a: Side, b: Side, ids: list[np.ndarray], met: list[np.ndarray], doc: np.ndarray, n_docs: int) -> list[str]:
    """Per document the SHA-256 of its groups, written ``a1,a2|b1;a3|b2,b3``; an empty string without tokens.

    ``ids`` and ``met`` hold, for each side and every end, the id of the token there and whether it ends there.
    """
    both = met[0] & met[1]
    group = offsets(both)[:-1]
    group_a, group_b = group[met[0]], group[met[1]]
    # A group's tokens of the first side stand before those of the second.
    place_a = np.arange(len(group_a)) + offsets(np.bincount(group_b))[group_a]
    place_b = np.arange(len(group_b)) + offsets(np.bincount(group_a))[group_b + 1]
    written = np.empty((len(group_a) + len(group_b), a.written.shape[2]), dtype=np.uint8)
    written[place_a] = a.written[both[met[0]].astype(np.int8), ids[0][met[0]]]
    written[place_b] = b.written[both[met[1]].astype(np.int8), ids[1][met[1]]]
    per_doc = np.bincount(doc[met[0]], minlength=n_docs) + np.bincount(doc[met[1]], minlength=n_docs)
    filled = written != 0
    bounds = offsets(filled.sum(axis=1))[offsets(per_doc)]
    text = memoryview(written[filled])
    return [hashlib.sha256(text[i : j - 1]).hexdigest() if i < j else "" for i, j in zip(bounds, bounds[1:])]


def align(texts: list[str], a: Side, b: Side) -> dict[str, pa.Array]:
    """The columns of ``ALIGNED`` from ``n_a`` on, one row per text."""
    n, expected = len(texts), [b" " + t.encode() for t in texts]
    starts = offsets(np.array(list(map(len, expected))))
    same_a, ends_a = token_ends(a, texts, expected, starts)
    same_b, ends_b = token_ends(b, texts, expected, starts)
    aligned = same_a & same_b & np.array([bool(t) for t in texts])
    if not aligned.all():
        ends_a, ends_b = (t.filter(pa.array(aligned[t["doc"].to_numpy()])) for t in (ends_a, ends_b))
    links = ends_a.select(["end", "id"]).join(
        ends_b.select(["end", "id"]), keys="end", join_type="full outer", left_suffix="_a", right_suffix="_b", use_threads=False
    ).sort_by("end")
    doc = np.searchsorted(starts, links["end"].to_numpy(), side="left") - 1
    met = [pc.is_valid(links[c]).to_numpy() for c in ("id_a", "id_b")]
    # A token covers all ends since the token before it; every text's last end closes both sides.
    id_a, id_b = (pc.fill_null_backward(links[c].combine_chunks()).to_numpy() for c in ("id_a", "id_b"))
    # Arrow returns groups in no certain order; the lists below need them by document.
    found = pa.table({"doc": doc, "pair": id_a * PAIR + id_b})
    counted = found.group_by(["doc", "pair"], use_threads=False).aggregate([([], "count_all")]).sort_by("doc")
    lists = pa.array(offsets(np.bincount(counted["doc"].to_numpy(), minlength=n)), pa.int32())
    return {
        "n_a": pa.array(np.bincount(doc[met[0]], minlength=n)),
        "n_b": pa.array(np.bincount(doc[met[1]], minlength=n)),
        "n_groups": pa.array(np.bincount(doc[met[0] & met[1]], minlength=n)),
        "n_links": pa.array(np.bincount(doc, minlength=n)),
        "groups_sha256": pa.array(group_digests(a, b, [id_a, id_b], met, doc, n), pa.string()),
        "pairs": pa.ListArray.from_arrays(lists, counted["pair"].combine_chunks()),
        "times": pa.ListArray.from_arrays(lists, counted["count_all"].combine_chunks().cast(pa.int32())),
    }


def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``chunk, pair, n_docs``: in how many documents of a batch and chunk each pair is linked."""
    for batch in batches:
        lists = batch.column("pairs")
        rows = pa.table({"chunk": batch.column("chunk").take(pc.list_parent_indices(lists)), "pair": lists.flatten()})
        yield from rows.group_by(["chunk", "pair"], use_threads=False).aggregate([([], "count_all")]).rename_columns(
            ["chunk", "pair", "n_docs"]
        ).to_batches()


def score_links(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Add up the corpus-wide counts of each document's links; both tables hold one chunk."""
    lists = docs["pairs"].combine_chunks()
    n, doc = len(docs), pc.list_parent_indices(lists).to_numpy()
    times = docs["times"].combine_chunks().flatten().to_numpy()
    counts = counts.sort_by("pair")
    at = np.searchsorted(counts["pair"].to_numpy(), lists.flatten().to_numpy()) if len(doc) else np.empty(0, dtype=np.int64)
    starts = offsets(np.bincount(doc, minlength=n))

    def total(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(offsets(values)[starts]))

    n_best = total(times * counts["is_best"].to_numpy()[at])
    count_sum = total(times * counts["n_docs"].to_numpy()[at])
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return kept.append_column("n_best", n_best).append_column("count_sum", count_sum).append_column(
        "groups_sha256", docs["groups_sha256"]
    )


def align_tokenizers(docs: DataFrame, byte_level_path: str, piece_path: str) -> DataFrame:
    """Align the tokens of a byte-level BPE file (A) and a sentencepiece model (B) over ``docs`` (``doc_id, text``).

    Returns one row per document: ``doc_id, n_a, n_b``, the tokens of each side; ``n_groups``, the stretches
    between ends that both share; ``n_links``, the overlapping pairs of tokens; ``n_best``, the links whose
    pair of ids is linked in as many documents as any pair of its A id; ``count_sum``, those numbers of
    documents over all links; ``groups_sha256``, the digest of the groups' ids. Special strings are plain text.

    Texts that are NULL or empty, or that either side does not spell byte for byte, have no tokens: all
    numbers are 0 and the digest is an empty string. Repeated rows count as documents each, a NULL ``doc_id``
    is kept, other columns are ignored, an empty table gives no rows.
    """
    scratch = Scratch(docs.sparkSession)

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a, b = sides(byte_level_path, piece_path)
        seen = 0
        for batch in batches:
            sizes = offsets(pc.binary_length(batch.column("text")).to_numpy())
            start = 0
            while start < len(batch):
                stop = max(start + 1, int(np.searchsorted(sizes, sizes[start] + SLICE_BYTES)) - 1)
                part = batch.slice(start, stop - start)
                # Unique as long as a task has fewer than 2**32 chunks.
                chunk = TaskContext.get().partitionId() * PAIR + seen // CHUNK_BYTES
                columns = align(part.column("text").to_pylist(), a, b)
                yield pa.RecordBatch.from_pydict(
                    {"chunk": pa.array(np.full(len(part), chunk)), "doc_id": part.column("doc_id"), **columns}
                )
                seen += int(sizes[stop] - sizes[start])
                start = stop

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    rows = scratch.store(texts.mapInArrow(aligned, ALIGNED))
    partial = scratch.store(rows.select("chunk", "pairs").mapInArrow(count_pairs, "chunk long, pair long, n_docs long"))
    totals = scratch.store(partial.groupBy("pair").agg(F.sum("n_docs").alias("n_docs")))
    a_id = F.shiftright("pair", 32)
    highest = totals.groupBy(a_id.alias("a_id")).agg(F.max("n_docs").alias("highest"))
    totals = totals.join(highest, a_id == F.col("a_id")).select(
        "pair", "n_docs", (F.col("n_docs") == F.col("highest")).cast("long").alias("is_best")
    )
    counts = partial.select("chunk", "pair").distinct().join(totals, "pair")
    result = (
        rows.groupBy("chunk")
        .cogroup(counts.groupBy("chunk"))
        .applyInArrow(
            score_links,
            "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string",
        )
        .checkpoint()
    )
    scratch.remove()
    return result
