"""Token counts of whole texts by merging all distinct words of a batch at once.

Texts are split into the vocabulary's words. The distinct words of a batch lie
end to end in one array of symbols. Every round finds each word's lowest-ranked
pair and merges all its occurrences, in all words simultaneously, until no word
has a pair left to merge; the symbols that survive are its tokens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.llm.tokens import load_vocabulary, word_splitter

# Words remembered from earlier batches; the memory starts anew beyond this number.
REMEMBERED_WORDS = 1_000_000
# Size of a look-up table of symbol pairs, as a power of two.
SLOT_BITS = 18


class WordMerger:
    """Counts the tokens of words under the merges of one vocabulary file."""

    def __init__(self, path: str):
        vocabulary = load_vocabulary(path)
        self.size = max(vocabulary.ids.values()) + 2
        names = {i: s for s, i in vocabulary.ids.items()}
        self.merged = np.array([vocabulary.ids[names[a] + names[b]] for a, b in vocabulary.merges])
        self.first = np.array([vocabulary.ids[bytes([b])] for b in range(256)])
        self.never = len(vocabulary.merges)
        # Pair look-up: keys that meet in a slot of one table move on to the next table.
        keys = np.array([a * self.size + b for a, b in vocabulary.merges])
        ranks, self.tables = np.arange(len(keys)), []
        while len(keys):
            slot_key, slot_rank = np.full(1 << SLOT_BITS, -1), np.full(1 << SLOT_BITS, self.never)
            slot = self.slots(keys, len(self.tables))
            slot_key[slot], slot_rank[slot] = keys, ranks
            self.tables.append((slot_key, slot_rank))
            left_out = slot_key[slot] != keys
            keys, ranks = keys[left_out], ranks[left_out]

    @staticmethod
    def slots(keys: np.ndarray, table: int) -> np.ndarray:
        factor = np.uint64(0x9E3779B97F4A7C15 + 0x1000003D2 * table)
        return ((keys.astype(np.uint64) * factor) >> np.uint64(64 - SLOT_BITS)).astype(np.int64)

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        ranks = np.full(len(keys), self.never)
        for i, (slot_key, slot_rank) in enumerate(self.tables):
            slot = self.slots(keys, i)
            np.copyto(ranks, slot_rank[slot], where=slot_key[slot] == keys)
        return ranks

    def count(self, words: list[bytes]) -> np.ndarray:
        """Tokens of each non-empty word."""
        counts = np.array([len(w) for w in words], dtype=np.int64)
        symbols = self.first[np.frombuffer(b"".join(words), dtype=np.uint8)]
        word = np.repeat(np.arange(len(words)), counts)
        # rank[i]: of the pair that symbol i forms with the next symbol of its word
        rank = np.full(len(symbols), self.never)
        inside = np.flatnonzero(word[:-1] == word[1:])
        rank[inside] = self.pair_ranks(symbols[inside], symbols[inside + 1])
        while len(symbols):
            starts = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lengths = np.diff(np.append(starts, len(word)))
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == self.never
            counts[word[starts[done]]] = lengths[done]
            going = np.repeat(~done, lengths)
            symbols, word, rank = symbols[going], word[going], rank[going]
            hits = np.flatnonzero(rank == np.repeat(lowest[~done], lengths[~done]))
            # Of pairs that overlap, as in "aaa", every other one counts from the left.
            new_run = np.append(True, np.diff(hits) > 1)[: len(hits)]
            in_run = np.arange(len(hits)) - np.maximum.accumulate(np.where(new_run, np.arange(len(hits)), 0))
            hits = hits[in_run % 2 == 0]
            symbols[hits] = self.merged[rank[hits]]
            keep = np.ones(len(symbols), dtype=bool)
            keep[hits + 1] = False
            hits -= np.arange(len(hits))
            symbols, word, rank = symbols[keep], word[keep], rank[keep]
            # Only pairs that hold a merged symbol have a new rank.
            touched = np.zeros(len(word) + 1, dtype=bool)
            touched[hits] = touched[hits - 1] = True
            changed = np.flatnonzero(touched[:-1])
            rank[changed] = self.never
            changed = changed[changed + 1 < len(word)]
            changed = changed[word[changed] == word[changed + 1]]
            rank[changed] = self.pair_ranks(symbols[changed], symbols[changed + 1])
        return counts


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` for every row of ``docs`` (``doc_id``, ``text``).

    Counts agree with the tokenizers library without added begin or end tokens; a
    special string of the vocabulary inside a text is one token. A NULL text
    counts as empty: no bytes, no tokens. Repeated rows are counted once each, a
    NULL ``doc_id`` is kept, other columns are ignored, an empty table gives no rows.
    """
    schema = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merger, known = WordMerger(tokenizer_path), {}
        words_of = word_splitter(tokenizer_path)
        special = regex.compile("|".join(map(regex.escape, load_vocabulary(tokenizer_path).added)) or r"(?!)")
        for batch in batches:
            if len(known) > REMEMBERED_WORDS:
                known.clear()
            texts, n_special = [], np.zeros(len(batch), dtype=np.int64)
            for i, text in enumerate(batch.column(1).to_pylist()):
                parts = special.split(text)
                n_special[i] = len(parts) - 1
                texts.append([w for part in parts for w in words_of(part)])
            new = list({w for words in texts for w in words if w not in known})
            known.update(zip(new, merger.count([w.encode() for w in new]).tolist()))
            n_tokens = n_special + [sum(map(known.__getitem__, words)) for words in texts]
            columns = [batch.column(0), batch.column(2), pa.array(n_tokens), pa.array(n_tokens > limit)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    text = F.coalesce("text", F.lit(""))
    return docs.select("doc_id", text.alias("text"), F.octet_length(text).cast("long")).mapInArrow(count, schema)
