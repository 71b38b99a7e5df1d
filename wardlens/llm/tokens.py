"""Token ids of whole texts under a byte-level BPE vocabulary file."""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import regex
import tiktoken
from tokenizers import Tokenizer

# How this vocabulary splits text before merging: contractions, words, numbers, other signs, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The split of longer runs of white space exceeds the fast encoder's backtracking limit.
LONGEST_BLANK = 10_000
LONG_BLANK = re.compile(rf"\s{{{LONGEST_BLANK}}}")
# Characters after the Latin ones; Unicode has had all before them since version 3.2.
BEYOND_LATIN = re.compile("[^\x00-\u021f]")


@lru_cache(maxsize=1)
def newer_characters() -> re.Pattern:
    """Matches characters that Unicode 3.2 lacks, on whose kind two libraries may therefore disagree."""
    category, ranges, start = unicodedata.ucd_3_2_0.category, [], None
    for code in range(sys.maxunicode + 2):
        lacking = code <= sys.maxunicode and category(chr(code)) == "Cn"
        if lacking and start is None:
            start = code
        if not lacking and start is not None:
            ranges.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return re.compile(f"[{''.join(ranges)}]")


def has_newer_characters(text: str) -> bool:
    return BEYOND_LATIN.search(text) is not None and newer_characters().search(text) is not None


def exceeds_fast_encoder(text: str) -> bool:
    """Whether only the tokenizers library itself is sure to split ``text`` in its own way."""
    return len(text) >= LONGEST_BLANK and LONG_BLANK.search(text) is not None or has_newer_characters(text)


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file.

    Printable Latin-1 bytes stand for themselves; the rest take the code points
    from 256 on, in order.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer file: ids of byte sequences, merges as id pairs in rank order, added special strings."""

    ids: dict[bytes, int]
    merges: list[tuple[int, int]]
    added: tuple[str, ...]


@lru_cache(maxsize=2)
def load_vocabulary(path: str) -> Vocabulary:
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    symbols = byte_symbols()
    added = {t["content"] for t in spec["added_tokens"]}
    names = spec["model"]["vocab"]
    pairs = (m.split(" ") if isinstance(m, str) else m for m in spec["model"]["merges"])
    return Vocabulary(
        ids={bytes(symbols[c] for c in s): i for s, i in names.items() if s not in added},
        merges=[(names[a], names[b]) for a, b in pairs],
        added=tuple(added),
    )


@lru_cache(maxsize=2)
def word_splitter(path: str) -> Callable[[str], list[str]]:
    """A function cutting a text without special strings into words exactly as the tokenizers library does."""
    words_of = regex.compile(SPLIT_PATTERN).findall
    own, symbols = Tokenizer.from_file(path).pre_tokenizer, byte_symbols()

    def split(text: str) -> list[str]:
        if has_newer_characters(text):
            return [bytes(symbols[c] for c in word).decode() for word, _ in own.pre_tokenize_str(text)]
        return words_of(text)

    return split


@lru_cache(maxsize=2)
def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """A function giving a text's ids exactly as the tokenizers library does.

    Ordinary texts take the faster encoder over the same vocabulary. Texts that
    contain one of the file's special strings, which have ids of their own, very
    long white space or newer characters go to the tokenizers library itself.
    """
    vocabulary = load_vocabulary(path)
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ids, special_tokens={})
    full = Tokenizer.from_file(path)

    def encode(text: str) -> np.ndarray:
        if any(s in text for s in vocabulary.added) or exceeds_fast_encoder(text):
            return np.array(full.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
        return fast.encode_to_numpy(text, disallowed_special=())

    return encode
