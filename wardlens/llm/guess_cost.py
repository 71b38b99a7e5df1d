"""How many guesses a password takes, as the cheapest way to compose it from guessable parts.

A password is cut into words, dates, repeats, keyboard walks and single characters
tried by brute force. Each part has a cost in bits, the logarithm of the guesses that
find it. Dynamic programming finds the cut with the lowest total.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from math import log2

# Frequent parts of passwords, most frequent first.
COMMON_WORDS = """password love admin welcome monkey dragon letmein login princess master sunshine shadow football
baseball superman batman hello freedom trustno killer summer winter spring autumn michael jordan jennifer hunter
soccer charlie thomas daniel secret test guest user root default example changeme qwerty iloveyou starwars computer
internet google apple samsung pokemon cheese flower angel baby family friend passwort hallo schatz soleil bonjour
amour hola amor contraseña january february march april june july august september october november december
london berlin paris madrid""".split()
LOOK_ALIKES = str.maketrans("@4831!0$57", "aabeiiosst")
# Rows of keys and the alphabet; a walk keeps its direction along one of them.
WALK_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm", "abcdefghijklmnopqrstuvwxyz")
DATE = re.compile(r"(?:19|20)\d\d(?:([-/._]?)[01]?\d\1[0-3]?\d)?|[0-3]?\d([-/._]?)[01]?\d\2(?:19|20)\d\d")
LETTERS = re.compile(r"[^\W\d_]+")
VOWELS = frozenset("aeiouyäöüáéíóúàèêëîïôûœæ")

# Bits for choosing a kind of part, a year, a date, any word of a large dictionary, and a variant of a word.
PART, YEAR, DAY, ANY_WORD, VARIANT = 1.0, 7.0, 15.5, 17.0, 1.0
LONGEST_WORD, LONGEST_UNIT = 14, 8


def brute_force_bits(c: str) -> float:
    if c.isdigit():
        return log2(10)
    return log2(26) if c.isalpha() else log2(33)


def words(value: str, ranks: dict[str, int]) -> Iterator[tuple[int, int, float]]:
    lower = value.lower()
    # Lower case may be longer than the original in a few alphabets.
    lower = lower if len(lower) == len(value) else value
    plain = lower.translate(LOOK_ALIKES)
    for text, extra in ((lower, 0.0), (plain, VARIANT)) if plain != lower else ((lower, 0.0),):
        for start in range(len(text)):
            for end in range(start + 3, min(start + LONGEST_WORD, len(text)) + 1):
                if rank := ranks.get(text[start:end]):
                    yield start, end, log2(rank + 1) + extra + VARIANT * (value[start:end] != lower[start:end])
    for run in LETTERS.finditer(value):
        start, end = run.span()
        vowels = sum(c in VOWELS for c in lower[start:end]) / (end - start)
        if 3 <= end - start <= LONGEST_WORD and 0.2 <= vowels <= 0.7 and run[0][1:].islower():
            yield start, end, ANY_WORD


def dates(value: str) -> Iterator[tuple[int, int, float]]:
    at = 0
    while found := DATE.search(value, at):
        yield *found.span(), YEAR if len(found[0]) == 4 else DAY
        at = found.start() + 1


def repeats(value: str) -> Iterator[tuple[int, int, float]]:
    """Longest runs of one unit of up to ``LONGEST_UNIT`` characters, at least three characters in all."""
    for unit in range(1, min(LONGEST_UNIT, len(value) // 2) + 1):
        start = 0
        for i in range(unit, len(value) + 1):
            if i < len(value) and value[i] == value[i - unit]:
                continue
            if i - start >= max(3, 2 * unit):
                yield start, i, sum(map(brute_force_bits, value[start : start + unit])) + log2((i - start) / unit)
            start = i - unit + 1


def walk_steps() -> dict[str, tuple[int, int]]:
    """Each pair of neighbouring characters with its row and direction; keys win over the alphabet."""
    steps: dict[str, tuple[int, int]] = {}
    for row, keys in enumerate(WALK_ROWS):
        for a, b in zip(keys, keys[1:]):
            steps.setdefault(a + b, (row, 1))
            steps.setdefault(b + a, (row, -1))
    return steps


STEPS = walk_steps()


def walks(value: str) -> Iterator[tuple[int, int, float]]:
    """Longest straight walks of at least three keys."""
    start, direction = 0, None
    lower = value.lower()
    for i in range(1, len(lower) + 1):
        step = STEPS.get(lower[i - 1 : i + 1]) if i < len(lower) else None
        if step is None or step != direction:
            if direction is not None and i - start >= 3:
                yield start, min(i, len(value)), log2(47) + log2(i - start)
            start, direction = i - 1, step


def parts(value: str, ranks: dict[str, int]) -> Iterator[tuple[int, int, float]]:
    """Start, end and bits of every part of ``value`` that is easier to guess than its characters."""
    for kind in (words(value, ranks), dates(value), repeats(value), walks(value)):
        yield from kind


def guess_bits(value: str, ranks: dict[str, int]) -> float:
    """Bits of the cheapest way to compose ``value``; ``ranks`` numbers known words from 1."""
    ending: dict[int, list[tuple[int, float]]] = {}
    for start, end, bits in parts(value, ranks):
        ending.setdefault(end, []).append((start, bits + PART))
    cost = [0.0]
    for end, c in enumerate(value, start=1):
        cheapest = cost[-1] + brute_force_bits(c)
        for start, bits in ending.get(end, ()):
            cheapest = min(cheapest, cost[start] + bits)
        cost.append(cheapest)
    return cost[-1]
