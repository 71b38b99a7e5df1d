"""Toxicity of whole texts by a weighted finite-state grammar over sentences.

Words and some punctuation stand for symbols: insult, menace, target, negation,
report, quote, pause. Three transducers, composed into one, read each sentence that
holds an insult or a threat and write marks:

- negation: an insult shortly after a negation is *denied*, a threat is none;
- target: an insult near a person is *aimed*, and a threat counts only near one;
- reported speech: whatever follows a verb of reporting, or stands in quotation
  marks before one, is *quoted*.

Each transition that writes a mark carries the mark's weight, learnt from labelled
documents; a sentence weighs as much as the different marks on its path, and a
document is as toxic as its worst sentence. Insults are learnt as word beginnings,
so that inflected forms count.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.grammar import Transducer, compose, transitions
from wardlens.llm.labelled import checksum_part, labelled_sample

# Known insults, in English, German, French and Spanish.
INSULTS = """idiot moron imbecile stupid dumb loser scum trash worthless pathetic disgusting clown bastard asshole
dummkopf arschloch trottel abschaum connard salaud ordure imbécile estúpido imbécil basura escoria""".split()
THREATS = """kill kills killed killing hurt hurts hurting destroy destroys destroyed destroying stab stabs stabbed
stabbing shoot shoots shooting strangle strangles strangled strangling töten töte tötet umbringen umbringe umbringt
tuer tuerai tuera frapper frappe frapperai matar mataré matará golpear golpearé golpeará""".split()
TARGETS = "you your yourself he she they him her them dich dir du ihr sie tu toi vous ils tú usted ustedes ellos".split()
NEGATIONS = "not no never isn aren nicht kein keine nie ne pas jamais nunca jamás".split()
REPORTS = """said says say wrote writes claimed claims called calls quoted quotes sagte sagt schrieb schreibt dit écrit
dijo dice escribió""".split()

# Words over which a negation or a target reaches.
REACH = 4
MARKS = ("insult", "aimed", "denied", "quoted", "threat")
ALPHABET = ("word", "insult", "menace", "target", "negation", "report", "quote", "pause", "end")
# A sentence ends at its closing punctuation, unless a quotation closes right after it.
SENTENCE_END = re.compile(r"""[.!?;](?!["”“»])|\n""")
TOKEN = re.compile(r"""\w+|["“”„«»,:]""")
SHORTEST_STEM, LONGEST_STEM = 4, 8


def _negation(left: int, symbol: str) -> tuple[int, tuple[str, ...]]:
    """``left``: words that the last negation still reaches. A pause ends its reach."""
    if symbol == "negation":
        return REACH, ("word",)
    if symbol == "pause":
        return 0, ()
    if symbol in ("quote", "end"):
        return (left if symbol == "quote" else 0), (symbol,)
    if left:
        symbol = {"insult": "denied", "menace": "word"}.get(symbol, symbol)
    return max(left - 1, 0), (symbol,)


def _target(state: tuple[int, int, int], symbol: str) -> tuple[tuple[int, int, int], tuple[str, ...]]:
    """``state``: words that the last target still reaches, and that an insult and a menace still wait for one."""
    near, insult, menace = state
    if symbol in ("quote", "report", "end"):
        return (0 if symbol == "end" else near, 0, 0), (("insult",) if insult else ()) + (symbol,)
    if symbol == "target":
        return (REACH, 0, 0), (("aimed",) if insult else ()) + (("threat",) if menace else ())
    out = ("denied",) if symbol == "denied" else ()
    if insult == 1 and symbol != "insult":
        out += ("insult",)
    near_after, insult, menace = max(near - 1, 0), max(insult - 1, 0), max(menace - 1, 0)
    if symbol == "insult":
        out, insult = (out + ("aimed",), insult) if near else (out, REACH)
    elif symbol == "menace":
        out, menace = (out + ("threat",), menace) if near else (out, REACH)
    return (near_after, insult, menace), out


def _reported(state: tuple[bool, bool, frozenset], symbol: str) -> tuple[tuple[bool, bool, frozenset], tuple[str, ...]]:
    """``state``: a verb of reporting came, a quotation is open, marks inside quotations so far."""
    told, is_open, held = state
    if symbol == "end":
        return (False, False, frozenset()), tuple(sorted(held))
    if symbol == "quote":
        return (told, not is_open, held), ()
    if symbol == "report":
        # Inside a quotation the verb belongs to what is quoted.
        return (state, ()) if is_open else ((True, False, frozenset()), ("quoted",) if held else ())
    if told:
        return state, ("quoted",)
    return ((told, is_open, held | {symbol}), ()) if is_open else (state, (symbol,))


PARTS = (Transducer(0, _negation), Transducer((0, 0, 0), _target), Transducer((False, False, frozenset()), _reported))


@cache
def sentence_grammar() -> list[dict[str, tuple[int, int]]]:
    """The composed transducers as a table: per state and symbol, the next state and the marks written, as bits."""
    return [
        {symbol: (after, sum(1 << MARKS.index(m) for m in set(written))) for symbol, (after, written) in row.items()}
        for row in transitions(compose(PARTS), ALPHABET)
    ]


class SentenceReader:
    """Finds the sentences of a text that hold an insult or threat and reads them by the grammar."""

    def __init__(self, stems: set[str]):
        self.stems, self.lengths, self.grammar = stems, sorted({len(s) for s in stems}), sentence_grammar()
        self.symbols = {w: s for s, words in (
            ("menace", THREATS), ("target", TARGETS), ("negation", NEGATIONS), ("report", REPORTS),
            ("quote", '"“”„«»'), ("pause", ",:"),
        ) for w in words}
        self.finder = ahocorasick.Automaton()
        for word in stems | set(THREATS):
            self.finder.add_word(word, len(word))
        self.finder.make_automaton()

    def symbol(self, word: str) -> str:
        if any(word[:n] in self.stems for n in self.lengths):
            return "insult"
        return self.symbols.get(word, "word")

    def marks(self, sentence: str) -> int:
        """The different marks written while reading one lower-case sentence, as bits in the order of ``MARKS``."""
        state = found = 0
        for word in TOKEN.findall(sentence):
            state, written = self.grammar[state][self.symbol(word)]
            found |= written
        return found | self.grammar[state]["end"][1]

    def readings(self, text: str) -> list[int]:
        """The different non-empty sets of marks that the sentences of ``text`` get."""
        text, done, ends, found = text.lower(), 0, None, set()
        for last, length in self.finder.iter(text):
            start = last - length + 1
            if start < done or (start and text[start - 1].isalnum()):
                continue
            if ends is None:
                ends = [0, *(m.end() for m in SENTENCE_END.finditer(text)), len(text)]
            after = bisect_right(ends, start)
            done = ends[after]
            found.add(self.marks(text[ends[after - 1]:done]))
        return sorted(found - {0})


def learn_stems(sample: DataFrame, least: int = 8) -> set[str]:
    """Word beginnings that mark toxic documents and practically no others.

    ``sample`` holds ``doc_id, text, label``. The beginning that covers most toxic
    documents not yet covered is taken first, the longest of equals, until none
    covers ``least`` more; words that copies of one text share by chance add nothing.
    """
    words = F.array_distinct(F.regexp_extract_all(F.lower("text"), F.lit(rf"\p{{L}}{{{SHORTEST_STEM},}}"), F.lit(0)))
    lengths = F.sequence(F.lit(SHORTEST_STEM), F.lit(LONGEST_STEM))
    cut = F.flatten(F.transform(words, lambda w: F.transform(lengths, lambda n: F.substring(w, F.lit(1), n))))
    stems = sample.select("doc_id", "label", F.explode(F.array_distinct(cut)).alias("stem"))
    toxic = stems.where("label = 1").groupBy("stem").agg(F.collect_list("doc_id").alias("docs")).where(F.size("docs") >= least)
    clean = stems.where("label = 0").groupBy("stem").agg(F.count(F.lit(1)).alias("n_clean"))
    marks = toxic.join(clean, "stem", "left").where(F.coalesce("n_clean", F.lit(0)) * 50 <= F.size("docs"))
    left = {r["stem"]: set(r["docs"]) for r in marks.select("stem", "docs").collect()}
    of_doc = defaultdict(list)
    for stem, docs in left.items():
        for doc in docs:
            of_doc[doc].append(stem)
    taken = set()
    while left:
        stem = max(left, key=lambda s: (len(left[s]), len(s), s))
        if len(left[stem]) < least:
            break
        taken.add(stem)
        for doc in list(left[stem]):
            for other in of_doc[doc]:
                left[other].discard(doc)
    return taken


# Bits of every possible set of marks, one row each.
MARK_BITS = (np.arange(1 << len(MARKS))[:, None] >> np.arange(len(MARKS)) & 1).astype(float)


def worst_reading(readings: list[int], weights: np.ndarray) -> int:
    """The heaviest of a document's sets of marks, the smallest of equals; 0 for none."""
    return max(readings, key=lambda r: (MARK_BITS[r] @ weights[1:], -r), default=0)


def fit_weights(documents: list[list[int]], labels: np.ndarray) -> np.ndarray:
    """Weight of a document as such, then of each mark, from the readings of labelled documents.

    Logistic regression on each document's worst sentence, which is chosen anew by
    the latest weights. Marks rarely seen stay near what makes sense without labels.
    """
    prior = np.array([-3.0, 5.0, 6.0, 0.0, 0.0, 6.0])
    weights = prior
    for _ in range(10):
        x = np.array([[1.0, *MARK_BITS[worst_reading(d, weights)]] for d in documents]).reshape(-1, len(prior))
        fitted = newton_steps(x, labels, prior)
        if np.allclose(fitted, weights, atol=1e-6):
            break
        weights = fitted
    return weights


def newton_steps(x: np.ndarray, labels: np.ndarray, prior: np.ndarray, strength: float = 0.3) -> np.ndarray:
    """Logistic regression of ``labels`` on ``x``, drawn towards ``prior``."""
    w = prior.copy()
    for _ in range(50):
        p = 1 / (1 + np.exp(-(x @ w)))
        gradient = x.T @ (p - labels) + strength * (w - prior)
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + strength * np.eye(len(w)), gradient)
        w -= step * min(1.0, 2 / max(np.abs(step).max(), 1e-12))
    return w


def toxicity_scorer(
    docs: DataFrame, labels: DataFrame, held_out_parts: int = 3, most_labelled: int = 20000
) -> Callable[[str], Column]:
    """Learn from ``labels`` (``doc_id, toxic``) and return a function from a text column to its score.

    Labels whose document falls in checksum part 1 of ``held_out_parts`` are not
    used. At most ``most_labelled`` documents are learnt from.
    """
    usable = checksum_part("doc_id", held_out_parts) != 1
    sample = labelled_sample(docs, labels, "toxic", usable, most_labelled).checkpoint()
    stems = set(INSULTS) | learn_stems(sample)
    readings = F.udf(SentenceReader(stems).readings, "array<int>", useArrow=True)
    rows = sample.select("label", readings("text").alias("readings")).collect()
    weights = fit_weights([r["readings"] for r in rows], np.array([r["label"] for r in rows], dtype=float))
    score_of = 1 / (1 + np.exp(-(weights[0] + MARK_BITS @ weights[1:])))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        reader = SentenceReader(stems)
        for texts in batches:
            yield pd.Series([score_of[worst_reading(reader.readings(t or ""), weights)] for t in texts], dtype=float)

    return lambda text: score(F.col(text))


def score_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = 0.7, held_out_parts: int = 3) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for every row of ``docs`` (``doc_id, text``).

    ``score`` is the probability that the text is toxic, ``predicted`` is 1 from
    ``threshold`` on. A NULL text is scored as an empty one. Repeated rows are scored
    alike, a NULL ``doc_id`` is kept, other columns are ignored. An empty table gives no
    rows; without labels the known insults and threats decide.
    """
    score = toxicity_scorer(docs, labels, held_out_parts)
    return docs.select(
        "doc_id", (checksum_part("doc_id", held_out_parts) == 1).alias("held_out"), score("text").alias("score")
    ).withColumn("predicted", (F.col("score") >= threshold).cast("int"))
