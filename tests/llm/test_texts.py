"""Operators on whole texts: packing, token counts, near duplicates, quality, toxicity, mixing."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from wardlens.llm.mixing import mix_sources, take_mix
from wardlens.llm.ngram_join import drop_near_duplicates, near_duplicate_texts
from wardlens.llm.packing import pack_documents, plan_patterns
from wardlens.llm.quality import score_quality
from wardlens.llm.token_counts import count_tokens
from wardlens.llm.toxicity import (
    ALPHABET, MARK_BITS, MARKS, PARTS, SentenceReader, fit_weights, score_toxicity, sentence_grammar, worst_reading,
)

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, source string, size long, length long"
rnd = random.Random(5)
WORDS = ["".join(rnd.choices("abcdefghij", k=rnd.randint(2, 9))) for _ in range(800)]


def prose(n: int) -> str:
    return " ".join(rnd.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    """Made-up texts: ordinary, repeated, empty, NULL, very long, with special strings and odd white space."""
    plain = {i: prose(rnd.randint(3, 400)) for i in range(40)}
    odd = [None, "", " \n ", plain[3], plain[3], prose(20_000), "a<|endoftext|>b", "x" * 5000, " " * 12_000 + "é 12³", "日本語 ok's"]
    return plain | {100 + i: t for i, t in enumerate(odd)}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", 1, 1) for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).checkpoint()


@pytest.fixture(scope="module")
def token_ids(texts):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    return {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in texts.items()}


def test_token_counts_equal_the_tokenizer(docs, texts, token_ids):
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in count_tokens(docs, VOCABULARY).collect()}
    assert got == {i: (len((texts[i] or "").encode()), len(ids), len(ids) > 512) for i, ids in token_ids.items()}


def test_packing_places_every_token_once(docs, token_ids):
    pieces = pack_documents(docs, VOCABULARY).collect()
    by_doc, by_sequence = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.piece)):
        ids = (token_ids[p.doc_id] + [2])[p.start : p.start + p.length]
        assert p.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        assert p.start == by_doc.get(p.doc_id, 0) and (p.piece == 0 or p.length == 1024)
        by_doc[p.doc_id] = p.start + p.length
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert by_doc == {i: len(ids) + 1 for i, ids in token_ids.items()}
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(by_sequence) <= -(-sum(by_doc.values()) // 1024) + 2


def test_plan_covers_all_pieces_near_the_bound():
    counts = Counter(rnd.randint(1, 1024) for _ in range(5000))
    plan = plan_patterns(counts, 1024)
    covered = Counter()
    for pattern, n in plan:
        assert sum(pattern) <= 1024
        for length in pattern:
            covered[length] += n
    assert covered == counts
    assert sum(n for _, n in plan) <= 1.03 * sum(k * n for k, n in counts.items()) / 1024 + 1


def brute_links(texts: dict[int, str | None]) -> dict[int, int]:
    sets = {}
    for i, t in texts.items():
        words = (t or "").lower().split()
        n = min(5, len(words))
        sets[i] = {tuple(words[j : j + n]) for j in range(len(words) - n + 1)} if words else set()
    near = lambda a, b: a and b and len(a & b) >= 0.8 * len(a | b)
    return {i: sum(bool(near(s, o)) for j, o in sets.items() if j != i) for i, s in sets.items()}


def test_near_duplicates_match_brute_force(spark):
    texts = {i: prose(60) for i in range(30)} | {30: None, 31: "", 32: "two words", 33: "Two  words"}
    for i in range(40, 100):
        words = texts[i % 10].split()
        words[rnd.randrange(60)] = "changed"
        texts[i] = " ".join(words)
    rows = [(i, t, None, 1, 1) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, DOCS)
    classes = near_duplicate_texts(docs).checkpoint()
    assert {r.doc_id: r.n_links for r in classes.collect()} == brute_links(texts)
    kept = {r.doc_id for r in drop_near_duplicates(docs).collect()}
    assert kept == set(range(33))


def test_rows_that_repeat_an_id_are_texts_of_their_own(spark):
    one, two = prose(60), prose(60)
    near = one + " changed"
    rows = [(1, one), (1, one), (2, near), (3, two), (3, near), (3, None), (4, two), (1, "alone")]
    got = near_duplicate_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    expected = [(1, 3, 1), (1, 3, 1), (2, 3, 1), (3, 3, 1), (3, 1, 3), (4, 1, 3), (3, 0, 3), (1, 0, 1)]
    assert sorted(map(tuple, got)) == sorted(expected)


def test_every_class_of_texts_keeps_one_row(spark):
    first, second = prose(60), prose(60)
    # The second text stands under two ids, one of which a copy of the first text has, too; one row repeats whole.
    rows = [(1, first), (3, second), (3, first), (4, second), (4, second), (None, second), (5, None), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("class_id", F.lit("x"))
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted(["", "", first, second])
    assert drop_near_duplicates(docs.where("doc_id < 0")).collect() == []


def test_packing_keeps_large_ids_beside_null(spark):
    ids = [(1 << 60) + 1, (1 << 60) + 3, None]
    docs = spark.createDataFrame([(i, "word " * 1500) for i in ids], "doc_id long, text string")
    pieces = pack_documents(docs, VOCABULARY).collect()
    assert Counter(p.doc_id for p in pieces) == Counter(ids * 2)
    places = [(p.sequence_id, o) for p in pieces for o in range(p.offset, p.offset + p.length)]
    assert len(places) == len(set(places))


def test_characters_of_every_age_split_as_in_the_tokenizer(spark):
    kinds = [*range(0x20, 0xD800, 7), *range(0xE000, 0x33500, 7)]
    rows = [(c, f"a{chr(c)}b 1{chr(c)} {chr(c)}") for c in kinds]
    got = {r.doc_id: r.n_tokens for r in count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), VOCABULARY).collect()}
    encoded = Tokenizer.from_file(VOCABULARY).encode_batch([t for _, t in rows], add_special_tokens=False)
    assert got == {c: len(e.ids) for c, e in zip(kinds, encoded)}


def test_mix_meets_targets(spark, docs):
    rows = mix_sources(docs).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mix_sources(docs).collect()))
    assert len(rows) == docs.count()
    assert all(r.taken in (0, r["size"], 2 * r["size"]) for r in rows)
    total = sum(r["size"] for r in rows)
    targets = {r.source_size: r.target for r in rows}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    taken = take_mix(docs, mix_sources(docs))
    assert taken.columns == docs.columns
    assert taken.count() == sum(r.copies for r in rows)


def test_mix_of_many_small_documents_is_exact(spark):
    docs = spark.createDataFrame([(i, "one two three", "ab"[i % 10 == 0], 1, 1) for i in range(3000)], DOCS)
    by_source = {}
    for r in mix_sources(docs).collect():
        by_source.setdefault((r.source_size, r.target), []).append(r.taken)
    assert all(abs(sum(taken) - target) <= 3 for (_, target), taken in by_source.items())


@pytest.fixture(scope="module")
def labelled(spark):
    """Made-up documents: every fourth is one repeated word, every fifth holds an invented insult."""
    rows, labels = [], []
    for i in range(400):
        text = "spam " * 200 if i % 4 == 0 else prose(200)
        if i % 5 == 0:
            text += " grobnik" + rnd.choice(WORDS)
        rows.append((i, text, None, 1, 1))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    return spark.createDataFrame(rows, DOCS), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


def test_quality_on_held_out_documents(labelled):
    rows = [r for r in score_quality(*labelled).collect() if r.held_out]
    assert rows and sum(r.predicted == int(r.doc_id % 4 != 0) for r in rows) >= 0.95 * len(rows)


def test_toxicity_on_held_out_documents(labelled):
    rows = [r for r in score_toxicity(*labelled).collect() if r.held_out]
    assert rows and all(r.predicted == int(r.doc_id % 5 == 0) for r in rows)


@pytest.mark.parametrize("sentence, marks", [
    # Made-up sentences around one insult or threat.
    ("the moron left", {"insult"}),
    ("you moron", {"aimed"}),
    ("what a moron you are", {"aimed"}),
    ("not a moron", {"denied"}),
    ("no, you moron", {"aimed"}),
    ("he said that this moron left", {"quoted"}),
    ("he said: you moron", {"quoted"}),
    ('"you moron", he said', {"quoted"}),
    ('"You moron!" he said', {"quoted"}),
    ('"you moron" is what i think', {"aimed"}),
    ("i will kill you", {"threat"}),
    ("he is killing them", {"threat"}),
    ("i will not hurt you", set()),
    ("kill the process", set()),
    ("an oxymoron", set()),
    ("you are a killer", set()),
])
def test_grammar_decides_how_an_insult_counts(sentence, marks):
    found = SentenceReader({"moron"}).readings(f"All is well. {sentence}. Good day.")
    assert found == ([sum(1 << MARKS.index(m) for m in marks)] if marks else [])


def test_composed_grammar_equals_its_parts_in_turn():
    table = sentence_grammar()
    for _ in range(300):
        symbols = [*rnd.choices(ALPHABET[:-1], k=rnd.randrange(12)), "end"]
        expected = symbols
        for part in PARTS:
            state, written = part.start, []
            for symbol in expected:
                state, out = part.step(state, symbol)
                written += out
            expected = written
        state = found = 0
        for symbol in symbols:
            state, marks = table[state][symbol]
            found |= marks
        assert state == 0
        assert found == sum(1 << MARKS.index(m) for m in set(expected))


def test_weights_come_from_the_worst_sentence():
    # Made-up readings: an aimed insult makes a document toxic, a quoted one does not.
    aimed, quoted = 1 << MARKS.index("aimed"), 1 << MARKS.index("quoted")
    documents = [[], [quoted], [quoted, aimed], [aimed]] * 50
    weights = fit_weights(documents, np.array([0.0, 0.0, 1.0, 1.0] * 50))
    scores = [weights[0] + MARK_BITS[worst_reading(d, weights)] @ weights[1:] for d in documents[:4]]
    assert max(scores[:2]) < -1 and min(scores[2:]) > 1


def test_scores_of_odd_texts_and_empty_tables(docs, labelled):
    _, labels = labelled
    for score in (score_quality, score_toxicity):
        rows = score(docs, labels.where("doc_id < 0")).collect()
        assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
    nothing = docs.where("doc_id < 0")
    for result in (
        pack_documents(nothing, VOCABULARY), count_tokens(nothing, VOCABULARY), near_duplicate_texts(nothing),
        mix_sources(nothing), score_quality(nothing, labels), score_toxicity(nothing, labels),
    ):
        assert result.collect() == []
