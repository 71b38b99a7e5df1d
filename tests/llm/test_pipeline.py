"""The corpus pipeline as a whole, and every stage on odd rows."""

from __future__ import annotations

import random
import tempfile

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, size string, copies string, length string, id string"
rnd = random.Random(9)
WORDS = ["".join(rnd.choices("abcdefghij", k=rnd.randint(2, 9))) for _ in range(800)]


def document(i: int | None, text: str | None, source: str | None) -> tuple:
    return (i, text, "en", source, len(text or ""), "a", "b", "c", "d")


@pytest.fixture(scope="module")
def corpus(spark, scratch) -> str:
    """Made-up documents: every fourth is one repeated word, every fifth holds an invented insult, 50 are copied."""
    rows, labels = [], []
    for i in range(400):
        text = "spam " * 200 if i % 4 == 0 else " ".join(rnd.choices(WORDS, k=200))
        if i % 5 == 0:
            text += " grobnik" + rnd.choice(WORDS)
        rows.append(document(i, text, f"s{i % 3}"))
        labels.append((i, int(i % 4 != 0), int(i % 5 == 0)))
    good = [r for r in rows if r[0] % 4 and r[0] % 5][:50]
    rows += [document(1000 + r[0], r[1] + " again", r[3]) for r in good] + good[:5]
    folder = tempfile.mkdtemp(prefix="corpus-", dir=scratch)
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_good_documents_are_packed_and_no_others(spark, corpus):
    packed = corpus_pipeline.run(spark, corpus).collect()
    ids = {p.doc_id % 1000 for p in packed}
    good = {i for i in range(400) if i % 4 and i % 5}
    # Mixing takes whole documents by chance from the largest weights down; it may leave some out.
    assert ids <= good and len(ids) > 0.6 * len(good)
    assert len({p.doc_id for p in packed}) == len(ids)
    assert all(p.offset + p.length <= 1024 for p in packed)


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows(spark, corpus, name, stage):
    long = " ".join(rnd.choices(WORDS, k=20_000))
    rows = [document(1, None, None), document(2, "", "a"), document(None, "some plain words here", "a"), document(3, long, "b")]
    docs = spark.createDataFrame(rows + rows[2:], DOCS)
    result = stage(spark, docs, corpus)
    result.collect()
    assert stage(spark, docs.where(F.lit(False)), corpus).collect() == []
    if name != "pack":
        assert result.columns == docs.columns
