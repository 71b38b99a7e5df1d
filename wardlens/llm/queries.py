"""Runnable jobs over a corpus folder: each takes ``(spark, corpus_dir)`` and returns its result.

``corpus_dir`` holds the tables ``documents``, ``labels``, ``embeddings`` and ``pages`` as
``<name>.parquet``. ``TOKENIZER_DIR`` names the folder with the vocabulary files unless
``tokenizer_dir`` is given.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from wardlens.llm.alignment import align_tokenizers
from wardlens.llm.embedding_dedup import near_duplicate_vectors
from wardlens.llm.mixing import mix_sources
from wardlens.llm.ngram_join import near_duplicate_texts
from wardlens.llm.packing import pack_documents
from wardlens.llm.quality import score_quality
from wardlens.llm.secrets import find_secrets, secret_digests
from wardlens.llm.token_counts import count_tokens
from wardlens.llm.toxicity import score_toxicity
from wardlens.llm.warc import archive_pages
from wardlens.sources.workdir import Scratch

VOCABULARY, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"


def corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{corpus_dir.rstrip('/')}/{name}.parquet")


def tokenizer_path(tokenizer_dir: str | None = None, name: str = VOCABULARY) -> str:
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def packed_sequences(spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(corpus_table(spark, corpus_dir, "documents"), tokenizer_path(tokenizer_dir))


def document_token_counts(spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return count_tokens(corpus_table(spark, corpus_dir, "documents"), tokenizer_path(tokenizer_dir))


def embedding_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Near-duplicate classes of all embeddings within equal labels."""
    return near_duplicate_vectors(corpus_table(spark, corpus_dir, "embeddings"))


def source_mix(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """How much of every document the mix of sources takes."""
    return mix_sources(corpus_table(spark, corpus_dir, "documents"))


def text_duplicates(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Near-duplicate classes of all documents by five-word runs."""
    return near_duplicate_texts(corpus_table(spark, corpus_dir, "documents"))


def document_toxicity(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labelled ones."""
    return score_toxicity(corpus_table(spark, corpus_dir, "documents"), corpus_table(spark, corpus_dir, "labels"))


def document_quality(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return score_quality(corpus_table(spark, corpus_dir, "documents"), corpus_table(spark, corpus_dir, "labels"))


def document_secrets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Where secrets stand in every document, without their text."""
    return secret_digests(find_secrets(corpus_table(spark, corpus_dir, "documents")))


def tokenizer_alignment(spark: SparkSession, corpus_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of the byte-level and the piece vocabulary line up in every document."""
    return align_tokenizers(
        corpus_table(spark, corpus_dir, "documents"),
        tokenizer_path(tokenizer_dir),
        tokenizer_path(tokenizer_dir, PIECE_MODEL),
    )


def page_archives(spark: SparkSession, corpus_dir: str, archive_dir: str | None = None) -> DataFrame:
    """All pages written as WARC archives to ``archive_dir``, by default a new folder, and read back."""
    return archive_pages(corpus_table(spark, corpus_dir, "pages"), archive_dir or Scratch(spark).folder)
