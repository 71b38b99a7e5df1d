"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, corpus_dir)``. ``run`` writes every stage's result as
Parquet and gives the next stage what was written, so a lost executor never costs
more than the current stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardlens.llm import ngram_join
from wardlens.llm.mixing import mix_sources, take_mix
from wardlens.llm.packing import pack_documents
from wardlens.llm.quality import quality_scorer
from wardlens.llm.queries import corpus_table, tokenizer_path
from wardlens.llm.toxicity import toxicity_scorer
from wardlens.sources.workdir import Scratch

LEAST_QUALITY, MOST_TOXICITY = 0.3, 0.7


def keep_good_quality(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    score = quality_scorer(docs, corpus_table(spark, corpus_dir, "labels"))
    return docs.where(score("text") >= LEAST_QUALITY)


def drop_toxic(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    score = toxicity_scorer(docs, corpus_table(spark, corpus_dir, "labels"))
    return docs.where(score("text") < MOST_TOXICITY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """One document of each class of near duplicates."""
    return ngram_join.drop_near_duplicates(docs)


def mix_to_targets(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs, mix_sources(docs))


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality", keep_good_quality),
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("mix", mix_to_targets),
    ("pack", pack),
]


def run(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``corpus_dir``."""
    scratch = Scratch(spark)
    docs = corpus_table(spark, corpus_dir, "documents")
    for _, stage in STAGES:
        docs = scratch.store(stage(spark, docs, corpus_dir))
    return docs
