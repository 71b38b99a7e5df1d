"""Labelled documents to learn from, with a fixed part held out for evaluation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def checksum_part(doc_id: str, parts: int) -> Column:
    """Part from 0 to ``parts - 1`` that a document belongs to, by the CRC-32 of its id as text."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % parts


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, usable: Column, most: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``most`` labelled documents, the same ones in every run.

    ``usable`` selects rows of ``labels`` (``doc_id`` and the ``label`` column); NULL labels drop out.
    """
    chosen = (
        labels.where(usable & F.col(label).isNotNull() & F.col("doc_id").isNotNull())
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .dropDuplicates(["doc_id"])
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(most)
    )
    # At most `most` rows of two numbers, so the text never moves.
    return docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
