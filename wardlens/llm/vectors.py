"""Preparing embeddings for exact integer products."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.sources.workdir import Scratch


def whole_number_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vectors`` with every component of ``embedding`` turned into ``floor(scale * x)``.

    Rows whose ``embedding`` is NULL or holds NULL or non-finite components are left out.
    """
    e = F.col("embedding").cast("array<double>")
    finite = F.forall(e, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.where(finite).withColumn("embedding", F.transform(e, lambda x: F.floor(x * scale)))


def numbered_vectors(vectors: DataFrame, scratch: Scratch) -> DataFrame:
    """``vectors`` stored with a number of its own in ``row`` for every row, also for rows that repeat an id.

    Rows with a NULL ``vec_id`` and vectors that are NULL, empty or hold NULL components are left out.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull()) & (F.size("embedding") > 0)
    usable = vectors.where(whole & F.col("vec_id").isNotNull())
    usable = usable.withColumn("embedding", F.col("embedding").cast("array<double>"))
    return scratch.store(usable.withColumn("row", F.monotonically_increasing_id()))
