"""Staged session tables: a stored snapshot that later statements read by name.

A temporary view alone is only a named plan; reading it twice recomputes it
and sees any change in its inputs. Staging checkpoints the rows into the
cluster's checkpoint folder (``spark.checkpoint.dir``) first, so the named
table is a snapshot that survives the loss of executors, and releases the
name when the block ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def staged_table(spark: SparkSession, df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Store ``df`` as the session table ``name``; yield a reader of it; release it on exit.

    DataFrames built from the yielded reader keep reading the snapshot after
    the name is released.
    """
    snapshot = df.checkpoint(eager=True)
    snapshot.createOrReplaceTempView(name)
    try:
        yield spark.table(name)
    finally:
        spark.catalog.dropTempView(name)
