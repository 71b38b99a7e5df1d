"""Folders for job output and intermediate tables inside the cluster's shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Spark appends a new random folder to the setting in each session; the folder
    returned here is the one above it, so it stays the same after a restart.
    """
    current = spark.sparkContext.getCheckpointDir()
    if not current:
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    return current.rstrip("/").rsplit("/", 1)[0]


class Scratch:
    """Intermediate tables of one run, in a new folder that only this run uses.

    Storing a table cuts its lineage: a lost executor costs a re-read, not a
    recomputation. ``remove`` deletes the folder once nothing reads it any more.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/wardlens/scratch-{uuid.uuid4().hex}"
        self._tables = 0

    def path(self) -> str:
        """A path below the folder that no other table has."""
        self._tables += 1
        return f"{self.folder}/{self._tables}"

    def store(self, df: DataFrame) -> DataFrame:
        """Write ``df`` and return a reader of the written rows."""
        path = self.path()
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
