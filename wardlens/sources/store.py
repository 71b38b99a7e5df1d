"""A store of several tables that change together, in hash buckets.

Every table is split by a key into buckets. A change writes only the buckets that it
touches, and one commit makes the changes of all tables visible at once: a reader, or a
run that starts after a stop, sees either the old state of every table or the new one.

Each bucket has two places. A change goes to the place that the current state does not
use, so a stored table takes at most twice its size however often it changes. Readers
keep working while one change is made; they must end before the next one after it.

Layout below the root: ``<table>/_place=<0|1>/_bucket=<n>/`` and the commit log ``_commits``.
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_COMMIT = "version long, tables map<string, struct<key: string, columns: string, places: array<int>>>"
# The place of a bucket without rows.
_EMPTY = -1


@dataclass(frozen=True)
class StoredTable:
    """Where the current rows of a table lie: the place in use of every bucket."""

    key: str
    columns: str
    places: tuple[int, ...]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class TableStore:
    """The tables below ``root``.

    A new table gets as many buckets as Spark makes shuffle partitions, so that a task of a
    join on the key holds whole buckets.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def state(self) -> tuple[int, dict[str, StoredTable]]:
        """Number of commits so far, and the tables of the last one."""
        try:
            last = self.spark.read.schema(_COMMIT).json(f"{self.root}/_commits").orderBy(F.desc("version")).first()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            last = None
        if last is None:
            return 0, {}
        return last.version, {n: StoredTable(t.key, t.columns, tuple(t.places)) for n, t in last.tables.items()}

    def read(self, name: str) -> DataFrame:
        """The current rows of a table."""
        tables = self.state()[1]
        if name not in tables:
            raise FileNotFoundError(f"{self.root} holds no table {name!r}")
        return self.rows(name, tables[name]).drop("_place", "_bucket")

    def rows(self, name: str, table: StoredTable) -> DataFrame:
        schema = T.StructType.fromJson(json.loads(table.columns))
        schema = schema.add("_place", T.IntegerType()).add("_bucket", T.IntegerType())
        if set(table.places) == {_EMPTY}:
            return self.spark.createDataFrame([], schema)
        # Both are folder names, so Spark reads only the places in use.
        used = F.get(F.lit(list(table.places)), F.col("_bucket")) == F.col("_place")
        return self.spark.read.schema(schema).parquet(f"{self.root}/{name}").where(used)

    def erase_older(self, name: str) -> None:
        """Overwrite the rows of ``name`` that the last commit replaced, which its buckets still keep in their other place.

        Each place that is not in use then holds one row of NULLs, which no reader sees.
        """
        table = self.state()[1][name]
        schema = T.StructType.fromJson(json.loads(table.columns))
        unused = [(p, b) for b, used in enumerate(table.places) for p in (0, 1) if p != used]
        blank = self.spark.createDataFrame(unused, "_place int, _bucket int").repartition("_bucket").select(
            *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema], "_place", "_bucket"
        )
        blank.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_place", "_bucket").parquet(
            f"{self.root}/{name}"
        )

    def change(self) -> Change:
        return Change(self)


class Change:
    """Changes of several tables, which become visible together with ``commit``."""

    def __init__(self, store: TableStore):
        self.store, self.spark = store, store.spark
        self.version, self.tables = store.state()
        self.before = dict(self.tables)

    def read(self, name: str) -> DataFrame:
        """The rows of a table as they will be after the commit."""
        return self.store.rows(name, self.tables[name]).drop("_place", "_bucket")

    def _bucket(self, key: str, n: int) -> Column:
        # How Spark deals rows to shuffle partitions.
        return F.pmod(F.hash(key), F.lit(n))

    def _write(self, name: str, df: DataFrame, table: StoredTable, touched: set[int]) -> None:
        """Put ``df`` into the unused places of the ``touched`` buckets, which it replaces."""
        free = [1 if place == 0 else 0 for place in table.places]
        filled = Observation()
        placed = df.withColumn("_bucket", self._bucket(table.key, len(free)))
        placed = placed.withColumn("_place", F.get(F.lit(free), "_bucket")).observe(filled, F.collect_set("_bucket").alias("b"))
        placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("_place", "_bucket").parquet(
            f"{self.store.root}/{name}"
        )
        used = set(filled.get.get("b") or ())
        places = [free[b] if b in used else _EMPTY if b in touched else p for b, p in enumerate(table.places)]
        self.tables[name] = replace(table, places=tuple(places))

    def replace(self, name: str, df: DataFrame, key: str) -> None:
        """Store ``df`` as the whole table ``name``, split by ``key``."""
        old = self.before.get(name)
        if old and old.key != key:
            raise ValueError(f"table {name!r} is split by {old.key!r}, not {key!r}")
        places = old.places if old else (_EMPTY,) * shuffle_partitions(self.spark)
        table = StoredTable(key, df.schema.json(), places)
        self._write(name, df.repartition(len(places), key), table, set(range(len(places))))

    def merge(self, name: str, updates: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame]) -> None:
        """Rewrite the buckets of ``name`` that hold a key of ``updates`` as ``combine(current rows, updates)``.

        ``updates`` is read twice, so store it first where it is costly to compute.
        """
        table = self.before[name]
        keys = updates.select(self._bucket(table.key, len(table.places)).alias("b")).distinct()
        # At most one number per bucket.
        touched = {row.b for row in keys.collect()}
        if not touched:
            return
        current = self.store.rows(name, table).where(F.col("_bucket").isin(*touched)).drop("_place", "_bucket")
        self._write(name, combine(current, updates).select(*current.columns), table, touched)

    def commit(self) -> None:
        """Make all changes visible; without any, nothing is written."""
        if self.tables == self.before:
            return
        tables = {n: (t.key, t.columns, list(t.places)) for n, t in self.tables.items()}
        self.spark.createDataFrame([(self.version + 1, tables)], _COMMIT).coalesce(1).write.mode("append").json(
            f"{self.store.root}/_commits"
        )
