"""Structured Streaming over the encounter change feed.

The feed is read with the file stream source, so every file is processed once
and Spark's checkpoint remembers which files are done. Each micro-batch is
merged into a bucketed store, of which it rewrites only the buckets that it
touches. Merging compares version times: rows arriving late are never dropped and
need no lateness cut-off, exact repeats change nothing, and a batch that runs
again after a crash leaves the same rows.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.validity import valid_encounter
from wardlens.plans.curation import curate_encounters, merge_current
from wardlens.sources.schemas import CURRENT_ENCOUNTER_COLUMNS, ENCOUNTER_UPDATES
from wardlens.sources.store import TableStore
from wardlens.sources.tables import CATALOG_PREFIX, check_schema

# Feed files taken per micro-batch; the merge does not depend on batch size.
FILES_PER_BATCH = 256


def source_glob(path: str) -> str:
    """A glob matching exactly ``path``, whether it is one file or a folder of part files.

    The file stream source only accepts a plain path when it is a folder; a
    glob of the same name (last character as a one-letter class) is accepted
    for both.
    """
    path = path.rstrip("/")
    return f"{path[:-1]}[{path[-1]}]"


def _feed(spark: SparkSession, updates: str, files_per_batch: int) -> DataFrame:
    """The feed as a stream, from Parquet files or from a table named ``catalog:<database>.<table>``."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if updates.startswith(CATALOG_PREFIX):
        name = updates.removeprefix(CATALOG_PREFIX)
        check_schema(name, spark.table(name).schema, ENCOUNTER_UPDATES)
        return reader.table(name)
    return reader.schema(ENCOUNTER_UPDATES).parquet(source_glob(updates))


def _run(spark: SparkSession, updates: str, table_root: str, files_per_batch: int,
         apply_batch: Callable[[DataFrame, int], None]) -> None:
    query = (
        _feed(spark, updates, files_per_batch)
        .writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", f"{table_root.rstrip('/')}/_stream_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def _initial_state(encounters: DataFrame) -> DataFrame:
    return encounters.withColumn("updated_dts", F.lit(None).cast("timestamp_ntz")).select(
        *CURRENT_ENCOUNTER_COLUMNS
    )


def stream_current_encounters(spark: SparkSession, encounters: DataFrame, updates: str,
                              table_root: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Upsert every feed batch into the current encounter table; return the table after the feed.

    ``encounters`` is the state before the first batch, ``updates`` the feed: a path or
    ``catalog:<database>.<table>``. Stopping at any point and calling again resumes from
    the checkpoint under ``table_root``.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        change = TableStore(batch.sparkSession, table_root).change()
        change.merge("encounters", batch, merge_current)
        change.commit()

    store = TableStore(spark, table_root)
    if not store.state()[1]:
        change = store.change()
        change.replace("encounters", _initial_state(encounters), "encounter_id")
        change.commit()
    _run(spark, updates, table_root, files_per_batch, apply_batch)
    return store.read("encounters")


def daily_admissions(encounters: DataFrame, as_of=None) -> DataFrame:
    """Valid admissions per (department_id, admission day) of an encounter table."""
    return (
        encounters.where(valid_encounter(as_of))
        .groupBy("department_id", F.to_date("start_dts").alias("day"))
        .agg(F.count(F.lit(1)).alias("n_admissions"))
    )


def stream_department_admissions(spark: SparkSession, encounters: DataFrame, updates: str,
                                 table_root: str, as_of=None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Keep valid admissions per department and day current while encounter versions stream in.

    Each batch takes back the counts of the versions it replaces and adds those of the new
    current versions, so only its own encounters are counted again. Counts and encounters
    change in one commit. The parameters are those of :func:`stream_current_encounters`.
    """

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        change = TableStore(batch.sparkSession, table_root).change()
        before = change.read("encounters").join(batch.select("encounter_id").distinct(), "encounter_id", "left_semi")
        after = curate_encounters(before, batch)
        retract = daily_admissions(before, as_of).withColumn("n_admissions", -F.col("n_admissions"))
        updated = (
            change.read("admissions")
            .unionByName(retract)
            .unionByName(daily_admissions(after, as_of))
            .groupBy("department_id", "day")
            .agg(F.sum("n_admissions").cast("long").alias("n_admissions"))
            .where(F.col("n_admissions") > 0)
        )
        change.replace("admissions", updated, "day")
        change.merge("encounters", batch, merge_current)
        change.commit()

    store = TableStore(spark, table_root)
    if not store.state()[1]:
        change = store.change()
        change.replace("encounters", _initial_state(encounters), "encounter_id")
        change.replace("admissions", daily_admissions(encounters, as_of), "day")
        change.commit()
    _run(spark, updates, table_root, files_per_batch, apply_batch)
    return store.read("admissions")
