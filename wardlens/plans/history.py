"""The history of encounters: every version with the period in which it held."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.operators.ordered import grouped_running, slice_hot_groups
from wardlens.sources.schemas import CURRENT_ENCOUNTER_COLUMNS
from wardlens.sources.store import TableStore
from wardlens.sources.workdir import Scratch

_VALUES = [c for c in CURRENT_ENCOUNTER_COLUMNS if c not in ("encounter_id", "updated_dts")]


def encounter_versions(encounters: DataFrame, encounter_updates: DataFrame) -> DataFrame:
    """Every version of every encounter once: the stored row with a NULL ``updated_dts``, then those of the feed."""
    stored = encounters.withColumn("updated_dts", F.lit(None).cast("timestamp_ntz")).select(*CURRENT_ENCOUNTER_COLUMNS)
    feed = encounter_updates.select(*CURRENT_ENCOUNTER_COLUMNS).dropDuplicates(["encounter_id", "updated_dts"])
    return stored.unionByName(feed)


def version_periods(versions: DataFrame) -> DataFrame:
    """Number the versions of each encounter by time and end each one where the next begins.

    ``versions`` holds one row per encounter and ``updated_dts``. An encounter that changed
    extremely often is cut into slices of time, so its history does not gather in one task.
    """
    sliced = slice_hot_groups(versions, ["encounter_id"], "updated_dts")
    by_time, back = [("updated_dts", False)], [("updated_dts", True)]
    numbered = grouped_running(sliced, ["encounter_id"], by_time, F.lit(1), "sum", "version_no", with_current=True)
    ended = grouped_running(numbered, ["encounter_id"], back, F.col("updated_dts"), "last", "valid_to")
    return ended.select(
        "encounter_id",
        F.col("version_no").cast("long").alias("version_no"),
        *_VALUES,
        F.col("updated_dts").alias("valid_from"),
        "valid_to",
        F.col("valid_to").isNull().alias("is_current"),
    )


def as_versions(periods: DataFrame) -> DataFrame:
    return periods.withColumnRenamed("valid_from", "updated_dts").select(*CURRENT_ENCOUNTER_COLUMNS)


def _merge_periods(periods: DataFrame, newer: DataFrame) -> DataFrame:
    """Periods over the versions of both sides; of two versions with one time the newer row counts."""
    both = as_versions(periods).withColumn("_newer", F.lit(False)).unionByName(newer.withColumn("_newer", F.lit(True)))
    chosen = both.groupBy("encounter_id", "updated_dts").agg(F.max_by(F.struct(*_VALUES), "_newer").alias("_v"))
    return version_periods(chosen.select("encounter_id", "updated_dts", "_v.*"))


def write_version_periods(spark: SparkSession, encounters: DataFrame, encounter_updates: DataFrame, root: str) -> DataFrame:
    """Bring the stored history below ``root`` up to date and return it.

    Only buckets with an encounter that has new versions are rewritten. Versions may arrive
    late and in any batch: the table is the same as after one run over all of them.
    """
    store = TableStore(spark, root)
    change = store.change()
    versions = encounter_versions(encounters, encounter_updates)
    if "encounter_periods" not in change.tables:
        change.replace("encounter_periods", version_periods(versions), "encounter_id")
    else:
        scratch = Scratch(spark)
        fresh = scratch.store(versions.subtract(as_versions(change.read("encounter_periods"))))
        change.merge("encounter_periods", fresh, _merge_periods)
        scratch.remove()
    change.commit()
    return store.read("encounter_periods")
