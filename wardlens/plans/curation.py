"""Curation: the checked raw store, the current encounter table, history and fact tables."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.dates import days_crossed, hours_crossed, ts_literal, years_crossed
from wardlens.functions.validity import as_of_column, is_valid_encounter
from wardlens.operators.ordered import grouped_next
from wardlens.operators.versions import merge_versions
from wardlens.sources.schemas import CURRENT_ENCOUNTER_COLUMNS, TABLE_SCHEMAS
from wardlens.sources.store import Change, TableStore
from wardlens.sources.tables import read_table, table_path
from wardlens.sources.workdir import Scratch


def table_stats(df: DataFrame, table_name: str) -> DataFrame:
    """Rows, distinct and NULL first-column keys, and exact repeated rows of one table.

    Whole rows are grouped first (NULLs group together), so one shuffle gives
    the distinct-row count and the key counts.
    """
    key = df.columns[0]
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    return per_row.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.countDistinct(key).alias("n_distinct_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_null_keys"),
        F.count(F.lit(1)).alias("_distinct_rows"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "n_rows",
        "n_distinct_keys",
        "n_null_keys",
        (F.col("n_rows") - F.col("_distinct_rows")).alias("n_exact_repeats"),
    )


def load_clinical_tables(spark: SparkSession, tables_dir: str, store_dir: str) -> DataFrame:
    """Read the nine raw tables with their declared schemas and write each to the curated store.

    All schemas are checked before anything is written, so a mismatch fails
    the job with the store untouched. Each table is written unchanged with
    overwrite semantics, so a rerun replaces it; the nine writes are submitted
    together from their own threads so they share the cluster. Every job can read the store
    as its tables folder. Returns per-table statistics computed from the written copies.
    """
    raw = {name: read_table(spark, tables_dir, name) for name in TABLE_SCHEMAS}
    with ThreadPoolExecutor(max_workers=len(raw)) as pool:
        writes = [pool.submit(df.write.mode("overwrite").parquet, table_path(store_dir, name))
                  for name, df in raw.items()]
        for w in writes:
            w.result()
    parts = [table_stats(read_table(spark, store_dir, name), name) for name in raw]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def curate_encounters(encounters: DataFrame, encounter_updates: DataFrame) -> DataFrame:
    """Current state of every encounter: the newest feed version, else the stored row.

    Ids only in the feed are inserted; nothing is removed or cleaned.
    ``updated_dts`` is the winning version's time, NULL for unchanged rows.
    """
    return merge_versions(encounters, encounter_updates, "encounter_id", "updated_dts", CURRENT_ENCOUNTER_COLUMNS)


def encounter_state_as_of(encounters: DataFrame, encounter_updates: DataFrame, at) -> DataFrame:
    """The state of every encounter as it stood at ``at``: feed rows recorded later are ignored."""
    seen = encounter_updates.where(F.col("updated_dts") <= (as_of_column() if at is None else ts_literal(at)))
    return curate_encounters(encounters, seen)


def merge_current(current: DataFrame, newer: DataFrame) -> DataFrame:
    """``current`` encounters with those of ``newer`` whose version is not older."""
    return merge_versions(current, newer, "encounter_id", "updated_dts", CURRENT_ENCOUNTER_COLUMNS)


def store_current_encounters(change: Change, name: str, encounters: DataFrame, encounter_updates: DataFrame) -> None:
    """Bring the stored current encounters ``name`` up to date with an extract and a part of the feed.

    ``encounters`` may be a refreshed extract with new rows. Only buckets with an encounter that is new or
    changed are rewritten, so a rerun on the same inputs writes nothing; what earlier updates brought stays.
    """
    state = curate_encounters(encounters, encounter_updates)
    if name not in change.tables:
        change.replace(name, state, "encounter_id")
        return
    scratch = Scratch(state.sparkSession)
    change.merge(name, scratch.store(state.subtract(change.read(name))), merge_current)
    scratch.remove()


def write_current_encounters(spark: SparkSession, encounters: DataFrame, encounter_updates: DataFrame,
                             table_root: str) -> DataFrame:
    """Merge a batch of updates into the stored current encounters below ``table_root`` and return them."""
    store = TableStore(spark, table_root)
    change = store.change()
    store_current_encounters(change, "encounters", encounters, encounter_updates)
    change.commit()
    return store.read("encounters")


def encounter_change_history(encounter_updates: DataFrame, encounters: DataFrame) -> DataFrame:
    """Per encounter in the feed: rows, versions, exact repeats, first and last change, current deletion."""
    newest = F.max(F.struct(F.col("updated_dts"), F.col("deleted_ind")))
    per_id = encounter_updates.groupBy("encounter_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("updated_dts").alias("n_versions"),
        F.min("updated_dts").alias("first_updated_dts"),
        F.max("updated_dts").alias("last_updated_dts"),
        newest.alias("_newest"),
    )
    base_ids = encounters.select("encounter_id").distinct().withColumn("_in_base", F.lit(True))
    return per_id.join(base_ids, "encounter_id", "left").select(
        "encounter_id",
        "n_rows",
        "n_versions",
        (F.col("n_rows") - F.col("n_versions")).alias("n_exact_repeats"),
        "first_updated_dts",
        "last_updated_dts",
        F.coalesce(F.col("_in_base"), F.lit(False)).alias("in_base"),
        F.coalesce(F.col("_newest.deleted_ind") == 1, F.lit(False)).alias("deleted_now"),
    )


# Fields of an encounter version compared between consecutive versions.
VERSION_FIELDS = ["patient_id", "provider_id", "department_id", "start_dts", "end_dts", "deleted_ind"]


def encounter_version_changes(encounters: DataFrame, encounter_updates: DataFrame) -> DataFrame:
    """Per changed encounter and consecutive pair of its versions: which fields changed.

    The stored row is the first version (``from_updated_dts`` NULL), then the
    feed versions by ``updated_dts``; exact repeats count once. ``changed``
    lists the differing fields comma-joined, in field order ('' when a version
    repeats its predecessor's values); NULLs compare equal. Each version looks
    forward to the next in slices of time, so an encounter with a
    very long history does not gather in one task.
    """
    feed = encounter_updates.select(*CURRENT_ENCOUNTER_COLUMNS).dropDuplicates(["encounter_id", "updated_dts"])
    stored = encounters.join(feed.select("encounter_id").distinct(), "encounter_id", "left_semi").select(
        *[F.col(c) for c in CURRENT_ENCOUNTER_COLUMNS if c != "updated_dts"],
        F.lit(None).cast("timestamp_ntz").alias("updated_dts"),
    )
    versions = stored.unionByName(feed)
    paired = grouped_next(
        versions, ["encounter_id"], ["updated_dts"], is_candidate=F.lit(True),
        value_cols=[*VERSION_FIELDS, "updated_dts"],
    ).where(F.col("next_updated_dts").isNotNull())
    changed = F.concat_ws(",", *[
        F.when(~F.col(c).eqNullSafe(F.col(f"next_{c}")), F.lit(c)) for c in VERSION_FIELDS
    ])
    return paired.select(
        "encounter_id",
        F.col("updated_dts").alias("from_updated_dts"),
        F.col("next_updated_dts").alias("to_updated_dts"),
        changed.alias("changed"),
    )


def encounter_facts(encounters: DataFrame, patients: DataFrame, providers: DataFrame,
                    departments: DataFrame, gender_codes: DataFrame, as_of=None) -> DataFrame:
    """One wide row per encounter: patient, gender, provider and department attributes,
    validity, stay length and age at admission. Unmatched references give NULLs."""
    codes = gender_codes.select(F.col("gender_code_id").alias("gender_cd"), "gender_title")
    pats = patients.select("patient_id", "patient_nm", "dob", "gender_cd").join(codes, "gender_cd", "left")
    provs = providers.select("provider_id", "provider_nm", F.col("title").alias("provider_title"))
    depts = departments.select("department_id", "department_nm")
    joined = (
        encounters.join(pats, "patient_id", "left")
        .join(provs, "provider_id", "left")
        .join(depts, "department_id", "left")
    )
    return joined.select(
        "encounter_id",
        "patient_id",
        "patient_nm",
        "gender_title",
        "provider_id",
        "provider_nm",
        "provider_title",
        "department_id",
        "department_nm",
        "start_dts",
        "end_dts",
        is_valid_encounter(as_of).alias("is_valid"),
        hours_crossed("start_dts", "end_dts").alias("los_hours"),
        days_crossed("start_dts", "end_dts").alias("los_days"),
        years_crossed("dob", "start_dts").alias("age_at_admission"),
    )


def diagnosis_facts(encounter_diagnoses: DataFrame, diagnoses: DataFrame, encounters: DataFrame,
                    providers: DataFrame, as_of=None) -> DataFrame:
    """One row per bridge row with diagnosis code and title, the encounter's patient,
    start and validity, and the name of whoever entered it. No row is dropped."""
    diag = diagnoses.select("diagnosis_id", "code", "title")
    enc = encounters.select(
        "encounter_id", "patient_id", "start_dts", is_valid_encounter(as_of).alias("is_valid_encounter")
    )
    entered = providers.select(
        F.col("provider_id").alias("entered_by_provider_id"), F.col("provider_nm").alias("entered_by_nm")
    )
    joined = (
        encounter_diagnoses.join(diag, "diagnosis_id", "left")
        .join(enc, "encounter_id", "left")
        .join(entered, "entered_by_provider_id", "left")
    )
    return joined.select(
        "encounter_diagnoses_id",
        "encounter_id",
        "diagnosis_id",
        "code",
        "title",
        "patient_id",
        "start_dts",
        "is_valid_encounter",
        "entered_by_provider_id",
        "entered_by_nm",
    )

