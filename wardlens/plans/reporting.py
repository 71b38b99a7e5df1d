"""The reporting store: checked raw tables, current encounters, quarantine, and an activity report on them."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.validity import is_valid_encounter, valid_encounter
from wardlens.plans.curation import store_current_encounters
from wardlens.sources.schemas import TABLE_SCHEMAS
from wardlens.sources.store import TableStore
from wardlens.sources.tables import read_table


def provider_activity(current: DataFrame, encounter_diagnoses: DataFrame, departments: DataFrame,
                      providers: DataFrame, as_of=None) -> DataFrame:
    """Valid encounters, open ones, patients and recorded diagnoses per department, provider and month of admission."""
    recorded = encounter_diagnoses.groupBy("encounter_id").agg(F.count(F.lit(1)).alias("n"))
    month = F.trunc(F.to_date("start_dts"), "month").alias("month")
    valid = current.where(valid_encounter(as_of)).select(
        "encounter_id", "department_id", "provider_id", month, "patient_id", F.col("end_dts").isNull().cast("long").alias("open")
    )
    activity = valid.join(recorded, "encounter_id", "left").groupBy("department_id", "provider_id", "month").agg(
        F.count(F.lit(1)).alias("n_encounters"),
        F.sum("open").alias("n_open"),
        F.countDistinct("patient_id").alias("n_patients"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("n_diagnoses"),
    )
    return (
        activity.join(departments.select("department_id", "department_nm"), "department_id", "left")
        .join(providers.select("provider_id", "provider_nm"), "provider_id", "left")
        .select(
            "department_id", "department_nm", "provider_id", "provider_nm", "month",
            "n_encounters", "n_open", "n_patients", "n_diagnoses",
        )
    )


def refresh_reporting_store(spark: SparkSession, tables_dir: str, root: str, as_of=None) -> DataFrame:
    """Bring the store below ``root`` up to date with the extracts of ``tables_dir`` and report from what it holds.

    All nine tables are checked against their schemas before anything is written. The store then holds
    them as they are, ``encounters_current`` and, of these, the invalid ones in ``encounters_quarantine``.
    Everything changes in one commit: after a stop the store is as before, and a rerun completes the refresh.
    Raw tables are replaced; current encounters keep what earlier extracts and feeds brought.
    """
    raw = {name: read_table(spark, tables_dir, name) for name in TABLE_SCHEMAS}
    store = TableStore(spark, root)
    change = store.change()
    keys = {name: "encounter_id" if "encounter_id" in df.columns else df.columns[0] for name, df in raw.items()}
    with ThreadPoolExecutor(max_workers=len(raw)) as pool:
        for write in [pool.submit(change.replace, name, df, keys[name]) for name, df in raw.items()]:
            write.result()
    store_current_encounters(change, "encounters_current", change.read("encounters"), change.read("encounter_updates"))
    invalid = change.read("encounters_current").where(~is_valid_encounter(as_of))
    change.replace("encounters_quarantine", invalid, "encounter_id")
    change.commit()
    tables = ("encounters_current", "encounter_diagnoses", "departments", "providers")
    return provider_activity(*map(store.read, tables), as_of)
