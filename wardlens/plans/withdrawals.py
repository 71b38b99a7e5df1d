"""Removing patients who withdrew their consent from every stored table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from wardlens.sources.store import TableStore
from wardlens.sources.workdir import Scratch

PATIENT_TABLES = ("patients", "patient_mrns")
ENCOUNTER_TABLES = ("encounters", "encounter_updates", "encounter_diagnoses")


def withdraw_patients(tables: Mapping[str, DataFrame], withdrawn: DataFrame, store: TableStore) -> DataFrame:
    """Store ``tables`` without the patients of ``withdrawn`` (``patient_id``) and account for every row.

    An encounter goes with all its versions and diagnoses when any version names a withdrawn
    patient. All five tables change in one commit. Then the older versions in the store are
    overwritten, also when a stopped run had committed but not come that far. ``tables`` may be
    read from ``store`` itself. Returns ``table_name, n_before, n_removed, n_kept``.
    """
    spark = withdrawn.sparkSession
    scratch = Scratch(spark)
    people = scratch.store(withdrawn.select("patient_id").distinct())
    versions = [tables[name].select("encounter_id", "patient_id") for name in ("encounters", "encounter_updates")]
    visits = scratch.store(
        versions[0].union(versions[1]).join(people, "patient_id", "left_semi").select("encounter_id").distinct()
    )
    change, before = store.change(), {}
    for names, key, gone in ((PATIENT_TABLES, "patient_id", people), (ENCOUNTER_TABLES, "encounter_id", visits)):
        for name in names:
            before[name] = tables[name].count()
            change.replace(name, tables[name].join(gone, key, "left_anti").select(*tables[name].columns), key)
    change.commit()
    counts = []
    for name, n_before in before.items():
        store.erase_older(name)
        n_kept = store.read(name).count()
        counts.append((name, n_before, n_before - n_kept, n_kept))
    scratch.remove()
    return spark.createDataFrame(counts, "table_name string, n_before long, n_removed long, n_kept long")
