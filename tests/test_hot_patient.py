"""Per-patient reports when one patient holds a third of all encounters.

The input is derived from the small tables: every third encounter is
reassigned to patient 1 (a made-up frequent visitor), so that patient's
rows are cut into many slices by the ordered operators.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from wardlens.operators import ordered
from wardlens.plans.sql import reference_sql
from wardlens.sources.schemas import TABLE_SCHEMAS

REPORTS = {
    "first_encounters": "first_encounters",
    "patient_encounter_ranks": "patient_encounter_ranks",
    "latest_encounter_per_patient": "latest_encounter_per_patient",
    "encounter_row_numbers": "encounter_row_numbers",
    "readmissions": "readmissions",
    "readmission_rates": "readmission_rates",
    "providers_per_patient": "providers_per_patient",
    "patient_visit_summary": "patient_visit_summary",
    "patient_admission_gaps": "patient_admission_gaps",
    "care_episodes": "care_episodes",
    "care_pathways": "care_pathways",
}


@pytest.fixture(autouse=True)
def few_rows_are_hot(monkeypatch):
    monkeypatch.setattr(ordered, "HOT_ROWS", 50)


@pytest.fixture(scope="module")
def hot_tables(spark, data_root, scratch) -> str:
    src = os.path.join(data_root, "sf0.001")
    dst = os.path.join(scratch, "hot_patient")
    for name in TABLE_SCHEMAS:
        df = spark.read.parquet(f"{src}/{name}.parquet")
        if name == "encounters":
            df = df.withColumn(
                "patient_id", F.when(F.col("encounter_id") % 3 == 0, F.lit(1).cast("long")).otherwise(F.col("patient_id"))
            )
        df.write.parquet(f"{dst}/{name}.parquet")
    return dst


def test_hot_patient_holds_a_third(spark, hot_tables):
    enc = spark.read.parquet(f"{hot_tables}/encounters.parquet")
    assert enc.where("patient_id = 1").count() * 3 >= enc.count() - 3
