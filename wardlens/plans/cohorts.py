"""Cohorts for studies: patients with a diagnosis and comparable patients without it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.text import equals_loosely
from wardlens.functions.validity import valid_encounter
from wardlens.operators.ordered import grouped_row_number


def matched_control_cohort(patients: DataFrame, encounters: DataFrame, encounter_diagnoses: DataFrame,
                           diagnoses: DataFrame, title: str = "Hypertension", as_of=None) -> DataFrame:
    """Each patient with a valid encounter carrying diagnosis ``title``, and a control of equal gender and birth year.

    Controls have valid encounters, none with the diagnosis. Within a gender and birth year, the n-th
    case gets the n-th control by patient id. So no control serves twice, none is left while a case
    lacks one, and no pairs are tried. Cases without gender, birth date or a free control get NULL.
    """
    wanted = diagnoses.where(equals_loosely("title", title)).select("diagnosis_id")
    carrying = encounter_diagnoses.join(wanted, "diagnosis_id", "left_semi").select("encounter_id").distinct()
    seen = (
        encounters.where(valid_encounter(as_of)).select("encounter_id", "patient_id", "start_dts")
        .join(carrying.withColumn("_carries", F.lit(True)), "encounter_id", "left")
        .groupBy("patient_id")
        .agg(F.min(F.when(F.col("_carries"), F.col("start_dts"))).alias("index_dts"))
    )
    known = patients.select("patient_id", "gender_cd", F.year("dob").cast("long").alias("birth_year")).join(seen, "patient_id")
    alike = ["gender_cd", "birth_year"]
    numbered = grouped_row_number(
        known.withColumn("_is_case", F.col("index_dts").isNotNull()), [*alike, "_is_case"], [("patient_id", False)], "_n"
    )
    controls = numbered.where("NOT _is_case").select(*alike, "_n", F.col("patient_id").alias("control_id"))
    return numbered.where("_is_case").join(controls, [*alike, "_n"], "left").select(
        "patient_id", *alike, "index_dts", "control_id"
    )
