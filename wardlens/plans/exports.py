"""Exports of whole charts: nested records per patient, and a research extract without identities."""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.functions.dates import days_crossed, years_crossed
from wardlens.functions.validity import valid_encounter

# Ages above this one are given as this one, as very old patients are few enough to be recognised.
OLDEST_AGE = 90


def _listed(column: str, kind: str) -> Column:
    """A list that is empty instead of NULL."""
    return F.coalesce(F.col(column), F.array().cast(kind)).alias(column)


def patient_charts(patients: DataFrame, gender_codes: DataFrame, patient_mrns: DataFrame, encounters: DataFrame,
                   departments: DataFrame, providers: DataFrame, encounter_diagnoses: DataFrame, diagnoses: DataFrame,
                   as_of=None) -> DataFrame:
    """One nested record per patient: person, record numbers, and valid visits with their diagnoses, all in fixed order.

    Lists are built in two steps, diagnoses per encounter and visits per patient, so that only a
    patient's own record ever lies in one place. Unmatched look-ups give NULL.
    """
    # Ids are gathered by encounter before codes and titles are added, so that texts are not shuffled for it.
    # A struct keeps an id that is NULL.
    ids = encounter_diagnoses.groupBy("encounter_id").agg(F.collect_set(F.struct("diagnosis_id")).alias("ids"))
    recorded = ids.select("encounter_id", F.inline("ids"))
    recorded = recorded.join(diagnoses.select("diagnosis_id", "code", "title"), "diagnosis_id", "left")
    per_encounter = recorded.groupBy("encounter_id").agg(
        F.sort_array(F.collect_list(F.struct("diagnosis_id", "code", "title"))).alias("diagnoses")
    )
    visits = (
        encounters.where(valid_encounter(as_of))
        .join(departments.select("department_id", "department_nm"), "department_id", "left")
        .join(providers.select("provider_id", "provider_nm"), "provider_id", "left")
        .join(per_encounter, "encounter_id", "left")
        .withColumn("diagnoses", _listed("diagnoses", per_encounter.schema["diagnoses"].dataType.simpleString()))
    )
    visit = ["encounter_id", "start_dts", "end_dts", "department_nm", "provider_nm", "diagnoses"]
    in_order = F.sort_array(F.collect_list(F.struct(F.col("start_dts").alias("_at"), *visit)))
    per_patient = visits.groupBy("patient_id").agg(
        F.transform(in_order, lambda v: F.struct(*[v[c].alias(c) for c in visit])).alias("visits")
    )
    numbers = patient_mrns.groupBy("patient_id").agg(F.sort_array(F.collect_list("patient_mrn_id")).alias("mrns"))
    codes = gender_codes.select(F.col("gender_code_id").alias("gender_cd"), "gender_title")
    return (
        patients.join(codes, "gender_cd", "left")
        .join(numbers, "patient_id", "left")
        .join(per_patient, "patient_id", "left")
        .select(
            "patient_id", "patient_nm", "dob", "gender_title",
            _listed("mrns", "array<bigint>"),
            _listed("visits", per_patient.schema["visits"].dataType.simpleString()),
        )
    )


def pseudonym(secret: str, kind: str, key: str) -> Column:
    """SHA-256 of ``<secret>:<kind>:<key>``, in hexadecimal.

    The secret travels inside a Python function: as an argument of Spark's own digest it
    would stand in query plans and event logs.
    """
    prefix = f"{secret}:{kind}:"

    @F.pandas_udf("string")
    def keyed_digest(numbers: pd.Series) -> pd.Series:
        return numbers.map(lambda n: hashlib.sha256(f"{prefix}{n}".encode()).hexdigest(), na_action="ignore")

    return keyed_digest(F.col(key).cast("string"))


def deidentified_encounters(encounters: DataFrame, patients: DataFrame, gender_codes: DataFrame, departments: DataFrame,
                            encounter_diagnoses: DataFrame, diagnoses: DataFrame, secret: str, as_of=None) -> DataFrame:
    """Valid encounters with their diagnoses, without names, original ids or dates.

    Ids become keyed digests, so extracts made with one ``secret`` can be joined and nobody without it can
    test a guessed id. Dates become days since the patient's first valid admission.
    """
    if not secret:
        raise ValueError("pseudonyms need a secret")
    valid = encounters.where(valid_encounter(as_of)).select("encounter_id", "patient_id", "department_id", "start_dts")
    first = valid.groupBy("patient_id").agg(F.min("start_dts").alias("first_dts"))
    codes = gender_codes.select(F.col("gender_code_id").alias("gender_cd"), "gender_title")
    people = patients.select("patient_id", "dob", "gender_cd").join(codes, "gender_cd", "left").drop("gender_cd")
    known = encounter_diagnoses.select("encounter_id", "diagnosis_id").distinct().join(
        diagnoses.select("diagnosis_id", "code"), "diagnosis_id"
    )
    in_order = F.sort_array(F.collect_list(F.struct("diagnosis_id", "code")))
    recorded = known.groupBy("encounter_id").agg(F.transform(in_order, lambda d: d["code"]).alias("diagnosis_codes"))
    return (
        valid.join(first.join(people, "patient_id", "left"), "patient_id")
        .join(departments.select("department_id", "department_nm"), "department_id", "left")
        .join(recorded, "encounter_id", "left")
        .select(
            pseudonym(secret, "encounter", "encounter_id").alias("encounter_key"),
            pseudonym(secret, "patient", "patient_id").alias("patient_key"),
            days_crossed("first_dts", "start_dts").alias("day_no"),
            F.when(F.col("dob").isNotNull(), F.least(years_crossed("dob", "start_dts"), F.lit(OLDEST_AGE).cast("long"))).alias("age"),
            "gender_title",
            "department_nm",
            _listed("diagnosis_codes", "array<string>"),
        )
    )
