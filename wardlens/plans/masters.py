"""One master record for each person registered more than once, and their records moved to it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.text import name_key
from wardlens.sources.store import TableStore


def persons(patients: DataFrame) -> DataFrame:
    """One row per person: the record with the smallest id, its ``n_records``, and the key they share.

    Records are one person when birth date and normal name agree; without a birth date each is a person alone.
    A missing gender is taken from the first record that has one.
    """
    alone = F.when(F.col("dob").isNull(), F.col("patient_id"))
    keyed = patients.select("*", name_key("patient_nm").alias("_name"), alone.alias("_alone"))
    first = F.min(F.struct("patient_id", "patient_nm", "dob")).alias("first")
    gender = F.min(F.when(F.col("gender_cd").isNotNull(), F.struct("patient_id", "gender_cd")))["gender_cd"]
    grouped = keyed.groupBy("_name", F.col("dob").alias("_dob"), "_alone").agg(
        first, gender.alias("gender_cd"), F.count(F.lit(1)).alias("n_records")
    )
    return grouped.select("first.*", "gender_cd", "n_records", "_name", "_dob", "_alone")


def master_ids(patients: DataFrame, people: DataFrame) -> DataFrame:
    """``(patient_id, master_id)`` for every record of ``patients``."""
    several = people.where("n_records > 1").select("_name", "_dob", F.col("patient_id").alias("master_id"))
    records = patients.select("patient_id", name_key("patient_nm").alias("_name"), F.col("dob").alias("_dob"))
    return records.join(several, ["_name", "_dob"], "left").select(
        "patient_id", F.coalesce("master_id", "patient_id").alias("master_id")
    )


def under_masters(rows: DataFrame, masters: DataFrame) -> DataFrame:
    """``rows`` with each ``patient_id`` that has another master id replaced by it."""
    moved = masters.where("patient_id != master_id")
    named = rows.join(moved, "patient_id", "left").withColumn("patient_id", F.coalesce("master_id", "patient_id"))
    return named.select(*rows.columns)


def merge_duplicate_patients(spark: SparkSession, patients: DataFrame, patient_mrns: DataFrame, encounters: DataFrame,
                             root: str) -> DataFrame:
    """Write master patients, the master id of every record, and encounters and record numbers under master ids.

    The store below ``root`` gets the tables ``master_patients``, ``patient_masters``, ``encounters`` and
    ``patient_mrns`` in one commit. Returns the master patients with the number of records, record
    numbers and encounters of each. Rows that name unknown patients keep their id.
    """
    store = TableStore(spark, root)
    change = store.change()
    people = persons(patients)
    change.replace("patient_masters", master_ids(patients, people), "patient_id")
    masters = change.read("patient_masters")
    change.replace("patient_mrns", under_masters(patient_mrns, masters), "patient_id")
    change.replace("encounters", under_masters(encounters, masters), "encounter_id")

    def counted(name: str, column: str) -> DataFrame:
        return change.read(name).groupBy("patient_id").agg(F.count(F.lit(1)).alias(column))

    result = (
        people.join(counted("patient_mrns", "n_mrns"), "patient_id", "left")
        .join(counted("encounters", "n_encounters"), "patient_id", "left")
        .select(
            "patient_id", "patient_nm", "dob", "gender_cd", "n_records",
            *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_mrns", "n_encounters")],
        )
    )
    change.replace("master_patients", result, "patient_id")
    change.commit()
    return store.read("master_patients")
