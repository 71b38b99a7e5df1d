"""Bad-record detection: defect tags, quarantine, dangling references and missing values."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.labels import DEFECTS, defect_list, defect_tests
from wardlens.functions.validity import is_valid_encounter
from wardlens.operators.joins import presence_flag
from wardlens.sources.schemas import ENCOUNTER_COLUMNS
from wardlens.sources.tables import ClinicalTables


def tag_encounter_defects(encounters: DataFrame, patients: DataFrame, providers: DataFrame,
                          departments: DataFrame, as_of=None, keep_flags: bool = False) -> DataFrame:
    """Every encounter with ``is_valid``, its comma-joined ``defects`` and, optionally, one flag per defect.

    References are tested with left joins against the distinct keys of the
    referred tables; the lookups that are proven small are broadcast.
    """
    flagged = (
        encounters.select(*ENCOUNTER_COLUMNS)
        .join(presence_flag(patients, "patient_id", "has_patient"), "patient_id", "left")
        .join(presence_flag(providers, "provider_id", "has_provider"), "provider_id", "left")
        .join(presence_flag(departments, "department_id", "has_department"),
              "department_id", "left")
    )
    tests = defect_tests(as_of)
    flags = [tests[d].alias(d) for d in DEFECTS] if keep_flags else []
    return flagged.select(
        *ENCOUNTER_COLUMNS,
        is_valid_encounter(as_of).alias("is_valid"),
        defect_list(tests).alias("defects"),
        *flags,
    )


def triage_encounters(tagged: DataFrame) -> DataFrame:
    """Tagged encounters with their destination: ``clean`` when valid, else ``quarantine``."""
    return tagged.withColumn(
        "destination", F.when(F.col("is_valid"), F.lit("clean")).otherwise(F.lit("quarantine"))
    )


def encounter_defect_summary(encounters: DataFrame, patients: DataFrame, providers: DataFrame,
                             departments: DataFrame, as_of=None) -> DataFrame:
    """Encounters per defect (all ten, zeros kept) plus ``invalid``, with their share of all encounters."""
    tagged = tag_encounter_defects(encounters, patients, providers, departments, as_of, keep_flags=True)
    names = DEFECTS + ["invalid"]
    counted = tagged.withColumn("invalid", ~F.col("is_valid")).agg(
        F.count(F.lit(1)).alias("_total"), *[F.sum(F.col(n).cast("long")).alias(n) for n in names]
    )
    total = F.col("_total")
    rows = F.array(*[
        F.struct(
            F.lit(n).alias("defect"),
            F.coalesce(F.col(n), F.lit(0)).cast("long").alias("n_encounters"),
            F.when(total > 0, F.coalesce(F.col(n), F.lit(0)) / total).otherwise(F.lit(0.0))
            .cast("double").alias("share"),
        )
        for n in names
    ])
    return counted.select(F.inline(rows))


# Every reference of the clinical model: (label, referring table, column, referred table, key).
REFERENCES = [
    ("encounters.patient_id", "encounters", "patient_id", "patients", "patient_id"),
    ("encounters.provider_id", "encounters", "provider_id", "providers", "provider_id"),
    ("encounters.department_id", "encounters", "department_id", "departments", "department_id"),
    ("patient_mrns.patient_id", "patient_mrns", "patient_id", "patients", "patient_id"),
    ("patients.gender_cd", "patients", "gender_cd", "gender_codes", "gender_code_id"),
    ("encounter_diagnoses.encounter_id", "encounter_diagnoses", "encounter_id", "encounters", "encounter_id"),
    ("encounter_diagnoses.diagnosis_id", "encounter_diagnoses", "diagnosis_id", "diagnoses", "diagnosis_id"),
    ("encounter_diagnoses.entered_by_provider_id", "encounter_diagnoses", "entered_by_provider_id",
     "providers", "provider_id"),
]


def reference_orphans(referring: DataFrame, column: str, referred: DataFrame, key: str,
                      label: str, to_table: str) -> DataFrame:
    """One row: rows, NULL ids, rows with a dangling id and distinct dangling ids.

    The referring ids are counted first, so a hot id is one row before the
    join; the referred keys are then looked up once per distinct id.
    """
    ids = referring.groupBy(F.col(column).alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    keys = presence_flag(referred.select(F.col(key).alias("_id")), "_id", "_hit")
    looked = ids.join(keys, "_id", "left")
    dangling = F.col("_id").isNotNull() & F.col("_hit").isNull()
    return looked.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("n_null"),
        F.coalesce(F.sum(F.when(dangling, F.col("_n"))), F.lit(0)).cast("long").alias("n_orphan"),
        F.count(F.when(dangling, F.lit(1))).alias("n_orphan_ids"),
    ).select(F.lit(label).alias("from_column"), F.lit(to_table).alias("to_table"), "*")


def orphan_reference_check(tables: ClinicalTables) -> DataFrame:
    """Dangling references for each of the eight references of the clinical model."""
    parts = [
        reference_orphans(tables.table(src), col, tables.table(dst), key, label, dst)
        for label, src, col, dst, key in REFERENCES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column of ``df``: rows, NULLs, NULL share and exact distinct non-NULL values.

    Each column is counted by itself, value by value. Rows are first dealt out by all their
    columns, so that a task holds the values of a small part of the table, however large its
    files are, and a frequent value is spread over all tasks.
    """
    dealt = df.repartition(*df.columns)
    rows, nulls = (F.coalesce(F.col(c), F.lit(0)).cast("long") for c in ("_rows", "_nulls"))
    parts = [
        dealt.groupBy(F.col(c).alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(
            F.sum("_n").alias("_rows"),
            F.sum(F.when(F.col("_value").isNull(), F.col("_n"))).alias("_nulls"),
            F.count("_value").alias("_distinct"),
        )
        .select(
            F.lit(table_name).alias("table_name"),
            F.lit(c).alias("column_name"),
            rows.alias("n_rows"),
            nulls.alias("n_null"),
            F.when(rows > 0, nulls / rows).otherwise(F.lit(0.0)).alias("null_share"),
            F.col("_distinct").alias("n_distinct"),
        )
        for c in df.columns
    ]
    return reduce(DataFrame.unionByName, parts)


def clinical_null_profile(tables: ClinicalTables, names) -> DataFrame:
    """Missing-value profile of every column of the named tables."""
    parts = [column_null_profile(tables.table(n), n) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
