"""Declared schemas of the clinical tables.

Every table is read against one of these. Column names and types must match
exactly; nullability is not enforced because Parquet writers disagree on it.
"""

from __future__ import annotations

from pyspark.sql import types as T

_LONG = T.LongType()
_INT = T.IntegerType()
_STR = T.StringType()
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


GENDER_CODES = _schema(("gender_code_id", _LONG), ("gender_title", _STR))

DEPARTMENTS = _schema(("department_id", _LONG), ("department_nm", _STR))

DIAGNOSES = _schema(("diagnosis_id", _LONG), ("code", _STR), ("title", _STR))

PROVIDERS = _schema(("provider_id", _LONG), ("provider_nm", _STR), ("title", _STR))

PATIENTS = _schema(
    ("patient_id", _LONG), ("patient_nm", _STR), ("dob", _TS), ("gender_cd", _LONG)
)

PATIENT_MRNS = _schema(("patient_mrn_id", _LONG), ("patient_id", _LONG))

ENCOUNTERS = _schema(
    ("encounter_id", _LONG),
    ("patient_id", _LONG),
    ("provider_id", _LONG),
    ("department_id", _LONG),
    ("start_dts", _TS),
    ("end_dts", _TS),
    ("deleted_ind", _INT),
)

ENCOUNTER_UPDATES = T.StructType(ENCOUNTERS.fields + [T.StructField("updated_dts", _TS, True)])

ENCOUNTER_DIAGNOSES = _schema(
    ("encounter_diagnoses_id", _LONG),
    ("encounter_id", _LONG),
    ("diagnosis_id", _LONG),
    ("entered_by_provider_id", _LONG),
)

# The nine raw tables, in load order: reference tables first, facts last.
TABLE_SCHEMAS: dict[str, T.StructType] = {
    "gender_codes": GENDER_CODES,
    "departments": DEPARTMENTS,
    "diagnoses": DIAGNOSES,
    "providers": PROVIDERS,
    "patients": PATIENTS,
    "patient_mrns": PATIENT_MRNS,
    "encounters": ENCOUNTERS,
    "encounter_updates": ENCOUNTER_UPDATES,
    "encounter_diagnoses": ENCOUNTER_DIAGNOSES,
}

ENCOUNTER_COLUMNS = [f.name for f in ENCOUNTERS.fields]
CURRENT_ENCOUNTER_COLUMNS = [f.name for f in ENCOUNTER_UPDATES.fields]
