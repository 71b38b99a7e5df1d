"""A tiny hand-made clinical database whose report results are worked out by hand.

All names and records are made up for the tests. The rows plant the awkward
cases: a NULL admission, a deleted visit, a future visit, discharges before
admission, a stay across midnight of a new year, tied admissions, a NULL
credential, an unknown gender code and a diagnosis entered by an unknown
provider.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from wardlens.sources.schemas import TABLE_SCHEMAS

AS_OF = "2020-01-01 00:00:00"


def _ts(text: str | None):
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


ROWS = {
    "patients": [
        (1, "Patient One", _ts("1954-04-29 00:00"), 1),
        (2, "Patient Two", _ts("1959-12-31 00:00"), 1),
        (3, "Patient Three", _ts("1960-02-29 00:00"), None),
        (4, "Patient Four", _ts("1961-01-13 00:00"), 2),
        (5, "Patient Five", _ts("1985-07-15 00:00"), 9),
        (6, "Patient Six", _ts("2019-01-01 00:00"), 2),
    ],
    "gender_codes": [(1, "Male"), (2, "Female"), (3, "Unknown")],
    "patient_mrns": [(1, 1), (2, 1), (3, 2), (4, 3), (5, 4), (6, 5)],
    "providers": [
        (1, "Provider One", "MD"),
        (2, "Provider Two", "MD"),
        (3, "Provider Three", "RN"),
        (4, "Provider Four", None),
        (5, "Provider Five", "MD"),
        (6, "Provider Six", "RN"),
    ],
    "departments": [
        (1, "Internal Medicine"), (2, "Cardiology"), (3, "Emergency"), (4, "Surgery"), (5, "Pediatrics"),
    ],
    "encounters": [
        (1, 1, 1, 1, "2004-06-01 08:00", "2004-06-03 10:30", 0),
        (2, 1, 5, 2, "2009-05-23 00:00", None, 0),
        (3, 1, 5, 4, "2010-12-31 23:59", "2011-01-01 00:01", 0),
        (4, 1, 3, 4, "2011-04-02 09:00", None, 0),
        (5, 2, 1, 1, "2005-01-01 00:00", None, 0),
        (6, 2, 5, 1, "2011-05-11 14:00", "2011-05-10 14:00", 0),
        (7, 2, 5, 2, "2011-12-31 09:00", "2011-12-31 17:00", 0),
        (8, 2, 2, 3, "2012-03-01 10:00", "2012-02-28 10:00", 0),
        (9, 3, 5, 1, "2007-07-07 07:00", None, 0),
        (10, 3, 5, 2, "2007-07-07 07:00", None, 0),
        (11, 3, 3, 3, None, None, 0),
        (12, 3, 1, 1, "2006-02-02 12:00", None, 1),
        (13, 4, 5, 1, "1999-09-09 09:00", None, 0),
        (14, 4, 5, 2, "2003-03-03 15:00", None, 0),
        (15, 4, 5, 3, "2008-08-08 08:00", None, 0),
        (16, 4, 4, 4, "2013-01-15 11:00", None, 0),
        (17, 5, 5, 1, "2010-10-10 10:00", None, 0),
        (18, 2, 4, 2, "2099-01-01 00:00", None, 0),
        (19, 5, 5, 3, "2014-04-04 16:00", None, 0),
        (20, 5, 2, 4, "2006-06-06 06:00", None, 0),
    ],
    "diagnoses": [
        (1, "D1", "Hypertension"), (2, "D2", "Shortness of breath"), (3, "D3", "Chest pain"),
        (4, "D4", "Hyperlipidemia"), (5, "D5", "Asthma"),
    ],
    "encounter_diagnoses": [
        (1, 1, 1, 1), (2, 1, 1, None), (3, 2, 2, 5), (4, 6, 3, 5),
        (5, 12, 1, 1), (6, 11, 4, 3), (7, 13, 1, 10), (8, 16, 3, None),
    ],
    "encounter_updates": [],
}


def _encounter_row(r):
    return (*r[:4], _ts(r[4]), _ts(r[5]), r[6])


def micro_tables(spark: SparkSession) -> dict[str, DataFrame]:
    out = {}
    for name, schema in TABLE_SCHEMAS.items():
        rows = ROWS[name]
        if name == "encounters":
            rows = [_encounter_row(r) for r in rows]
        out[name] = spark.createDataFrame(rows, schema)
    return out


def write_micro_tables(spark: SparkSession, folder: str) -> str:
    """Write the tables as Parquet under ``folder``, laid out like an extract."""
    for name, df in micro_tables(spark).items():
        df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    return folder
