"""Column rules on small made-up rows: date boundaries, validity, text matching, staging."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from wardlens.functions.dates import days_crossed, hours_crossed, parse_day, years_crossed
from wardlens.functions.labels import admission_period
from wardlens.functions.text import contains_ignoring_case, equals_loosely, length_without_trailing_spaces, name_key
from wardlens.functions.validity import is_valid_encounter, valid_encounter
from wardlens.plans.patients import patient_ages
from wardlens.sources.staging import staged_table


def _ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def test_differences_count_boundaries(spark):
    df = spark.createDataFrame(
        [(_ts("2010-12-31 23:59"), _ts("2011-01-01 00:01")), (_ts("2011-05-11 14:00"), _ts("2011-05-10 14:00")),
         (None, _ts("2011-01-01 00:00"))],
        "a timestamp_ntz, b timestamp_ntz",
    )
    got = df.select(days_crossed("a", "b"), hours_crossed("a", "b"), years_crossed("a", "b")).collect()
    assert [tuple(r) for r in got] == [(1, 1, 1), (-1, -24, 0), (None, None, None)]


def test_age_truncates_toward_zero_for_future_births(spark):
    # A birth date after the cut-off gives negative ages by the same formulas.
    patients = spark.createDataFrame(
        [(1, "Made Up", _ts("2030-01-01 00:00"), 1)], "patient_id long, patient_nm string, dob timestamp_ntz, gender_cd long"
    )
    r = patient_ages(patients, "2020-01-01 00:00:00").first()
    hours = -(3653 * 24)
    assert r.age_by_year == -10
    assert r.age_truncated == int(hours / 8766)
    assert r.age_by_day == -11
    assert r.age_rounded == -10


def test_null_deletion_flag_is_not_valid(spark):
    df = spark.createDataFrame(
        [(0, _ts("2010-01-01 00:00")), (None, _ts("2010-01-01 00:00")), (2, _ts("2010-01-01 00:00")),
         (1, _ts("2010-01-01 00:00")), (0, None), (0, _ts("2030-01-01 00:00"))],
        "deleted_ind int, start_dts timestamp_ntz",
    )
    flags = [r[0] for r in df.select(is_valid_encounter("2020-01-01 00:00:00")).collect()]
    assert flags == [True, False, True, False, False, False]
    assert df.where(valid_encounter("2020-01-01 00:00:00")).count() == 2


def test_loose_title_matching(spark):
    df = spark.createDataFrame([("RN",), ("rn",), ("RN ",), (" RN",), ("R.N.",), (None,)], "t string")
    assert [r[0] for r in df.select(equals_loosely("t", "RN")).collect()] == [True, True, True, False, False, None]
    titles = spark.createDataFrame([("Hypertension",), ("HYPERLIPIDEMIA",), ("Asthma",)], "t string")
    assert titles.where(contains_ignoring_case("t", "hyper")).count() == 2
    assert titles.select(length_without_trailing_spaces(F.lit("ab  "))).first()[0] == 2


def test_name_key_normalises_spacing_and_case(spark):
    df = spark.createDataFrame([("  Ana   María  LÓPEZ ",)], "n string")
    assert df.select(name_key("n")).first()[0] == "ana maría lópez"


def test_day_literals_and_periods(spark):
    assert parse_day("12/31/2011") == dt.datetime(2011, 12, 31)
    assert parse_day("2011-12-31") == dt.datetime(2011, 12, 31)
    df = spark.createDataFrame([(_ts("2004-12-31 23:59"),), (_ts("2005-01-01 00:00"),), (_ts("2011-01-01 00:00"),)],
                               "start_dts timestamp_ntz")
    assert [r[0] for r in df.select(admission_period()).collect()] == ["1:Before 2005", "2:2005-2010", "3:After 2010"]


def test_staged_table_is_a_snapshot(spark, scratch):
    path = os.path.join(scratch, "staging_input")
    spark.range(5).write.mode("overwrite").parquet(path)
    with staged_table(spark, spark.read.parquet(path), "staged_numbers") as staged:
        total = staged.agg(F.sum("id"))
        spark.range(100).write.mode("overwrite").parquet(path)
        assert total.first()[0] == 10
    assert "staged_numbers" not in [t.name for t in spark.catalog.listTables()]
