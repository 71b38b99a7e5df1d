"""The clinical reports on the hand-made micro database, against results worked out by hand."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.micro import AS_OF, write_micro_tables
from wardlens import jobs


@pytest.fixture(scope="module")
def micro(spark, scratch) -> str:
    return write_micro_tables(spark, os.path.join(scratch, "micro"))


def rows(df):
    return [tuple(r) for r in df.collect()]


def ts(text):
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def test_counts_and_lookups(spark, micro):
    assert rows(jobs.department_count(spark, micro)) == [(5,)]
    assert rows(jobs.patient_encounter_count(spark, micro)) == [(4,)]
    assert rows(jobs.patient_encounter_count(spark, micro, patient_id=99)) == [(0,)]
    assert sorted(r[0] for r in rows(jobs.patient_open_encounters(spark, micro))) == [2, 4]


def test_provider_counts_busiest_first(spark, micro):
    got = rows(jobs.provider_encounter_counts(spark, micro))
    assert got[0] == (11, 5)
    assert sorted(got) == sorted([(11, 5), (3, 1), (2, 2), (2, 3), (2, 4)])
    counts = [n for n, _ in got]
    assert counts == sorted(counts, reverse=True)


def test_first_encounters_keep_null_start_first(spark, micro):
    got = rows(jobs.first_encounters(spark, micro))
    assert [r[0] for r in got] == [3, 4, 1, 2, 5]
    assert got[0][2] is None and got[1][2] == ts("1999-09-09 09:00")
    assert {r[3] for r in got} == {1}


def test_provider_workload_ranking_keeps_zeros(spark, micro):
    got = rows(jobs.provider_workload_ranking(spark, micro, as_of=AS_OF))
    assert sorted(got, key=lambda r: (r[2], str(r[0]))) == sorted([
        ("Provider Five,MD", 11, 1), ("Provider One,MD", 2, 2), ("Provider Two,MD", 2, 2),
        ("Provider Three,RN", 1, 3), (None, 1, 3), ("Provider Six,RN", 0, 4),
    ], key=lambda r: (r[2], str(r[0])))
    assert [r[2] for r in got] == sorted(r[2] for r in got)


def test_diagnosis_cohort(spark, micro):
    got = set(rows(jobs.diagnosis_cohort(spark, micro, as_of=AS_OF)))
    assert got == {("Patient One", ts("2004-06-01 08:00"), "Provider One"),
                   ("Patient Four", ts("1999-09-09 09:00"), "Provider Five")}


def test_diagnosis_count_forms_differ(spark, micro):
    all_rows = dict((c, n) for c, _, n in rows(jobs.diagnosis_counts_all(spark, micro)))
    valid = dict((c, n) for c, _, n in rows(jobs.diagnosis_counts_valid(spark, micro, as_of=AS_OF)))
    assert all_rows == {"D1": 4, "D3": 2, "D2": 1, "D4": 1, "D5": 0}
    assert valid == {"D1": 3, "D3": 2, "D2": 1, "D4": 0, "D5": 0}
    unused = sorted(c for c, _, n in rows(jobs.unused_diagnoses(spark, micro, as_of=AS_OF)))
    assert unused == ["D4", "D5"]


def test_patient_ages(spark, micro):
    got = {r[0]: (r[2], r[3], r[5], r[6]) for r in rows(jobs.patient_ages(spark, micro, as_of=AS_OF))}
    assert got["Patient One"] == (66, 65, 66, 65)
    assert got["Patient Six"] == (1, 0, 1, 0)


def test_department_encounters_order(spark, micro):
    got = rows(jobs.department_encounters(spark, micro, as_of=AS_OF))
    assert [r[1] for r in got] == [13, 9, 17, 6, 1, 5]


def test_encounters_by_title_forms_agree(spark, micro):
    a = rows(jobs.encounters_by_title(spark, micro, as_of=AS_OF))
    b = rows(jobs.encounters_by_title_grouped(spark, micro, as_of=AS_OF))
    assert a == b == [(4, "Provider Three,RN")]


def test_shared_patient_forms_differ(spark, micro):
    valid = dict(rows(jobs.shared_patients_valid(spark, micro, as_of=AS_OF)))
    undeleted = dict(rows(jobs.shared_patients_undeleted(spark, micro)))
    assert valid == {"Provider Five": 3, "Provider Two": 1, "Provider Three": 1}
    assert undeleted == {"Provider Five": 3, "Provider Three": 2, "Provider Two": 1, "Provider Four": 1}


def test_providers_per_patient(spark, micro):
    got = {r[0]: r[2] for r in rows(jobs.providers_per_patient(spark, micro, as_of=AS_OF))}
    assert got == {1: 3, 2: 3, 4: 2, 5: 2, 3: 1}


def test_admission_periods(spark, micro):
    got = {r[0]: (r[1], r[2]) for r in rows(jobs.admission_periods(spark, micro, as_of=AS_OF))}
    assert got == {"1:Before 2005": (3, 2), "2:2005-2010": (8, 5), "3:After 2010": (6, 4)}


def test_discharge_forms(spark, micro):
    assert len(rows(jobs.missing_discharge(spark, micro))) == 15
    assert sorted(r[0] for r in rows(jobs.discharged_outside_year(spark, micro))) == [1, 8]
    assert sorted(r[0] for r in rows(jobs.discharged_outside_range(spark, micro))) == [1, 7, 8]


def test_duration_labels(spark, micro):
    got = {r[0]: r[3] for r in rows(jobs.encounter_durations(spark, micro, as_of=AS_OF))}
    assert got[1] == "50 hours" and got[3] == "1 hours" and got[7] == "8 hours"
    assert got[6] == "-24 hours: Not possible!" and got[8] == "-48 hours: Not possible!"
    assert got[18] == "Future start date: Not possible!"
    assert sum(1 for v in got.values() if v == "UNKNOWN") == 14


def test_entered_by_text_order(spark, micro):
    got = [r[3] for r in rows(jobs.diagnosis_entered_by(spark, micro))]
    assert got == ["?", "?", "5", "5", "3", "10", "1", "1"]


def test_department_admission_ranking(spark, micro):
    got = rows(jobs.department_admission_ranking(spark, micro, as_of=AS_OF))
    assert got == [("Internal Medicine", 4, 1), ("Surgery", 3, 2), ("Cardiology", 2, 3), ("Emergency", 1, 4)]


def test_latest_and_staged_agree(spark, micro):
    latest = sorted(rows(jobs.latest_encounter_per_patient(spark, micro)), key=str)
    staged = sorted(rows(jobs.latest_encounter_staged(spark, micro)), key=str)
    assert latest == staged
    assert "ranked_encounters" not in [t.name for t in spark.catalog.listTables()]
    # Patient 3 has two visits at the same latest time: both are kept.
    assert sum(1 for r in latest if r[0] == 3) == 2


def test_row_numbers_have_no_gaps(spark, micro):
    got = rows(jobs.encounter_row_numbers(spark, micro))
    by_patient = {}
    for enc_id, patient, _, n in got:
        by_patient.setdefault(patient, []).append(n)
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in by_patient.values())
    assert {r[0]: r[3] for r in got}[11] == 1


def test_gender_join_forms(spark, micro):
    inner = rows(jobs.patient_gender_inner(spark, micro))
    left = rows(jobs.patient_gender_left(spark, micro))
    right = rows(jobs.patient_gender_right(spark, micro))
    full = rows(jobs.patient_gender_full(spark, micro))
    assert len(inner) == 4 and len(left) == 6
    assert [r for r in right if r[0] is None] == [(None, None, None, None, "Unknown")]
    assert len(right) == 5 and len(full) == 7


def test_results_do_not_depend_on_the_session_time_zone(spark, micro):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        ages = {r[0]: (r[2], r[3], r[5], r[6]) for r in rows(jobs.patient_ages(spark, micro, as_of=AS_OF))}
        durations = {r[0]: r[3] for r in rows(jobs.encounter_durations(spark, micro, as_of=AS_OF))}
        on_day = sorted(r[0] for r in rows(jobs.encounters_on_day(spark, micro)))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert ages["Patient One"] == (66, 65, 66, 65)
    assert durations[3] == "1 hours" and durations[6] == "-24 hours: Not possible!"
    assert on_day == [4]


def test_mrn_preview_returns_distinct_rows_up_to_n(spark, micro):
    three = rows(jobs.mrn_preview(spark, micro))
    assert len(three) == 3 and len(set(three)) == 3
    assert len(rows(jobs.mrn_preview(spark, micro, n=100))) == 6
