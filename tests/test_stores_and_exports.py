"""Jobs that keep stores or write exports: stops, later batches, row counts, order and secrecy."""

from __future__ import annotations

import datetime as dt
import os
import random
import re
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import AS_OF, as_multiset
from wardlens import jobs
from wardlens.operators import ordered
from wardlens.plans import episodes, history, reporting
from wardlens.plans.curation import curate_encounters, encounter_state_as_of
from wardlens.plans.exports import deidentified_encounters, patient_charts
from wardlens.sources.schemas import ENCOUNTERS, TABLE_SCHEMAS
from wardlens.sources.store import Change, TableStore
from wardlens.sources.tables import ClinicalTables


@pytest.fixture()
def fresh(scratch):
    return tempfile.mkdtemp(prefix="run-", dir=scratch)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def first_half(spark, small, scratch):
    """An earlier extract: half of the encounters and of the change feed, everything else whole."""
    folder = tempfile.mkdtemp(prefix="early-", dir=scratch)
    for name in TABLE_SCHEMAS:
        rows = spark.read.parquet(f"{small}/{name}.parquet")
        if name == "encounters":
            rows = rows.where("encounter_id % 2 = 0")
        if name == "encounter_updates":
            rows = rows.where("pmod(hash(updated_dts), 2) = 0")
        rows.write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_history_grows_to_that_of_one_run(spark, small, first_half, fresh, monkeypatch):
    monkeypatch.setattr(ordered, "HOT_ROWS", 3)
    jobs.encounter_version_periods(spark, first_half, store_dir=fresh)
    late = jobs.encounter_version_periods(spark, small, store_dir=fresh)
    commits = TableStore(spark, fresh).state()[0]
    again = jobs.encounter_version_periods(spark, small, store_dir=fresh)
    assert TableStore(spark, fresh).state()[0] == commits
    t = ClinicalTables(spark, small)
    whole = as_multiset(history.version_periods(history.encounter_versions(t.encounters, t.encounter_updates)).collect())
    assert as_multiset(late.collect()) == whole == as_multiset(again.collect())


def test_history_answers_for_now_and_for_any_moment(spark, small, fresh):
    t = ClinicalTables(spark, small)
    periods = jobs.encounter_version_periods(spark, small, store_dir=fresh)
    current = history.as_versions(periods.where("is_current"))
    assert as_multiset(current.collect()) == as_multiset(curate_encounters(t.encounters, t.encounter_updates).collect())
    at = "2010-06-01 00:00:00"
    held = periods.where(f"coalesce(valid_from <= '{at}', true) AND coalesce(valid_to > '{at}', true)")
    # Encounters that the feed brings only later have no period yet.
    then = encounter_state_as_of(t.encounters, t.encounter_updates, at)
    assert as_multiset(history.as_versions(held).collect()) == as_multiset(then.collect())


def test_a_stopped_refresh_leaves_the_store_as_it_was(spark, small, first_half, fresh, monkeypatch):
    before = as_multiset(jobs.refresh_reporting_store(spark, first_half, store_dir=fresh, as_of=AS_OF).collect())
    store, replace = TableStore(spark, fresh), Change.replace

    def stop(change, name, df, key):
        if name == "encounters_quarantine":
            raise KeyboardInterrupt
        replace(change, name, df, key)

    monkeypatch.setattr(Change, "replace", stop)
    with pytest.raises(KeyboardInterrupt):
        jobs.refresh_reporting_store(spark, small, store_dir=fresh, as_of=AS_OF)
    monkeypatch.undo()
    tables = map(store.read, ("encounters_current", "encounter_diagnoses", "departments", "providers"))
    assert as_multiset(reporting.provider_activity(*tables, AS_OF).collect()) == before

    after = jobs.refresh_reporting_store(spark, small, store_dir=fresh, as_of=AS_OF).collect()
    whole = jobs.refresh_reporting_store(spark, small, store_dir=f"{fresh}/new", as_of=AS_OF).collect()
    assert as_multiset(after) == as_multiset(whole) != before
    # An extract with fewer rows takes none away.
    jobs.refresh_reporting_store(spark, first_half, store_dir=fresh, as_of=AS_OF)
    current, invalid = store.read("encounters_current"), store.read("encounters_quarantine")
    t = ClinicalTables(spark, small)
    assert as_multiset(current.collect()) == as_multiset(curate_encounters(t.encounters, t.encounter_updates).collect())
    assert sum(r.n_encounters for r in whole) + invalid.count() == current.count()


@pytest.mark.parametrize("hot_rows", [5, 1_000_000])
def test_episodes_match_brute_force(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(ordered, "HOT_ROWS", hot_rows)
    rnd, start = random.Random(11), dt.datetime(2010, 1, 1)
    rows = []
    for i in range(600):
        # Made-up stays, some nested, some touching, a third of them of one patient.
        a = start + dt.timedelta(hours=6 * rnd.randint(0, 2000))
        b = a + dt.timedelta(hours=6 * rnd.choice([0, 0, 1, 2, 3, 40]))
        rows.append((i, 1 if i % 3 == 0 else rnd.randint(2, 30), rnd.randint(1, 3), rnd.choice([None, 1, 2]), a, b, 0))
    got = episodes.care_episodes(spark.createDataFrame(rows, ENCOUNTERS), AS_OF).collect()
    expected = []
    for patient in {r[1] for r in rows}:
        groups = [[r] for r in rows if r[1] == patient]
        merged = True
        while merged:
            merged = False
            for g in groups:
                near = [h for h in groups if h is not g and any(x[4] <= y[5] and y[4] <= x[5] for x in g for y in h)]
                if near:
                    for h in near:
                        g += h
                        groups.remove(h)
                    merged = True
                    break
        for g in groups:
            providers, departments = ({r[c] for r in g} - {None} for c in (2, 3))
            expected.append((patient, min(r[4] for r in g), max(r[5] for r in g), len(g), len(departments), len(providers)))
    assert as_multiset(got) == as_multiset(expected)


def test_all_rows_move_to_master_patients(spark, small, fresh):
    t, people = ClinicalTables(spark, small), jobs.merge_duplicate_patients(spark, small, store_dir=fresh).collect()
    store = TableStore(spark, fresh)
    masters = {r.patient_id: r.master_id for r in store.read("patient_masters").collect()}
    assert sum(r.n_records for r in people) == len(masters) == t.patients.count() > len(people)
    for name in ("encounters", "patient_mrns"):
        moved = [tuple(masters.get(v, v) if c == "patient_id" else v for c, v in r.asDict().items()) for r in t.table(name).collect()]
        assert as_multiset(store.read(name).collect()) == as_multiset(moved)


def test_masters_of_made_up_records(spark, fresh):
    born = dt.datetime(1980, 1, 1)
    rows = [(5, " ANNA  Öst", born, 2), (3, "anna öst ", born, None), (9, "Anna Öst", None, 1), (8, "Anna Öst", None, 1), (7, "anna ost", born, 4)]
    tables = {name: spark.createDataFrame([], schema) for name, schema in TABLE_SCHEMAS.items()}
    tables["patients"] = spark.createDataFrame(rows, TABLE_SCHEMAS["patients"])
    tables["patient_mrns"] = spark.createDataFrame([(1, 5), (2, 3), (3, 99)], TABLE_SCHEMAS["patient_mrns"])
    for name, df in tables.items():
        df.write.parquet(f"{fresh}/{name}.parquet")
    got = jobs.merge_duplicate_patients(spark, fresh, store_dir=f"{fresh}/store").drop("dob").collect()
    assert sorted(map(tuple, got)) == [
        (3, "anna öst ", 2, 2, 2, 0), (7, "anna ost", 4, 1, 0, 0), (8, "Anna Öst", 1, 1, 0, 0), (9, "Anna Öst", 1, 1, 0, 0),
    ]


def charts_by_hand(tables: ClinicalTables) -> dict[int, dict]:
    rows = {name: tables.table(name).collect() for name in TABLE_SCHEMAS if name != "encounter_updates"}
    look_up = {name: {r[0]: r for r in rows[name]} for name in ("departments", "providers", "diagnoses", "gender_codes")}

    def field(table, key, name):
        return look_up[table][key][name] if key in look_up[table] else None

    recorded, visits = {}, {}
    for r in rows["encounter_diagnoses"]:
        recorded.setdefault(r.encounter_id, set()).add(r.diagnosis_id)
    for r in rows["encounters"]:
        if r.deleted_ind not in (None, 1) and r.start_dts is not None and r.start_dts <= dt.datetime(2020, 1, 1):
            visits.setdefault(r.patient_id, []).append(r)
    return {
        p.patient_id: {
            "patient_id": p.patient_id, "patient_nm": p.patient_nm, "dob": p.dob,
            "gender_title": field("gender_codes", p.gender_cd, "gender_title"),
            "mrns": sorted(m.patient_mrn_id for m in rows["patient_mrns"] if m.patient_id == p.patient_id),
            "visits": [
                {
                    "encounter_id": v.encounter_id, "start_dts": v.start_dts, "end_dts": v.end_dts,
                    "department_nm": field("departments", v.department_id, "department_nm"),
                    "provider_nm": field("providers", v.provider_id, "provider_nm"),
                    "diagnoses": [
                        {"diagnosis_id": d, "code": field("diagnoses", d, "code"), "title": field("diagnoses", d, "title")}
                        for d in sorted(recorded.get(v.encounter_id, ()))
                    ],
                }
                for v in sorted(visits.get(p.patient_id, []), key=lambda v: (v.start_dts, v.encounter_id))
            ],
        }
        for p in rows["patients"]
    }


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_charts_match_brute_force(spark, data_root, fresh, folder):
    path = os.path.join(data_root, folder)
    got = {r.patient_id: r.asDict(recursive=True) for r in jobs.patient_chart_export(spark, path, store_dir=fresh, as_of=AS_OF).collect()}
    assert got == charts_by_hand(ClinicalTables(spark, path))


def test_charts_keep_repeated_rows_and_missing_ids(spark):
    # Made-up rows: a visit and a diagnosis that are stored twice, a diagnosis recorded twice, and missing ids.
    charts = patient_charts(
        spark.sql("SELECT 1L AS patient_id, 'A' AS patient_nm, TIMESTAMP_NTZ '1950-01-01' AS dob, NULL::bigint AS gender_cd"),
        spark.sql("SELECT 1L AS gender_code_id, 'F' AS gender_title"),
        spark.sql("SELECT 1L AS patient_mrn_id, NULL::bigint AS patient_id"),
        spark.sql("""SELECT n AS encounter_id, 1L AS patient_id, NULL::bigint AS provider_id, NULL::bigint AS department_id, 0 AS deleted_ind,
                     TIMESTAMP_NTZ '2011-01-01' AS start_dts, NULL::timestamp_ntz AS end_dts FROM VALUES (7L), (7L), (NULL) AS t(n)"""),
        spark.sql("SELECT 1L AS department_id, 'D' AS department_nm"),
        spark.sql("SELECT 1L AS provider_id, 'P' AS provider_nm"),
        spark.sql("SELECT * FROM VALUES (7L, 5L), (7L, 5L), (7L, 6L), (7L, NULL), (NULL, 5L) AS t(encounter_id, diagnosis_id)"),
        spark.sql("SELECT * FROM VALUES (5L, 'I10', 'x'), (5L, 'I10', 'x') AS t(diagnosis_id, code, title)"),
        AS_OF,
    )
    row = charts.collect()[0]
    recorded = [(None, None, None), (5, "I10", "x"), (5, "I10", "x"), (6, None, None)]
    assert row.mrns == []
    assert [(v.encounter_id, [tuple(d) for d in v.diagnoses]) for v in row.visits] == [(None, []), (7, recorded), (7, recorded)]


def test_charts_shuffle_recorded_diagnoses_once(spark, small):
    t = ClinicalTables(spark, small)
    charts = patient_charts(t.patients, t.gender_codes, t.patient_mrns, t.encounters, t.departments, t.providers,
                            t.encounter_diagnoses, t.diagnoses, AS_OF)
    plan = charts._jdf.queryExecution().executedPlan().toString()
    # One for the recorded diagnoses and one for the visits that they are joined to.
    assert len(re.findall(r"Exchange hashpartitioning\(encounter_id", plan)) == 2


def test_the_secret_stays_out_of_files_and_plans(spark, small, fresh, capsys):
    secret = "made-up-secret-7351"
    extract = jobs.deidentified_encounter_extract(spark, small, secret, store_dir=fresh, as_of=AS_OF)
    assert extract.columns == [
        "encounter_key", "patient_key", "day_no", "age", "gender_title", "department_nm", "diagnosis_codes",
    ]
    for folder, _, names in os.walk(fresh):
        for name in names:
            with open(os.path.join(folder, name), "rb") as f:
                assert secret.encode() not in f.read()
    t = ClinicalTables(spark, small)
    deidentified_encounters(
        t.encounters, t.patients, t.gender_codes, t.departments, t.encounter_diagnoses, t.diagnoses, secret, AS_OF
    ).explain("extended")
    plan = capsys.readouterr().out
    assert "keyed_digest" in plan and secret not in plan
    with pytest.raises(ValueError):
        jobs.deidentified_encounter_extract(spark, small, "", store_dir=fresh)
