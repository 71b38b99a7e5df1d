"""Writing jobs: schema checks, reruns, quarantine, resumable suite and restartable streams."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.conftest import AS_OF, as_multiset, at_cut_off, duck_for
from tests.micro import micro_tables
from wardlens import jobs
from wardlens.functions.validity import valid_encounter
from wardlens.plans import suite
from wardlens.plans.curation import curate_encounters, write_current_encounters
from wardlens.plans.encounters import department_daily_census, length_of_stay_percentiles, readmission_rates
from wardlens.plans.sql import reference_sql
from wardlens.sources.schemas import ENCOUNTER_UPDATES
from wardlens.sources.tables import ClinicalTables, SchemaMismatchError
from wardlens.sources.cut_off import fixed_cut_off
from wardlens.sources.workdir import shared_folder
from wardlens.streaming import feed


@pytest.fixture()
def fresh(scratch):
    return tempfile.mkdtemp(prefix="run-", dir=scratch)


@pytest.fixture(scope="module")
def small(data_root):
    return os.path.join(data_root, "sf0.001")


def test_schema_mismatch_fails_before_writing(spark, fresh):
    bad = os.path.join(fresh, "tables")
    tables = micro_tables(spark)
    tables["providers"] = tables["providers"].withColumn("provider_id", F.col("provider_id").cast("int"))
    for name, df in tables.items():
        df.write.parquet(f"{bad}/{name}.parquet")
    store = os.path.join(fresh, "store")
    with pytest.raises(SchemaMismatchError):
        jobs.load_clinical_tables(spark, bad, store_dir=store)
    assert not os.path.exists(store)


def test_load_rerun_replaces(spark, small, fresh):
    first = as_multiset(jobs.load_clinical_tables(spark, small, store_dir=fresh).collect())
    second = as_multiset(jobs.load_clinical_tables(spark, small, store_dir=fresh).collect())
    assert first == second
    # Jobs read the store like any folder of tables.
    assert as_multiset(jobs.department_count(spark, fresh).collect()) == as_multiset(
        jobs.department_count(spark, small).collect())


def test_quarantine_puts_each_encounter_in_one_place(spark, small, fresh):
    tagged = at_cut_off(jobs.quarantine_bad_encounters)(spark, small, store_dir=fresh)
    clean = spark.read.parquet(f"{fresh}/encounter_triage/destination=clean")
    held = spark.read.parquet(f"{fresh}/encounter_triage/destination=quarantine")
    total = spark.read.parquet(f"{small}/encounters.parquet").count()
    assert clean.count() + held.count() == total == tagged.count()
    assert clean.join(held, "encounter_id").count() == 0
    assert clean.where(~F.col("is_valid")).count() == 0
    assert held.where(F.col("defects") == "").count() == 0


def test_curate_rerun_and_later_batch(spark, small, fresh):
    t = ClinicalTables(spark, small)
    root = f"{fresh}/current"
    updates = t.encounter_updates
    early = updates.where(F.col("updated_dts") < "2010-01-01")
    late = updates.where(F.col("updated_dts") >= "2010-01-01")
    write_current_encounters(spark, t.encounters, early, root)
    merged = write_current_encounters(spark, t.encounters, late, root)
    again = write_current_encounters(spark, t.encounters, late, root)
    expected = as_multiset(curate_encounters(t.encounters, updates).collect())
    assert as_multiset(merged.collect()) == expected
    assert as_multiset(again.collect()) == expected


def _split_feed(spark, small, folder, parts):
    """Write the change feed as several files, in arrival order, to stream from."""
    feed_rows = spark.read.parquet(f"{small}/encounter_updates.parquet").withColumn(
        "_part", (F.monotonically_increasing_id() % parts)
    )
    paths = []
    for i in range(parts):
        path = f"{folder}/part{i}"
        feed_rows.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _deliver(part: str, source: str, prefix: str) -> None:
    """Copy one written part's data files into the folder the stream watches."""
    for f in sorted(os.listdir(part)):
        if f.endswith(".parquet"):
            shutil.copy(f"{part}/{f}", f"{source}/{prefix}-{f}")


def test_stream_restart_gives_the_same_table(spark, small, fresh):
    t = ClinicalTables(spark, small)
    staged = _split_feed(spark, small, f"{fresh}/staged", 3)
    source = f"{fresh}/feed"
    os.makedirs(source)
    root = f"{fresh}/table"
    # First run sees only the first file; the rest arrive after a stop.
    _deliver(staged[0], source, "a")
    feed.stream_current_encounters(spark, t.encounters, source, root)
    for k, path in enumerate(staged[1:]):
        _deliver(path, source, f"b{k}")
    result = feed.stream_current_encounters(spark, t.encounters, source, root)
    expected = duck_for(small).execute(reference_sql("current_encounters")).fetchall()
    assert as_multiset(result.collect()) == as_multiset(expected)


def test_suite_resumes_and_keeps_done_results(spark, small, fresh):
    tables = ClinicalTables(spark, small)
    first = ["q01_department_count", "q04_provider_encounter_counts"]
    for name in first:
        suite.run_analysis(spark, tables, fresh, name, AS_OF)
    stamp = os.path.getmtime(f"{fresh}/q04_provider_encounter_counts")
    result = {r.analysis: r.n_rows for r in at_cut_off(jobs.clinical_report_suite)(spark, small, out_dir=fresh).collect()}
    assert set(result) == set(suite.ANALYSES)
    assert os.path.getmtime(f"{fresh}/q04_provider_encounter_counts") == stamp
    assert result["q01_department_count"] == 1
    n = suite.read_result(spark, fresh, "q16_encounter_durations").count()
    assert n == result["q16_encounter_durations"] == spark.read.parquet(f"{small}/encounters.parquet").count()


def test_suite_counts_rows_while_writing(spark, small, fresh):
    tables = ClinicalTables(spark, small)
    unknown = tables.encounters.where("end_dts IS NULL").count()
    spark.sparkContext.setJobGroup(fresh, "one analysis")
    suite.run_analysis(spark, tables, fresh, "q15a_missing_discharge", AS_OF)
    # One job writes the result and one its record; nothing is read back.
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup(fresh)) == 2
    assert suite.completed(spark, fresh, AS_OF) == {"q15a_missing_discharge": unknown}


def test_suite_counts_results_without_rows(spark, small, fresh):
    tables = ClinicalTables(spark, small)
    tables._cache["encounters"] = tables.encounters.where("encounter_id IS NULL")
    for name in ("q04_provider_encounter_counts", "q15a_missing_discharge"):
        suite.run_analysis(spark, tables, fresh, name, AS_OF)
        assert suite.completed(spark, fresh, AS_OF)[name] == suite.read_result(spark, fresh, name).count() == 0


def test_suite_computes_shared_parts_once(spark, small):
    tables = ClinicalTables(spark, small)

    def plans():
        return {name: suite.ANALYSES[name](tables, AS_OF)._jdf.queryExecution().executedPlan().toString()
                for users in suite.SHARED for name in users}

    with suite.shared_results(tables, AS_OF, list(suite.ANALYSES)):
        assert all("InMemoryTableScan" in plan for plan in plans().values())
    assert not any("InMemoryTableScan" in plan for plan in plans().values())
    with suite.shared_results(tables, AS_OF, ["q08c_unused_diagnoses"]):
        assert not any("InMemoryTableScan" in plan for plan in plans().values())


def test_suite_results_equal_their_analyses_with_missing_and_repeated_ids(spark, small, fresh, monkeypatch):
    # Made-up oddities: rows that come twice, and rows without their ids.
    tables = ClinicalTables(spark, small)
    for name, key in (("encounter_diagnoses", "diagnosis_id"), ("encounters", "patient_id"), ("diagnoses", "diagnosis_id")):
        some = tables.table(name).where(F.col(key) % 7 == 1)
        without = some.withColumn(key, F.lit(None).cast("long"))
        tables._cache[name] = tables.table(name).unionByName(some).unionByName(without)
    names = [name for users in suite.SHARED for name in users]
    expected = {name: as_multiset(suite.ANALYSES[name](tables, AS_OF).collect()) for name in names}
    monkeypatch.setattr(suite, "ANALYSES", {name: suite.ANALYSES[name] for name in names})
    suite.clinical_report_suite(spark, tables, fresh, AS_OF)
    assert {name: as_multiset(suite.read_result(spark, fresh, name).collect()) for name in names} == expected


def test_feed_schema_is_declared():
    assert [f.name for f in ENCOUNTER_UPDATES.fields][-1] == "updated_dts"


@pytest.mark.parametrize("job,key", [("approx_patients_per_provider", "provider_id"),
                                     ("approx_diagnosis_patient_counts", "diagnosis_id")])
def test_approximate_counts_within_bounds(spark, data_root, job, key):
    path = os.path.join(data_root, "sf0.01")
    approx = {r[0]: r[1] for r in at_cut_off(getattr(jobs, job))(spark, path).collect()}
    con = duck_for(path)
    valid = "deleted_ind <> 1 AND start_dts IS NOT NULL AND start_dts <= TIMESTAMP '2020-01-01 00:00:00'"
    if key == "provider_id":
        sql = f"SELECT provider_id, count(DISTINCT patient_id) FROM encounters WHERE {valid} " \
              "AND provider_id IS NOT NULL GROUP BY 1"
    else:
        sql = f"SELECT ed.diagnosis_id, count(DISTINCT e.patient_id) FROM encounter_diagnoses ed " \
              f"JOIN encounters e ON e.encounter_id = ed.encounter_id WHERE {valid} GROUP BY 1"
    exact = dict(con.execute(sql).fetchall())
    assert set(approx) == set(exact)
    errors = [abs(approx[k] - exact[k]) / exact[k] for k in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_default_folders_are_keyed_by_inputs(spark):
    a = jobs.work_dir(spark, "reports", "/data/a", "2020-01-01 00:00:00")
    b = jobs.work_dir(spark, "reports", "/data/b", "2020-01-01 00:00:00")
    c = jobs.work_dir(spark, "reports", "/data/a", "2021-01-01 00:00:00")
    assert len({a, b, c}) == 3
    assert a == jobs.work_dir(spark, "reports", "/data/a", "2020-01-01 00:00:00")
    assert a.startswith(shared_folder(spark))


def test_stay_percentiles_within_rank_error(spark, data_root):
    path = os.path.join(data_root, "sf0.01")
    got = {r.department_id: r for r in at_cut_off(jobs.length_of_stay_percentiles)(spark, path).collect()}
    valid = "deleted_ind <> 1 AND start_dts IS NOT NULL AND start_dts <= TIMESTAMP '2020-01-01 00:00:00'"
    hours = "date_diff('day', CAST(start_dts AS DATE), CAST(end_dts AS DATE)) * 24 + hour(end_dts) - hour(start_dts)"
    rows = duck_for(path).execute(
        f"SELECT department_id, {hours} FROM encounters WHERE {valid} AND end_dts >= start_dts "
        "AND end_dts <= TIMESTAMP '2020-01-01 00:00:00'").fetchall()
    by_dept = {}
    for d, h in rows:
        by_dept.setdefault(d, []).append(h)
    assert set(got) == set(by_dept)
    for d, values in by_dept.items():
        values.sort()
        n = len(values)
        r = got[d]
        assert r.n_stays == n
        assert abs(r.mean_hours - sum(values) / n) < 1e-6
        for p, v in ((0.5, r.median_hours), (0.9, r.p90_hours)):
            # The returned value's rank lies within one position of the target rank.
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 1 <= p * n <= hi + 1


def test_refreshed_extract_keeps_every_encounter(spark, small, fresh):
    t = ClinicalTables(spark, small)
    half = t.encounters.where("encounter_id % 2 = 0")
    write_current_encounters(spark, half, t.encounter_updates, fresh)
    refreshed = write_current_encounters(spark, t.encounters, t.encounter_updates.limit(0), fresh)
    whole = curate_encounters(t.encounters, t.encounter_updates)
    assert as_multiset(refreshed.collect()) == as_multiset(whole.collect())


def test_resumed_run_keeps_its_first_cut_off(spark, fresh):
    first = fixed_cut_off(spark, fresh)
    assert fixed_cut_off(spark, fresh) == first
    assert fixed_cut_off(spark, fresh, "2001-01-01 00:00:00") == first


def test_a_finished_suite_starts_anew_with_a_later_clock(spark, small, fresh, monkeypatch):
    monkeypatch.setattr(suite, "ANALYSES", {k: suite.ANALYSES[k] for k in ("q06_provider_workload_ranking", "q14_admission_periods")})
    tables = ClinicalTables(spark, small)
    for year in ("2001", "2012", "2012"):
        suite.clinical_report_suite(spark, tables, fresh, f"{year}-01-01 00:00:00")
        periods = suite.read_result(spark, fresh, "q14_admission_periods")
        expected = suite.ANALYSES["q14_admission_periods"](tables, f"{year}-01-01 00:00:00")
        assert as_multiset(periods.collect()) == as_multiset(expected.collect())


def test_streams_read_tables_named_by_database(spark, small, fresh):
    spark.sql(f"CREATE DATABASE feed_test LOCATION '{fresh}/db'")
    for name in ("encounters", "encounter_updates"):
        spark.read.parquet(f"{small}/{name}.parquet").write.saveAsTable(f"feed_test.{name}")
    got = jobs.encounter_updates_stream_upsert(spark, "catalog:feed_test", store_dir=f"{fresh}/store")
    expected = duck_for(small).execute(reference_sql("current_encounters")).fetchall()
    assert as_multiset(got.collect()) == as_multiset(expected)


def test_default_cut_off_is_now(spark):
    row = spark.sql("SELECT 0 AS deleted_ind, TIMESTAMP_NTZ '2024-05-01 10:00:00' AS start_dts")
    assert row.where(valid_encounter()).count() == 1


def test_default_folder_outlives_the_session(spark):
    assert spark.sparkContext.getCheckpointDir() not in jobs.work_dir(spark, "reports", "/data/a")


def test_discharges_after_the_cut_off_do_not_count(spark):
    # Made-up stays: one ends in 2099.
    stays = spark.sql("""
        SELECT 1L AS encounter_id, 1L AS patient_id, 1L AS provider_id, 1L AS department_id, 0 AS deleted_ind,
               TIMESTAMP_NTZ '2011-01-01 10:00:00' AS start_dts, TIMESTAMP_NTZ '2011-01-01 12:00:00' AS end_dts
        UNION ALL
        SELECT 2L, 1L, 1L, 1L, 0, TIMESTAMP_NTZ '2011-01-03 10:00:00', TIMESTAMP_NTZ '2099-01-01 00:00:00'
    """)
    departments = spark.sql("SELECT 1L AS department_id, 'A' AS department_nm")
    stay = length_of_stay_percentiles(stays, departments, as_of=AS_OF).first()
    assert (stay.n_stays, stay.mean_hours) == (1, 2.0)
    rate = readmission_rates(stays, departments, as_of=AS_OF).collect()
    assert [(r.discharge_year, r.n_discharges, r.n_readmitted) for r in rate] == [(2011, 1, 1)]
    assert {(str(r.day), r.n_stays_in_bed) for r in department_daily_census(stays, as_of=AS_OF).collect()} == {
        ("2011-01-01", 1), ("2011-01-02", 0)
    }
