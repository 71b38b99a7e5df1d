"""Runnable jobs: each reads the clinical tables of a folder and returns its report.

Every job takes ``(spark, tables_dir)`` plus keyword parameters with the
report's defaults. Jobs that use the clock take ``as_of``, by default the current
time; give it to reproduce the numbers of an earlier report.
Jobs that write tables put them under ``store_dir``, by default a folder in
the cluster's shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.graph import bipartite_components
from wardlens.functions.validity import valid_encounter
from wardlens.plans import cohorts
from wardlens.plans import curation as cur
from wardlens.plans import diagnoses as dx
from wardlens.plans import encounters as enc
from wardlens.plans import episodes, exports, history, masters
from wardlens.plans import patients as pt
from wardlens.plans import providers as pv
from wardlens.plans import quality as qa
from wardlens.plans import reporting, suite, surveillance, withdrawals
from wardlens.sources.schemas import TABLE_SCHEMAS
from wardlens.sources.tables import ClinicalTables, table_path
from wardlens.sources.cut_off import fixed_cut_off
from wardlens.sources.store import TableStore
from wardlens.sources.workdir import shared_folder
from wardlens.streaming import feed

def work_dir(spark: SparkSession, name: str, *inputs) -> str:
    """A folder for job output inside the cluster's shared checkpoint folder.

    The folder is keyed by the job's inputs (tables folder, cut-off), so a
    restartable job resumes only its own run, in any later session too.
    """
    digest = hashlib.sha1(repr(inputs).encode()).hexdigest()[:12]
    return f"{shared_folder(spark)}/wardlens/{name}-{digest}"


def _t(spark: SparkSession, tables_dir: str) -> ClinicalTables:
    return ClinicalTables(spark, tables_dir)


# Clinical questions ---------------------------------------------------------------

def department_count(spark, tables_dir) -> DataFrame:
    return enc.department_count(_t(spark, tables_dir).departments)


def patient_encounter_count(spark, tables_dir, patient_id: int = 1) -> DataFrame:
    return enc.patient_encounter_count(_t(spark, tables_dir).encounters, patient_id)


def patient_open_encounters(spark, tables_dir, patient_id: int = 1) -> DataFrame:
    return enc.patient_open_encounters(_t(spark, tables_dir).encounters, patient_id)


def provider_encounter_counts(spark, tables_dir) -> DataFrame:
    return pv.provider_encounter_counts(_t(spark, tables_dir).encounters)


def first_encounters(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return pt.first_encounters(t.patients, t.encounters)


def provider_workload_ranking(spark, tables_dir, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return pv.provider_workload_ranking(t.providers, t.encounters, as_of)


def diagnosis_cohort(spark, tables_dir, title: str = "Hypertension", as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return dx.diagnosis_cohort(t.encounters, t.patients, t.encounter_diagnoses, t.diagnoses, t.providers,
                               title, as_of)


def diagnosis_counts_all(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return dx.diagnosis_counts_all(t.diagnoses, t.encounter_diagnoses)


def diagnosis_counts_valid(spark, tables_dir, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return dx.diagnosis_counts_valid(t.diagnoses, t.encounter_diagnoses, t.encounters, as_of)


def unused_diagnoses(spark, tables_dir, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return dx.unused_diagnoses(t.diagnoses, t.encounter_diagnoses, t.encounters, as_of)


def patient_ages(spark, tables_dir, as_of=None) -> DataFrame:
    return pt.patient_ages(_t(spark, tables_dir).patients, as_of)


def department_encounters(spark, tables_dir, department_id: int = 1, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return enc.department_encounters(t.encounters, t.departments, t.providers, department_id, as_of)


def encounters_by_title(spark, tables_dir, title: str = "RN", as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return pv.encounters_by_title(t.encounters, t.providers, title, as_of)


def encounters_by_title_grouped(spark, tables_dir, title: str = "RN", as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return pv.encounters_by_title_grouped(t.encounters, t.providers, title, as_of)


def shared_patients_valid(spark, tables_dir, provider_id: int = 1, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return pv.shared_patients_valid(t.encounters, t.providers, provider_id, as_of)


def providers_per_patient(spark, tables_dir, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return pv.providers_per_patient(t.encounters, t.patients, as_of)


def admission_periods(spark, tables_dir, as_of=None) -> DataFrame:
    return enc.admission_periods(_t(spark, tables_dir).encounters, as_of=as_of)


def missing_discharge(spark, tables_dir) -> DataFrame:
    return enc.missing_discharge(_t(spark, tables_dir).encounters)


def discharged_outside_year(spark, tables_dir, year: int = 2011) -> DataFrame:
    return enc.discharged_outside_year(_t(spark, tables_dir).encounters, year)


def discharged_outside_range(spark, tables_dir, lo: str = "1/1/2011", hi: str = "12/31/2011") -> DataFrame:
    return enc.discharged_outside_range(_t(spark, tables_dir).encounters, lo, hi)


def encounter_durations(spark, tables_dir, as_of=None) -> DataFrame:
    return enc.encounter_durations(_t(spark, tables_dir).encounters, as_of)


def diagnosis_entered_by(spark, tables_dir) -> DataFrame:
    return dx.diagnosis_entered_by(_t(spark, tables_dir).encounter_diagnoses)


def department_admission_ranking(spark, tables_dir, lo: str = "1/1/2005", hi: str = "12/31/2011",
                                 as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return enc.department_admission_ranking(t.encounters, t.departments, lo, hi, as_of)


def shared_patients_undeleted(spark, tables_dir, provider_id: int = 1) -> DataFrame:
    t = _t(spark, tables_dir)
    return pv.shared_patients_undeleted(t.encounters, t.providers, provider_id)


# Look-ups, filters and joins ---------------------------------------------------------

def patients_with_mrn(spark, tables_dir) -> DataFrame:
    return pt.patients_with_mrn(_t(spark, tables_dir).patient_mrns)


def mrn_preview(spark, tables_dir, n: int = 3) -> DataFrame:
    return pt.mrn_preview(_t(spark, tables_dir).patient_mrns, n)


def patient_department_encounters(spark, tables_dir, patient_id: int = 1, department_id: int = 4) -> DataFrame:
    return enc.patient_department_encounters(_t(spark, tables_dir).encounters, patient_id, department_id)


def encounters_and_or_filter(spark, tables_dir) -> DataFrame:
    return enc.encounters_and_or_filter(_t(spark, tables_dir).encounters)


def encounters_started_between(spark, tables_dir, lo: str = "2009-05-23", hi: str = "2011-05-11") -> DataFrame:
    return enc.encounters_started_between(_t(spark, tables_dir).encounters, lo, hi)


def encounters_on_day(spark, tables_dir, day: str = "2011-04-02") -> DataFrame:
    return enc.encounters_on_day(_t(spark, tables_dir).encounters, day)


def patient_closed_encounters(spark, tables_dir, patient_id: int = 1) -> DataFrame:
    return enc.patient_closed_encounters(_t(spark, tables_dir).encounters, patient_id)


def patient_encounter_times(spark, tables_dir, patient_id: int = 1) -> DataFrame:
    return enc.patient_encounter_times(_t(spark, tables_dir).encounters, patient_id)


def diagnoses_in_title_list(spark, tables_dir, titles=("Shortness of breath", "Chest pain")) -> DataFrame:
    return dx.diagnoses_in_title_list(_t(spark, tables_dir).diagnoses, titles)


def diagnoses_title_like(spark, tables_dir, fragment: str = "HYPER") -> DataFrame:
    return dx.diagnoses_title_like(_t(spark, tables_dir).diagnoses, fragment)


def diagnoses_title_not_like(spark, tables_dir, fragment: str = "HYPER") -> DataFrame:
    return dx.diagnoses_title_not_like(_t(spark, tables_dir).diagnoses, fragment)


def diagnoses_by_title_desc(spark, tables_dir) -> DataFrame:
    return dx.diagnoses_by_title_desc(_t(spark, tables_dir).diagnoses)


def provider_encounter_counts_having(spark, tables_dir, min_count: int = 1) -> DataFrame:
    return pv.provider_encounter_counts(_t(spark, tables_dir).encounters, min_count)


def patient_gender_inner(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return pt.patient_gender_inner(t.patients, t.gender_codes)


def patient_gender_left(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return pt.patient_gender_left(t.patients, t.gender_codes)


def patient_gender_right(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return pt.patient_gender_right(t.patients, t.gender_codes)


def patient_gender_full(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return pt.patient_gender_full(t.patients, t.gender_codes)


def encounter_discharge_extremes(spark, tables_dir) -> DataFrame:
    return enc.encounter_discharge_extremes(_t(spark, tables_dir).encounters)


def patient_encounter_ranks(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return pt.patient_encounter_ranks(t.patients, t.encounters)


def latest_encounter_per_patient(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return pt.latest_encounter_per_patient(t.patients, t.encounters)


def latest_encounter_staged(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return pt.latest_encounter_staged(spark, t.patients, t.encounters)


def encounter_row_numbers(spark, tables_dir) -> DataFrame:
    return pt.encounter_row_numbers(_t(spark, tables_dir).encounters)


def encounter_length_of_stay(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return enc.encounter_length_of_stay(t.encounters, t.patients)


def diagnosis_title_text_forms(spark, tables_dir) -> DataFrame:
    return dx.diagnosis_title_text_forms(_t(spark, tables_dir).diagnoses)


# Population reports -------------------------------------------------------------------

def approx_patients_per_provider(spark, tables_dir, as_of=None) -> DataFrame:
    return pv.approx_patients_per_provider(_t(spark, tables_dir).encounters, as_of)


def approx_diagnosis_patient_counts(spark, tables_dir, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return dx.approx_diagnosis_patient_counts(t.encounter_diagnoses, t.encounters, as_of)


def provider_share_components(spark, tables_dir, min_shared: int = 1, as_of=None) -> DataFrame:
    """Care networks: providers linked by at least ``min_shared`` common patients, as connected components."""
    edges = _t(spark, tables_dir).encounters.where(valid_encounter(as_of)).select("provider_id", "patient_id")
    return bipartite_components(edges, "provider_id", "patient_id", min_shared)


def entered_by_vs_attending(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return dx.entered_by_vs_attending(t.encounter_diagnoses, t.encounters)


def provider_namesake_groups(spark, tables_dir) -> DataFrame:
    return pv.provider_namesake_groups(_t(spark, tables_dir).providers)


def patient_visit_summary(spark, tables_dir, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return pt.patient_visit_summary(t.patients, t.encounters, t.encounter_diagnoses, as_of)


def provider_patient_panel(spark, tables_dir, as_of=None) -> DataFrame:
    return pv.provider_patient_panel(_t(spark, tables_dir).encounters, as_of)


def department_monthly_admissions(spark, tables_dir, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return enc.department_monthly_admissions(t.encounters, t.departments, as_of)


def diagnosis_cohort_sizes(spark, tables_dir, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return dx.diagnosis_cohort_sizes(t.diagnoses, t.encounter_diagnoses, t.encounters, as_of)


def readmissions(spark, tables_dir, days: int = 30, as_of=None) -> DataFrame:
    return enc.readmissions(_t(spark, tables_dir).encounters, days, as_of)


def same_gender_pair_counts(spark, tables_dir) -> DataFrame:
    return pt.same_gender_pair_counts(_t(spark, tables_dir).patients)


def diagnosis_co_occurrence(spark, tables_dir, title: str = "Hypertension", as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return dx.diagnosis_co_occurrence(t.encounter_diagnoses, t.encounters, t.diagnoses, title, as_of)


def diagnosis_stay_profile(spark, tables_dir, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return dx.diagnosis_stay_profile(t.diagnoses, t.encounter_diagnoses, t.encounters, as_of)


def entry_handoff_counts(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return dx.entry_handoff_counts(t.encounter_diagnoses, t.encounters)


def department_daily_census(spark, tables_dir, as_of=None) -> DataFrame:
    return enc.department_daily_census(_t(spark, tables_dir).encounters, as_of)


def patient_admission_gaps(spark, tables_dir, as_of=None) -> DataFrame:
    return pt.patient_admission_gaps(_t(spark, tables_dir).encounters, as_of)


def diagnosis_monthly_incidence(spark, tables_dir, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return dx.diagnosis_monthly_incidence(t.encounter_diagnoses, t.encounters, as_of)


def length_of_stay_percentiles(spark, tables_dir, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return enc.length_of_stay_percentiles(t.encounters, t.departments, as_of)


def readmission_rates(spark, tables_dir, days: int = 30, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return enc.readmission_rates(t.encounters, t.departments, days, as_of)


def provider_readmission_rates(spark, tables_dir, days: int = 30, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return enc.provider_readmission_rates(t.encounters, t.providers, days, as_of)


def provider_monthly_workload(spark, tables_dir, as_of=None) -> DataFrame:
    return pv.provider_monthly_workload(_t(spark, tables_dir).encounters, as_of)


def provider_title_workload(spark, tables_dir, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return pv.provider_title_workload(t.providers, t.encounters, as_of)


def department_gender_mix(spark, tables_dir, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return enc.department_gender_mix(t.encounters, t.departments, t.patients, t.gender_codes, as_of)


def duration_label_summary(spark, tables_dir, as_of=None) -> DataFrame:
    return enc.duration_label_summary(_t(spark, tables_dir).encounters, as_of)


def care_episodes(spark, tables_dir, as_of=None) -> DataFrame:
    return episodes.care_episodes(_t(spark, tables_dir).encounters, as_of)


def care_pathways(spark, tables_dir, gap_days: int = 30, as_of=None) -> DataFrame:
    return episodes.care_pathways(_t(spark, tables_dir).encounters, gap_days, as_of)


def admission_restatements(spark, tables_dir, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return surveillance.admission_restatements(t.encounters, t.encounter_updates, as_of)


def diagnosis_outbreak_alerts(spark, tables_dir, min_cases: int = 3, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return surveillance.diagnosis_outbreak_alerts(t.encounters, t.encounter_diagnoses, t.diagnoses, min_cases, as_of)


def second_diagnosis_survival(spark, tables_dir, first: str = "Hypertension", second: str = "Chest pain",
                              as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return surveillance.second_diagnosis_survival(
        t.encounters, t.encounter_diagnoses, t.diagnoses, first, second, as_of)


def duplicate_patient_clusters(spark, tables_dir) -> DataFrame:
    return pt.duplicate_patient_clusters(_t(spark, tables_dir).patients)


# Data quality ----------------------------------------------------------------------------

def encounter_defect_summary(spark, tables_dir, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return qa.encounter_defect_summary(t.encounters, t.patients, t.providers, t.departments, as_of)


def orphan_reference_check(spark, tables_dir) -> DataFrame:
    return qa.orphan_reference_check(_t(spark, tables_dir))


def column_null_profile(spark, tables_dir) -> DataFrame:
    return qa.clinical_null_profile(_t(spark, tables_dir), list(TABLE_SCHEMAS))


def patients_multiple_mrns(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return pt.patients_multiple_mrns(t.patient_mrns, t.patients)


def quarantine_bad_encounters(spark, tables_dir, store_dir: str | None = None, as_of=None) -> DataFrame:
    """Write valid encounters to the clean part and the rest, with defects, to the quarantine part.

    One write partitioned by destination puts every encounter in exactly one
    of ``<store>/encounter_triage/destination=clean`` and ``destination=quarantine``.
    """
    t = _t(spark, tables_dir)
    root = f"{store_dir or work_dir(spark, 'curated', tables_dir, str(as_of))}/encounter_triage"
    tagged = qa.tag_encounter_defects(t.encounters, t.patients, t.providers, t.departments, as_of)
    qa.triage_encounters(tagged).write.mode("overwrite").partitionBy("destination").parquet(root)
    return spark.read.parquet(root).select("encounter_id", "is_valid", "defects")


# Curation ------------------------------------------------------------------------------

def load_clinical_tables(spark, tables_dir, store_dir: str | None = None) -> DataFrame:
    return cur.load_clinical_tables(spark, tables_dir, store_dir or work_dir(spark, "raw", tables_dir))


def curate_encounters(spark, tables_dir, store_dir: str | None = None) -> DataFrame:
    """Merge the change feed into the written current-encounter table and return it."""
    t = _t(spark, tables_dir)
    root = f"{store_dir or work_dir(spark, 'curated', tables_dir)}/encounters_current"
    return cur.write_current_encounters(spark, t.encounters, t.encounter_updates, root)


def encounter_version_periods(spark, tables_dir, store_dir: str | None = None) -> DataFrame:
    """Bring the written history of all encounters up to date and return it."""
    t = _t(spark, tables_dir)
    root = store_dir or work_dir(spark, "history", tables_dir)
    return history.write_version_periods(spark, t.encounters, t.encounter_updates, root)


def refresh_reporting_store(spark, tables_dir, store_dir: str | None = None, as_of=None) -> DataFrame:
    """Refresh the reporting store and return provider activity per month from what it holds."""
    root = store_dir or work_dir(spark, "reporting", tables_dir)
    return reporting.refresh_reporting_store(spark, tables_dir, root, as_of)


def merge_duplicate_patients(spark, tables_dir, store_dir: str | None = None) -> DataFrame:
    """Write master patients and the tables that refer to them; return the master patients."""
    t = _t(spark, tables_dir)
    root = store_dir or work_dir(spark, "master_patients", tables_dir)
    return masters.merge_duplicate_patients(spark, t.patients, t.patient_mrns, t.encounters, root)


def withdraw_patients(spark, tables_dir, withdrawn: DataFrame, store_dir: str | None = None) -> DataFrame:
    """Store the tables without the patients of ``withdrawn`` (``patient_id``); return what was removed."""
    t = _t(spark, tables_dir)
    store = TableStore(spark, store_dir or work_dir(spark, "consented", tables_dir))
    names = withdrawals.PATIENT_TABLES + withdrawals.ENCOUNTER_TABLES
    return withdrawals.withdraw_patients({name: t.table(name) for name in names}, withdrawn, store)


def matched_control_cohort(spark, tables_dir, title: str = "Hypertension", store_dir: str | None = None,
                           as_of=None) -> DataFrame:
    """Write the patients with a diagnosis, each with a comparable patient without it."""
    t = _t(spark, tables_dir)
    path = f"{store_dir or work_dir(spark, 'cohorts', tables_dir, title, str(as_of))}/matched_controls"
    cohorts.matched_control_cohort(t.patients, t.encounters, t.encounter_diagnoses, t.diagnoses, title, as_of) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def patient_chart_export(spark, tables_dir, store_dir: str | None = None, as_of=None) -> DataFrame:
    """Write every patient's chart as one nested record."""
    t = _t(spark, tables_dir)
    path = f"{store_dir or work_dir(spark, 'exports', tables_dir, str(as_of))}/patient_charts"
    exports.patient_charts(t.patients, t.gender_codes, t.patient_mrns, t.encounters, t.departments, t.providers,
                           t.encounter_diagnoses, t.diagnoses, as_of).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def deidentified_encounter_extract(spark, tables_dir, secret: str, store_dir: str | None = None, as_of=None) -> DataFrame:
    """Write the research extract; ``secret`` keys its pseudonyms and is stored nowhere."""
    t = _t(spark, tables_dir)
    path = f"{store_dir or work_dir(spark, 'exports', tables_dir, str(as_of))}/research_encounters"
    exports.deidentified_encounters(t.encounters, t.patients, t.gender_codes, t.departments, t.encounter_diagnoses,
                                    t.diagnoses, secret, as_of).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def encounter_state_as_of(spark, tables_dir, at=None) -> DataFrame:
    t = _t(spark, tables_dir)
    return cur.encounter_state_as_of(t.encounters, t.encounter_updates, at)


def encounter_version_changes(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return cur.encounter_version_changes(t.encounters, t.encounter_updates)


def encounter_change_history(spark, tables_dir) -> DataFrame:
    t = _t(spark, tables_dir)
    return cur.encounter_change_history(t.encounter_updates, t.encounters)


def encounter_facts_build(spark, tables_dir, store_dir: str | None = None, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    path = f"{store_dir or work_dir(spark, 'curated', tables_dir, str(as_of))}/encounter_facts"
    cur.encounter_facts(t.encounters, t.patients, t.providers, t.departments, t.gender_codes, as_of) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def diagnosis_facts_build(spark, tables_dir, store_dir: str | None = None, as_of=None) -> DataFrame:
    t = _t(spark, tables_dir)
    path = f"{store_dir or work_dir(spark, 'curated', tables_dir, str(as_of))}/diagnosis_facts"
    cur.diagnosis_facts(t.encounter_diagnoses, t.diagnoses, t.encounters, t.providers, as_of) \
        .write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def clinical_report_suite(spark, tables_dir, out_dir: str | None = None, as_of=None) -> DataFrame:
    out = out_dir or work_dir(spark, "reports", tables_dir, str(as_of))
    return suite.clinical_report_suite(spark, _t(spark, tables_dir), out, as_of)


# Streaming --------------------------------------------------------------------------------

def encounter_updates_stream_upsert(spark, tables_dir, store_dir: str | None = None) -> DataFrame:
    root = store_dir or work_dir(spark, "stream_current_encounters", tables_dir)
    return feed.stream_current_encounters(
        spark, _t(spark, tables_dir).encounters, table_path(tables_dir, "encounter_updates"), root
    )


def department_admissions_stream(spark, tables_dir, store_dir: str | None = None, as_of=None) -> DataFrame:
    root = store_dir or work_dir(spark, "stream_department_admissions", tables_dir, str(as_of))
    return feed.stream_department_admissions(
        spark, _t(spark, tables_dir).encounters, table_path(tables_dir, "encounter_updates"), root,
        fixed_cut_off(spark, root, as_of),
    )
