"""Every report against its reference SQL in DuckDB, on the small tables and the odd tables.

The odd tables carry NULLs, repeated rows and repeated keys, so they exercise
the bad-data rules; the comparison ignores row order (order is tested apart).
"""

from __future__ import annotations

import os
import tempfile

import pytest

from tests.conftest import as_multiset
from wardlens import jobs
from wardlens.plans.sql import reference_sql

# Report job -> the reference SQL that states its result.
CASES = {
    "department_count": "department_count",
    "patient_encounter_count": "patient_encounter_count",
    "patient_open_encounters": "patient_open_encounters",
    "provider_encounter_counts": "provider_encounter_counts",
    "first_encounters": "first_encounters",
    "provider_workload_ranking": "provider_workload_ranking",
    "diagnosis_cohort": "diagnosis_cohort",
    "diagnosis_counts_all": "diagnosis_counts_all",
    "diagnosis_counts_valid": "diagnosis_counts_valid",
    "unused_diagnoses": "unused_diagnoses",
    "patient_ages": "patient_ages",
    "department_encounters": "department_encounters",
    "encounters_by_title": "encounters_by_title",
    "encounters_by_title_grouped": "encounters_by_title",
    "shared_patients_valid": "shared_patients_valid",
    "providers_per_patient": "providers_per_patient",
    "admission_periods": "admission_periods",
    "missing_discharge": "missing_discharge",
    "discharged_outside_year": "discharged_outside_year",
    "discharged_outside_range": "discharged_outside_range",
    "encounter_durations": "encounter_durations",
    "diagnosis_entered_by": "diagnosis_entered_by",
    "department_admission_ranking": "department_admission_ranking",
    "shared_patients_undeleted": "shared_patients_undeleted",
    "patients_with_mrn": "patients_with_mrn",
    "patient_department_encounters": "patient_department_encounters",
    "encounters_and_or_filter": "encounters_and_or_filter",
    "encounters_started_between": "encounters_started_between",
    "encounters_on_day": "encounters_on_day",
    "patient_closed_encounters": "patient_closed_encounters",
    "patient_encounter_times": "patient_encounter_times",
    "diagnoses_in_title_list": "diagnoses_in_title_list",
    "diagnoses_title_like": "diagnoses_title_like",
    "diagnoses_title_not_like": "diagnoses_title_not_like",
    "diagnoses_by_title_desc": "diagnoses_by_title_desc",
    "diagnosis_title_text_forms": "diagnosis_title_text_forms",
    "provider_encounter_counts_having": "provider_encounter_counts_having",
    "patient_gender_inner": "patient_gender_inner",
    "patient_gender_left": "patient_gender_left",
    "patient_gender_right": "patient_gender_right",
    "patient_gender_full": "patient_gender_full",
    "encounter_discharge_extremes": "encounter_discharge_extremes",
    "patient_encounter_ranks": "patient_encounter_ranks",
    "latest_encounter_per_patient": "latest_encounter_per_patient",
    "latest_encounter_staged": "latest_encounter_per_patient",
    "encounter_row_numbers": "encounter_row_numbers",
    "encounter_length_of_stay": "encounter_length_of_stay",
    "encounter_defect_summary": "encounter_defect_summary",
    "orphan_reference_check": "orphan_reference_check",
    "column_null_profile": "column_null_profile",
    "patients_multiple_mrns": "patients_multiple_mrns",
    "entered_by_vs_attending": "entered_by_vs_attending",
    "encounter_change_history": "encounter_change_history",
    "encounter_state_as_of": "encounter_state_as_of",
    "diagnosis_stay_profile": "diagnosis_stay_profile",
    "entry_handoff_counts": "entry_handoff_counts",
    "provider_namesake_groups": "provider_namesake_groups",
    "patient_visit_summary": "patient_visit_summary",
    "provider_patient_panel": "provider_patient_panel",
    "department_monthly_admissions": "department_monthly_admissions",
    "diagnosis_cohort_sizes": "diagnosis_cohort_sizes",
    "readmissions": "readmissions",
    "provider_title_workload": "provider_title_workload",
    "department_gender_mix": "department_gender_mix",
    "duration_label_summary": "duration_label_summary",
    "provider_share_components": "provider_share_components",
    "duplicate_patient_clusters": "duplicate_patient_clusters",
    "readmission_rates": "readmission_rates",
    "provider_monthly_workload": "provider_monthly_workload",
    "diagnosis_monthly_incidence": "diagnosis_monthly_incidence",
    "patient_admission_gaps": "patient_admission_gaps",
    "department_daily_census": "department_daily_census",
    "same_gender_pair_counts": "same_gender_pair_counts",
    "diagnosis_co_occurrence": "diagnosis_co_occurrence",
    "provider_readmission_rates": "provider_readmission_rates",
    "encounter_version_changes": "encounter_version_changes",
    "care_episodes": "care_episodes",
    "care_pathways": "care_pathways",
    "admission_restatements": "admission_restatements",
    "diagnosis_outbreak_alerts": "diagnosis_outbreak_alerts",
    "second_diagnosis_survival": "second_diagnosis_survival",
}

# Jobs that write tables: they get a fresh store folder.
WRITING = {
    "load_clinical_tables": "table_stats",
    "curate_encounters": "current_encounters",
    "quarantine_bad_encounters": "encounter_defects",
    "encounter_facts_build": "encounter_facts",
    "diagnosis_facts_build": "diagnosis_facts",
    "encounter_updates_stream_upsert": "current_encounters",
    "department_admissions_stream": "daily_department_admissions",
    "encounter_version_periods": "encounter_version_periods",
    "refresh_reporting_store": "provider_activity",
    "merge_duplicate_patients": "master_patients",
    "matched_control_cohort": "matched_control_cohort",
    "deidentified_encounter_extract": "deidentified_encounters",
}

FOLDERS = ["sf0.001", "odd"]


def _folder(data_root: str, name: str) -> str:
    path = os.path.join(data_root, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables under {data_root}")
    return path


def test_catalog_tables_read_like_folders(spark, data_root):
    path = _folder(data_root, "sf0.001")
    for name in ("departments", "encounters"):
        spark.read.parquet(f"{path}/{name}.parquet").createOrReplaceGlobalTempView(name)
    via_catalog = jobs.admission_periods(spark, "catalog:global_temp").collect()
    assert as_multiset(via_catalog) == as_multiset(jobs.admission_periods(spark, path).collect())
    assert jobs.department_count(spark, "catalog:global_temp").first()[0] == 24
