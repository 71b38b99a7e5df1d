SELECT 'gender_codes' AS table_name, 'gender_code_id' AS column_name, count(*) AS n_rows,
       count(*) - count(gender_code_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(gender_code_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT gender_code_id) AS n_distinct
FROM gender_codes
UNION ALL
SELECT 'gender_codes' AS table_name, 'gender_title' AS column_name, count(*) AS n_rows,
       count(*) - count(gender_title) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(gender_title) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT gender_title) AS n_distinct
FROM gender_codes
UNION ALL
SELECT 'departments' AS table_name, 'department_id' AS column_name, count(*) AS n_rows,
       count(*) - count(department_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(department_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT department_id) AS n_distinct
FROM departments
UNION ALL
SELECT 'departments' AS table_name, 'department_nm' AS column_name, count(*) AS n_rows,
       count(*) - count(department_nm) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(department_nm) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT department_nm) AS n_distinct
FROM departments
UNION ALL
SELECT 'diagnoses' AS table_name, 'diagnosis_id' AS column_name, count(*) AS n_rows,
       count(*) - count(diagnosis_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(diagnosis_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT diagnosis_id) AS n_distinct
FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'code' AS column_name, count(*) AS n_rows,
       count(*) - count(code) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(code) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT code) AS n_distinct
FROM diagnoses
UNION ALL
SELECT 'diagnoses' AS table_name, 'title' AS column_name, count(*) AS n_rows,
       count(*) - count(title) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(title) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT title) AS n_distinct
FROM diagnoses
UNION ALL
SELECT 'providers' AS table_name, 'provider_id' AS column_name, count(*) AS n_rows,
       count(*) - count(provider_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(provider_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT provider_id) AS n_distinct
FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'provider_nm' AS column_name, count(*) AS n_rows,
       count(*) - count(provider_nm) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(provider_nm) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT provider_nm) AS n_distinct
FROM providers
UNION ALL
SELECT 'providers' AS table_name, 'title' AS column_name, count(*) AS n_rows,
       count(*) - count(title) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(title) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT title) AS n_distinct
FROM providers
UNION ALL
SELECT 'patients' AS table_name, 'patient_id' AS column_name, count(*) AS n_rows,
       count(*) - count(patient_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(patient_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT patient_id) AS n_distinct
FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'patient_nm' AS column_name, count(*) AS n_rows,
       count(*) - count(patient_nm) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(patient_nm) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT patient_nm) AS n_distinct
FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'dob' AS column_name, count(*) AS n_rows,
       count(*) - count(dob) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(dob) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT dob) AS n_distinct
FROM patients
UNION ALL
SELECT 'patients' AS table_name, 'gender_cd' AS column_name, count(*) AS n_rows,
       count(*) - count(gender_cd) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(gender_cd) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT gender_cd) AS n_distinct
FROM patients
UNION ALL
SELECT 'patient_mrns' AS table_name, 'patient_mrn_id' AS column_name, count(*) AS n_rows,
       count(*) - count(patient_mrn_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(patient_mrn_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT patient_mrn_id) AS n_distinct
FROM patient_mrns
UNION ALL
SELECT 'patient_mrns' AS table_name, 'patient_id' AS column_name, count(*) AS n_rows,
       count(*) - count(patient_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(patient_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT patient_id) AS n_distinct
FROM patient_mrns
UNION ALL
SELECT 'encounters' AS table_name, 'encounter_id' AS column_name, count(*) AS n_rows,
       count(*) - count(encounter_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(encounter_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT encounter_id) AS n_distinct
FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'patient_id' AS column_name, count(*) AS n_rows,
       count(*) - count(patient_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(patient_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT patient_id) AS n_distinct
FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'provider_id' AS column_name, count(*) AS n_rows,
       count(*) - count(provider_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(provider_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT provider_id) AS n_distinct
FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'department_id' AS column_name, count(*) AS n_rows,
       count(*) - count(department_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(department_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT department_id) AS n_distinct
FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'start_dts' AS column_name, count(*) AS n_rows,
       count(*) - count(start_dts) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(start_dts) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT start_dts) AS n_distinct
FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'end_dts' AS column_name, count(*) AS n_rows,
       count(*) - count(end_dts) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(end_dts) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT end_dts) AS n_distinct
FROM encounters
UNION ALL
SELECT 'encounters' AS table_name, 'deleted_ind' AS column_name, count(*) AS n_rows,
       count(*) - count(deleted_ind) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(deleted_ind) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT deleted_ind) AS n_distinct
FROM encounters
UNION ALL
SELECT 'encounter_updates' AS table_name, 'encounter_id' AS column_name, count(*) AS n_rows,
       count(*) - count(encounter_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(encounter_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT encounter_id) AS n_distinct
FROM encounter_updates
UNION ALL
SELECT 'encounter_updates' AS table_name, 'patient_id' AS column_name, count(*) AS n_rows,
       count(*) - count(patient_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(patient_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT patient_id) AS n_distinct
FROM encounter_updates
UNION ALL
SELECT 'encounter_updates' AS table_name, 'provider_id' AS column_name, count(*) AS n_rows,
       count(*) - count(provider_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(provider_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT provider_id) AS n_distinct
FROM encounter_updates
UNION ALL
SELECT 'encounter_updates' AS table_name, 'department_id' AS column_name, count(*) AS n_rows,
       count(*) - count(department_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(department_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT department_id) AS n_distinct
FROM encounter_updates
UNION ALL
SELECT 'encounter_updates' AS table_name, 'start_dts' AS column_name, count(*) AS n_rows,
       count(*) - count(start_dts) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(start_dts) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT start_dts) AS n_distinct
FROM encounter_updates
UNION ALL
SELECT 'encounter_updates' AS table_name, 'end_dts' AS column_name, count(*) AS n_rows,
       count(*) - count(end_dts) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(end_dts) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT end_dts) AS n_distinct
FROM encounter_updates
UNION ALL
SELECT 'encounter_updates' AS table_name, 'deleted_ind' AS column_name, count(*) AS n_rows,
       count(*) - count(deleted_ind) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(deleted_ind) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT deleted_ind) AS n_distinct
FROM encounter_updates
UNION ALL
SELECT 'encounter_updates' AS table_name, 'updated_dts' AS column_name, count(*) AS n_rows,
       count(*) - count(updated_dts) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(updated_dts) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT updated_dts) AS n_distinct
FROM encounter_updates
UNION ALL
SELECT 'encounter_diagnoses' AS table_name, 'encounter_diagnoses_id' AS column_name, count(*) AS n_rows,
       count(*) - count(encounter_diagnoses_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(encounter_diagnoses_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT encounter_diagnoses_id) AS n_distinct
FROM encounter_diagnoses
UNION ALL
SELECT 'encounter_diagnoses' AS table_name, 'encounter_id' AS column_name, count(*) AS n_rows,
       count(*) - count(encounter_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(encounter_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT encounter_id) AS n_distinct
FROM encounter_diagnoses
UNION ALL
SELECT 'encounter_diagnoses' AS table_name, 'diagnosis_id' AS column_name, count(*) AS n_rows,
       count(*) - count(diagnosis_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(diagnosis_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT diagnosis_id) AS n_distinct
FROM encounter_diagnoses
UNION ALL
SELECT 'encounter_diagnoses' AS table_name, 'entered_by_provider_id' AS column_name, count(*) AS n_rows,
       count(*) - count(entered_by_provider_id) AS n_null,
       CASE WHEN count(*) > 0 THEN CAST(count(*) - count(entered_by_provider_id) AS DOUBLE) / count(*) ELSE 0.0 END AS null_share,
       count(DISTINCT entered_by_provider_id) AS n_distinct
FROM encounter_diagnoses
