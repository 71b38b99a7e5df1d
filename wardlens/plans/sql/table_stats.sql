SELECT 'gender_codes' AS table_name, count(*) AS n_rows, count(DISTINCT gender_code_id) AS n_distinct_keys,
       count(*) FILTER (WHERE gender_code_id IS NULL) AS n_null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM gender_codes)) AS n_exact_repeats
FROM gender_codes
UNION ALL
SELECT 'departments' AS table_name, count(*) AS n_rows, count(DISTINCT department_id) AS n_distinct_keys,
       count(*) FILTER (WHERE department_id IS NULL) AS n_null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM departments)) AS n_exact_repeats
FROM departments
UNION ALL
SELECT 'diagnoses' AS table_name, count(*) AS n_rows, count(DISTINCT diagnosis_id) AS n_distinct_keys,
       count(*) FILTER (WHERE diagnosis_id IS NULL) AS n_null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM diagnoses)) AS n_exact_repeats
FROM diagnoses
UNION ALL
SELECT 'providers' AS table_name, count(*) AS n_rows, count(DISTINCT provider_id) AS n_distinct_keys,
       count(*) FILTER (WHERE provider_id IS NULL) AS n_null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM providers)) AS n_exact_repeats
FROM providers
UNION ALL
SELECT 'patients' AS table_name, count(*) AS n_rows, count(DISTINCT patient_id) AS n_distinct_keys,
       count(*) FILTER (WHERE patient_id IS NULL) AS n_null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patients)) AS n_exact_repeats
FROM patients
UNION ALL
SELECT 'patient_mrns' AS table_name, count(*) AS n_rows, count(DISTINCT patient_mrn_id) AS n_distinct_keys,
       count(*) FILTER (WHERE patient_mrn_id IS NULL) AS n_null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM patient_mrns)) AS n_exact_repeats
FROM patient_mrns
UNION ALL
SELECT 'encounters' AS table_name, count(*) AS n_rows, count(DISTINCT encounter_id) AS n_distinct_keys,
       count(*) FILTER (WHERE encounter_id IS NULL) AS n_null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounters)) AS n_exact_repeats
FROM encounters
UNION ALL
SELECT 'encounter_updates' AS table_name, count(*) AS n_rows, count(DISTINCT encounter_id) AS n_distinct_keys,
       count(*) FILTER (WHERE encounter_id IS NULL) AS n_null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounter_updates)) AS n_exact_repeats
FROM encounter_updates
UNION ALL
SELECT 'encounter_diagnoses' AS table_name, count(*) AS n_rows, count(DISTINCT encounter_diagnoses_id) AS n_distinct_keys,
       count(*) FILTER (WHERE encounter_diagnoses_id IS NULL) AS n_null_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM encounter_diagnoses)) AS n_exact_repeats
FROM encounter_diagnoses
