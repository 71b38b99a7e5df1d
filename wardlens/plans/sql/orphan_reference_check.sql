SELECT 'encounters.patient_id' AS from_column, 'patients' AS to_table,
       count(*) AS n_rows,
       count(*) FILTER (WHERE r.patient_id IS NULL) AS n_null,
       count(*) FILTER (WHERE r.patient_id IS NOT NULL AND t.k IS NULL) AS n_orphan,
       count(DISTINCT r.patient_id) FILTER (WHERE r.patient_id IS NOT NULL AND t.k IS NULL) AS n_orphan_ids
FROM encounters r
LEFT JOIN (SELECT DISTINCT patient_id AS k FROM patients) t ON t.k = r.patient_id
UNION ALL
SELECT 'encounters.provider_id' AS from_column, 'providers' AS to_table,
       count(*) AS n_rows,
       count(*) FILTER (WHERE r.provider_id IS NULL) AS n_null,
       count(*) FILTER (WHERE r.provider_id IS NOT NULL AND t.k IS NULL) AS n_orphan,
       count(DISTINCT r.provider_id) FILTER (WHERE r.provider_id IS NOT NULL AND t.k IS NULL) AS n_orphan_ids
FROM encounters r
LEFT JOIN (SELECT DISTINCT provider_id AS k FROM providers) t ON t.k = r.provider_id
UNION ALL
SELECT 'encounters.department_id' AS from_column, 'departments' AS to_table,
       count(*) AS n_rows,
       count(*) FILTER (WHERE r.department_id IS NULL) AS n_null,
       count(*) FILTER (WHERE r.department_id IS NOT NULL AND t.k IS NULL) AS n_orphan,
       count(DISTINCT r.department_id) FILTER (WHERE r.department_id IS NOT NULL AND t.k IS NULL) AS n_orphan_ids
FROM encounters r
LEFT JOIN (SELECT DISTINCT department_id AS k FROM departments) t ON t.k = r.department_id
UNION ALL
SELECT 'patient_mrns.patient_id' AS from_column, 'patients' AS to_table,
       count(*) AS n_rows,
       count(*) FILTER (WHERE r.patient_id IS NULL) AS n_null,
       count(*) FILTER (WHERE r.patient_id IS NOT NULL AND t.k IS NULL) AS n_orphan,
       count(DISTINCT r.patient_id) FILTER (WHERE r.patient_id IS NOT NULL AND t.k IS NULL) AS n_orphan_ids
FROM patient_mrns r
LEFT JOIN (SELECT DISTINCT patient_id AS k FROM patients) t ON t.k = r.patient_id
UNION ALL
SELECT 'patients.gender_cd' AS from_column, 'gender_codes' AS to_table,
       count(*) AS n_rows,
       count(*) FILTER (WHERE r.gender_cd IS NULL) AS n_null,
       count(*) FILTER (WHERE r.gender_cd IS NOT NULL AND t.k IS NULL) AS n_orphan,
       count(DISTINCT r.gender_cd) FILTER (WHERE r.gender_cd IS NOT NULL AND t.k IS NULL) AS n_orphan_ids
FROM patients r
LEFT JOIN (SELECT DISTINCT gender_code_id AS k FROM gender_codes) t ON t.k = r.gender_cd
UNION ALL
SELECT 'encounter_diagnoses.encounter_id' AS from_column, 'encounters' AS to_table,
       count(*) AS n_rows,
       count(*) FILTER (WHERE r.encounter_id IS NULL) AS n_null,
       count(*) FILTER (WHERE r.encounter_id IS NOT NULL AND t.k IS NULL) AS n_orphan,
       count(DISTINCT r.encounter_id) FILTER (WHERE r.encounter_id IS NOT NULL AND t.k IS NULL) AS n_orphan_ids
FROM encounter_diagnoses r
LEFT JOIN (SELECT DISTINCT encounter_id AS k FROM encounters) t ON t.k = r.encounter_id
UNION ALL
SELECT 'encounter_diagnoses.diagnosis_id' AS from_column, 'diagnoses' AS to_table,
       count(*) AS n_rows,
       count(*) FILTER (WHERE r.diagnosis_id IS NULL) AS n_null,
       count(*) FILTER (WHERE r.diagnosis_id IS NOT NULL AND t.k IS NULL) AS n_orphan,
       count(DISTINCT r.diagnosis_id) FILTER (WHERE r.diagnosis_id IS NOT NULL AND t.k IS NULL) AS n_orphan_ids
FROM encounter_diagnoses r
LEFT JOIN (SELECT DISTINCT diagnosis_id AS k FROM diagnoses) t ON t.k = r.diagnosis_id
UNION ALL
SELECT 'encounter_diagnoses.entered_by_provider_id' AS from_column, 'providers' AS to_table,
       count(*) AS n_rows,
       count(*) FILTER (WHERE r.entered_by_provider_id IS NULL) AS n_null,
       count(*) FILTER (WHERE r.entered_by_provider_id IS NOT NULL AND t.k IS NULL) AS n_orphan,
       count(DISTINCT r.entered_by_provider_id) FILTER (WHERE r.entered_by_provider_id IS NOT NULL AND t.k IS NULL) AS n_orphan_ids
FROM encounter_diagnoses r
LEFT JOIN (SELECT DISTINCT provider_id AS k FROM providers) t ON t.k = r.entered_by_provider_id
