WITH carried AS (
    SELECT DISTINCT e.patient_id, ed.diagnosis_id
    FROM encounter_diagnoses ed
    JOIN encounters e ON e.encounter_id = ed.encounter_id
    WHERE e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00'
),
matching AS (
    SELECT diagnosis_id FROM diagnoses WHERE lower(rtrim(title)) = lower(rtrim('Hypertension'))
),
cohort AS (
    SELECT DISTINCT patient_id FROM carried WHERE diagnosis_id IN (SELECT diagnosis_id FROM matching)
)
SELECT c.diagnosis_id, d.code, d.title, count(*) AS n_patients,
       CAST(count(*) AS DOUBLE) / greatest((SELECT count(*) FROM cohort), 1) AS cohort_share
FROM carried c
LEFT JOIN diagnoses d ON d.diagnosis_id = c.diagnosis_id
WHERE c.patient_id IN (SELECT patient_id FROM cohort)
  AND c.diagnosis_id NOT IN (SELECT diagnosis_id FROM matching)
GROUP BY c.diagnosis_id, d.code, d.title
