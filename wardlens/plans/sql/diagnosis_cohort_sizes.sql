WITH carried AS (
    SELECT DISTINCT ed.diagnosis_id, e.encounter_id, e.patient_id
    FROM encounter_diagnoses ed
    JOIN encounters e ON e.encounter_id = ed.encounter_id
    WHERE e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00'
)
SELECT d.diagnosis_id, d.code, d.title,
       count(DISTINCT c.encounter_id) AS n_encounters, count(DISTINCT c.patient_id) AS n_patients
FROM diagnoses d
LEFT JOIN carried c ON c.diagnosis_id = d.diagnosis_id
GROUP BY d.diagnosis_id, d.code, d.title
