WITH first_seen AS (
    SELECT e.patient_id, ed.diagnosis_id, min(e.start_dts) AS first_start
    FROM encounter_diagnoses ed
    JOIN encounters e ON e.encounter_id = ed.encounter_id
    WHERE e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00'
    GROUP BY e.patient_id, ed.diagnosis_id
)
SELECT diagnosis_id, CAST(date_trunc('month', first_start) AS DATE) AS month, count(*) AS n_new_patients
FROM first_seen
GROUP BY 1, 2
