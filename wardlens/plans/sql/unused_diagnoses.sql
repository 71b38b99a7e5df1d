SELECT d.code, d.title, CAST(0 AS BIGINT) AS n_diagnosed
FROM diagnoses d
WHERE NOT EXISTS (
    SELECT 1
    FROM encounter_diagnoses ed
    JOIN encounters e ON e.encounter_id = ed.encounter_id
    WHERE ed.diagnosis_id = d.diagnosis_id AND e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00')
