SELECT d.code, d.title, count(v.encounter_id) AS n_diagnosed
FROM diagnoses d
LEFT JOIN (
    SELECT ed.diagnosis_id, ed.encounter_id
    FROM encounter_diagnoses ed
    JOIN encounters e ON e.encounter_id = ed.encounter_id
    WHERE e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00'
) v ON v.diagnosis_id = d.diagnosis_id
GROUP BY d.diagnosis_id, d.code, d.title
ORDER BY n_diagnosed DESC
