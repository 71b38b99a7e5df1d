SELECT d.code, d.title, count(ed.encounter_diagnoses_id) AS n_diagnosed
FROM diagnoses d
LEFT JOIN encounter_diagnoses ed ON ed.diagnosis_id = d.diagnosis_id
GROUP BY d.diagnosis_id, d.code, d.title
ORDER BY n_diagnosed DESC
