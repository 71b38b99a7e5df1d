SELECT e.provider_id AS attending_provider_id, ed.entered_by_provider_id, count(*) AS n_diagnoses
FROM encounter_diagnoses ed
JOIN encounters e ON e.encounter_id = ed.encounter_id
WHERE e.provider_id <> ed.entered_by_provider_id
GROUP BY e.provider_id, ed.entered_by_provider_id
