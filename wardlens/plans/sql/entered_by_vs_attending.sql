SELECT ed.encounter_diagnoses_id, ed.encounter_id, e.provider_id AS attending_provider_id,
       ed.entered_by_provider_id, e.provider_id = ed.entered_by_provider_id AS same_provider
FROM encounter_diagnoses ed
JOIN encounters e ON e.encounter_id = ed.encounter_id
