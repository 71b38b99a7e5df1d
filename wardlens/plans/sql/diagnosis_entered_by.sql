SELECT encounter_id, encounter_diagnoses_id, diagnosis_id,
       coalesce(CAST(entered_by_provider_id AS VARCHAR), '?') AS entered_by
FROM encounter_diagnoses
ORDER BY entered_by DESC
