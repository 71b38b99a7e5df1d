SELECT ed.encounter_diagnoses_id, ed.encounter_id, ed.diagnosis_id, d.code, d.title,
       e.patient_id, e.start_dts,
       CASE WHEN e.encounter_id IS NOT NULL THEN coalesce(e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00', false) END AS is_valid_encounter,
       ed.entered_by_provider_id, pr.provider_nm AS entered_by_nm
FROM encounter_diagnoses ed
LEFT JOIN diagnoses d ON d.diagnosis_id = ed.diagnosis_id
LEFT JOIN encounters e ON e.encounter_id = ed.encounter_id
LEFT JOIN providers pr ON pr.provider_id = ed.entered_by_provider_id
