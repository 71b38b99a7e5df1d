SELECT encounter_id, patient_id, provider_id, department_id, start_dts, end_dts, deleted_ind
FROM encounters
WHERE patient_id = 1 AND end_dts IS NULL
