SELECT encounter_id, patient_id, provider_id, department_id, start_dts, end_dts, deleted_ind
FROM encounters
WHERE start_dts >= TIMESTAMP '2011-04-02 00:00:00' AND start_dts < TIMESTAMP '2011-04-03 00:00:00'
