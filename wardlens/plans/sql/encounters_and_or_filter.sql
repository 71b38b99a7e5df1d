SELECT patient_id, department_id, start_dts, end_dts
FROM encounters
WHERE patient_id = 1 AND department_id = 2 OR department_id = 4
