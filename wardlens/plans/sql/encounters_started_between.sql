SELECT patient_id, department_id, start_dts, end_dts
FROM encounters
WHERE start_dts BETWEEN TIMESTAMP '2009-05-23 00:00:00' AND TIMESTAMP '2011-05-11 00:00:00'
