SELECT p.patient_id, p.patient_nm, e.start_dts,
       CAST(rank() OVER (PARTITION BY p.patient_id ORDER BY e.start_dts DESC NULLS LAST) AS BIGINT) AS enc_rnk
FROM patients p
JOIN encounters e ON e.patient_id = p.patient_id
