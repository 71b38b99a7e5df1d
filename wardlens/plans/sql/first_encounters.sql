WITH ranked AS (
    SELECT p.patient_id, p.patient_nm, e.start_dts,
           rank() OVER (PARTITION BY p.patient_id ORDER BY e.start_dts ASC NULLS FIRST) AS enc_rnk
    FROM patients p
    JOIN encounters e ON e.patient_id = p.patient_id
)
SELECT patient_id, patient_nm, start_dts, CAST(enc_rnk AS BIGINT) AS enc_rnk
FROM ranked
WHERE enc_rnk = 1
ORDER BY start_dts ASC NULLS FIRST
