WITH its_patients AS (
    SELECT DISTINCT patient_id FROM encounters WHERE provider_id = 1
),
pairs AS (
    SELECT DISTINCT e.provider_id, e.patient_id
    FROM encounters e
    WHERE e.patient_id IN (SELECT patient_id FROM its_patients)
      AND e.provider_id IS NOT NULL AND e.provider_id <> 1
      AND e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00'
)
SELECT p.provider_nm, count(p.provider_nm) AS n_patients
FROM pairs
LEFT JOIN providers p ON p.provider_id = pairs.provider_id
GROUP BY p.provider_nm
