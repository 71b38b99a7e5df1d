WITH its_patients AS (
    SELECT DISTINCT patient_id FROM encounters WHERE provider_id = 1
)
SELECT p.provider_nm, count(DISTINCT e.patient_id) AS n_patients
FROM encounters e
JOIN providers p ON p.provider_id = e.provider_id
WHERE e.patient_id IN (SELECT patient_id FROM its_patients)
  AND e.provider_id <> 1 AND e.deleted_ind <> 1
GROUP BY p.provider_nm
ORDER BY n_patients DESC
