SELECT p.patient_id, p.patient_nm, count(DISTINCT e.provider_id) AS n_providers
FROM encounters e
JOIN patients p ON p.patient_id = e.patient_id
WHERE e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY p.patient_id, p.patient_nm
ORDER BY n_providers DESC
