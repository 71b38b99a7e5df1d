SELECT provider_id, CAST(date_trunc('month', start_dts) AS DATE) AS month,
       count(*) AS n_encounters, count(DISTINCT patient_id) AS n_patients
FROM encounters
WHERE deleted_ind <> 1 AND start_dts IS NOT NULL AND start_dts <= TIMESTAMP '2020-01-01 00:00:00'
  AND provider_id IS NOT NULL
GROUP BY 1, 2
