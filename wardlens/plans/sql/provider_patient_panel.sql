SELECT provider_id, patient_id, count(*) AS n_encounters,
       min(start_dts) AS first_start, max(start_dts) AS last_start
FROM encounters
WHERE deleted_ind <> 1 AND start_dts IS NOT NULL AND start_dts <= TIMESTAMP '2020-01-01 00:00:00' AND provider_id IS NOT NULL
GROUP BY provider_id, patient_id
