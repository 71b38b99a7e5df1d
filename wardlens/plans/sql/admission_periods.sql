SELECT CASE
           WHEN start_dts < TIMESTAMP '2005-01-01 00:00:00' THEN '1:Before 2005'
           WHEN start_dts < TIMESTAMP '2011-01-01 00:00:00' THEN '2:2005-2010'
           ELSE '3:After 2010'
       END AS date_category,
       count(*) AS n_encounters,
       count(DISTINCT patient_id) AS n_patients
FROM encounters
WHERE deleted_ind <> 1 AND start_dts IS NOT NULL AND start_dts <= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1
