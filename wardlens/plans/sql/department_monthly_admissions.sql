SELECT e.department_id, d.department_nm,
       CAST(date_trunc('month', e.start_dts) AS DATE) AS month,
       count(*) AS n_admissions, count(DISTINCT e.patient_id) AS n_patients
FROM encounters e
LEFT JOIN departments d ON d.department_id = e.department_id
WHERE e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY 1, 2, 3
