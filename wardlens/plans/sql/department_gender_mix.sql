SELECT e.department_id, d.department_nm, g.gender_code_id AS gender_code, g.gender_title,
       count(*) AS n_encounters, count(DISTINCT e.patient_id) AS n_patients
FROM encounters e
LEFT JOIN patients p ON p.patient_id = e.patient_id
LEFT JOIN gender_codes g ON g.gender_code_id = p.gender_cd
LEFT JOIN departments d ON d.department_id = e.department_id
WHERE e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00'
GROUP BY e.department_id, d.department_nm, g.gender_code_id, g.gender_title
