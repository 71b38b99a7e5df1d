SELECT e.encounter_id, e.patient_id, p.patient_nm, g.gender_title,
       e.provider_id, pr.provider_nm, pr.title AS provider_title,
       e.department_id, d.department_nm, e.start_dts, e.end_dts,
       coalesce(e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00', false) AS is_valid,
       (date_diff('day', CAST(e.start_dts AS DATE), CAST(e.end_dts AS DATE)) * 24 + hour(e.end_dts) - hour(e.start_dts)) AS los_hours,
       date_diff('day', CAST(e.start_dts AS DATE), CAST(e.end_dts AS DATE)) AS los_days,
       year(e.start_dts) - year(p.dob) AS age_at_admission
FROM encounters e
LEFT JOIN patients p ON p.patient_id = e.patient_id
LEFT JOIN gender_codes g ON g.gender_code_id = p.gender_cd
LEFT JOIN providers pr ON pr.provider_id = e.provider_id
LEFT JOIN departments d ON d.department_id = e.department_id
