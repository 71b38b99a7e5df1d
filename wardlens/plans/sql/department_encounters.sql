SELECT d.department_nm, e.encounter_id, e.start_dts, e.end_dts, p.provider_nm
FROM encounters e
JOIN departments d ON d.department_id = e.department_id
JOIN providers p ON p.provider_id = e.provider_id
WHERE e.department_id = 1 AND e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00'
ORDER BY lower(p.provider_nm), e.start_dts
