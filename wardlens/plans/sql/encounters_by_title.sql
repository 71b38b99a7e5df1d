SELECT e.encounter_id, p.provider_nm || ',' || p.title AS name_title
FROM encounters e
JOIN providers p ON p.provider_id = e.provider_id
WHERE e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00' AND lower(rtrim(p.title)) = lower(rtrim('RN'))
