WITH tagged AS (
    SELECT e.encounter_id,
           coalesce(e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00', false) AS is_valid,
           coalesce(e.deleted_ind = 1, false) AS deleted,
           e.deleted_ind IS NULL AS deleted_unknown,
           e.start_dts IS NULL AS no_start,
           coalesce(e.start_dts > TIMESTAMP '2020-01-01 00:00:00', false) AS future_start,
           e.end_dts IS NULL AS no_end,
           coalesce(e.end_dts < e.start_dts, false) AS end_before_start,
           coalesce(e.end_dts > TIMESTAMP '2020-01-01 00:00:00', false) AS future_end,
           pa.patient_id IS NULL AS unknown_patient,
           pr.provider_id IS NULL AS unknown_provider,
           d.department_id IS NULL AS unknown_department
    FROM encounters e
    LEFT JOIN (SELECT DISTINCT patient_id FROM patients) pa ON pa.patient_id = e.patient_id
    LEFT JOIN (SELECT DISTINCT provider_id FROM providers) pr ON pr.provider_id = e.provider_id
    LEFT JOIN (SELECT DISTINCT department_id FROM departments) d ON d.department_id = e.department_id
)
SELECT encounter_id, is_valid,
       concat_ws(',', CASE WHEN deleted THEN 'deleted' END, CASE WHEN deleted_unknown THEN 'deleted_unknown' END, CASE WHEN no_start THEN 'no_start' END, CASE WHEN future_start THEN 'future_start' END, CASE WHEN no_end THEN 'no_end' END, CASE WHEN end_before_start THEN 'end_before_start' END, CASE WHEN future_end THEN 'future_end' END, CASE WHEN unknown_patient THEN 'unknown_patient' END, CASE WHEN unknown_provider THEN 'unknown_provider' END, CASE WHEN unknown_department THEN 'unknown_department' END) AS defects
FROM tagged
