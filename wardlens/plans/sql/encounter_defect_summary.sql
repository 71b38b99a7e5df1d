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
),
counts AS (
    SELECT 'deleted' AS defect, count(*) FILTER (WHERE deleted) AS n FROM tagged
    UNION ALL
    SELECT 'deleted_unknown' AS defect, count(*) FILTER (WHERE deleted_unknown) AS n FROM tagged
    UNION ALL
    SELECT 'no_start' AS defect, count(*) FILTER (WHERE no_start) AS n FROM tagged
    UNION ALL
    SELECT 'future_start' AS defect, count(*) FILTER (WHERE future_start) AS n FROM tagged
    UNION ALL
    SELECT 'no_end' AS defect, count(*) FILTER (WHERE no_end) AS n FROM tagged
    UNION ALL
    SELECT 'end_before_start' AS defect, count(*) FILTER (WHERE end_before_start) AS n FROM tagged
    UNION ALL
    SELECT 'future_end' AS defect, count(*) FILTER (WHERE future_end) AS n FROM tagged
    UNION ALL
    SELECT 'unknown_patient' AS defect, count(*) FILTER (WHERE unknown_patient) AS n FROM tagged
    UNION ALL
    SELECT 'unknown_provider' AS defect, count(*) FILTER (WHERE unknown_provider) AS n FROM tagged
    UNION ALL
    SELECT 'unknown_department' AS defect, count(*) FILTER (WHERE unknown_department) AS n FROM tagged
    UNION ALL
    SELECT 'invalid' AS defect, count(*) FILTER (WHERE NOT is_valid) AS n FROM tagged
)
SELECT defect, n AS n_encounters,
       CASE WHEN (SELECT count(*) FROM tagged) > 0
            THEN CAST(n AS DOUBLE) / (SELECT count(*) FROM tagged) ELSE 0.0 END AS share
FROM counts
