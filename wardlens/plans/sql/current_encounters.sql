WITH all_versions AS (
    SELECT encounter_id, patient_id, provider_id, department_id, start_dts, end_dts, deleted_ind, CAST(NULL AS TIMESTAMP) AS updated_dts, 0 AS src FROM encounters
    UNION ALL
    SELECT encounter_id, patient_id, provider_id, department_id, start_dts, end_dts, deleted_ind, updated_dts, 1 AS src FROM encounter_updates
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY encounter_id ORDER BY src DESC, updated_dts DESC) AS rn
    FROM all_versions
),
current_state AS (
    SELECT encounter_id, patient_id, provider_id, department_id, start_dts, end_dts, deleted_ind, updated_dts FROM ranked WHERE rn = 1
)
SELECT * FROM current_state
