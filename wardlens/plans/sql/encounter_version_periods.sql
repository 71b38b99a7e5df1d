WITH versions AS (
    SELECT *, CAST(NULL AS TIMESTAMP) AS valid_from FROM encounters
    UNION ALL
    SELECT DISTINCT encounter_id, patient_id, provider_id, department_id, start_dts, end_dts, deleted_ind, updated_dts FROM encounter_updates
)
SELECT encounter_id, row_number() OVER w AS version_no, patient_id, provider_id, department_id, start_dts, end_dts, deleted_ind,
    valid_from, lead(valid_from) OVER w AS valid_to, lead(valid_from) OVER w IS NULL AS is_current
FROM versions
WINDOW w AS (PARTITION BY encounter_id ORDER BY valid_from NULLS FIRST)
