WITH feed AS (
    SELECT DISTINCT ON (encounter_id, updated_dts) *
    FROM encounter_updates
),
versions AS (
    SELECT encounter_id, patient_id, provider_id, department_id, start_dts, end_dts, deleted_ind,
           CAST(NULL AS TIMESTAMP) AS updated_dts
    FROM encounters
    WHERE encounter_id IN (SELECT encounter_id FROM feed)
    UNION ALL
    SELECT encounter_id, patient_id, provider_id, department_id, start_dts, end_dts, deleted_ind, updated_dts
    FROM feed
),
paired AS (
    SELECT *,
           lead(patient_id) OVER w AS next_patient_id,
           lead(provider_id) OVER w AS next_provider_id,
           lead(department_id) OVER w AS next_department_id,
           lead(start_dts) OVER w AS next_start_dts,
           lead(end_dts) OVER w AS next_end_dts,
           lead(deleted_ind) OVER w AS next_deleted_ind,
           lead(updated_dts) OVER w AS next_updated_dts
    FROM versions
    WINDOW w AS (PARTITION BY encounter_id ORDER BY updated_dts ASC NULLS FIRST)
)
SELECT encounter_id, updated_dts AS from_updated_dts, next_updated_dts AS to_updated_dts,
       concat_ws(',', CASE WHEN patient_id IS DISTINCT FROM next_patient_id THEN 'patient_id' END,
                     CASE WHEN provider_id IS DISTINCT FROM next_provider_id THEN 'provider_id' END,
                     CASE WHEN department_id IS DISTINCT FROM next_department_id THEN 'department_id' END,
                     CASE WHEN start_dts IS DISTINCT FROM next_start_dts THEN 'start_dts' END,
                     CASE WHEN end_dts IS DISTINCT FROM next_end_dts THEN 'end_dts' END,
                     CASE WHEN deleted_ind IS DISTINCT FROM next_deleted_ind THEN 'deleted_ind' END) AS changed
FROM paired
WHERE next_updated_dts IS NOT NULL
