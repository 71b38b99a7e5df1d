WITH versions AS (
    SELECT *, CAST(NULL AS TIMESTAMP) AS updated_dts FROM encounters
    UNION ALL
    SELECT DISTINCT encounter_id, patient_id, provider_id, department_id, start_dts, end_dts, deleted_ind, updated_dts FROM encounter_updates
),
newest AS (
    SELECT * FROM versions QUALIFY row_number() OVER (PARTITION BY encounter_id ORDER BY updated_dts DESC NULLS LAST) = 1
),
valid AS (
    SELECT *, CAST(date_trunc('month', start_dts) AS DATE) AS month FROM newest
    WHERE deleted_ind <> 1 AND start_dts <= TIMESTAMP '2020-01-01 00:00:00'
),
recorded AS (SELECT encounter_id, count(*) AS n FROM encounter_diagnoses GROUP BY encounter_id)
SELECT v.department_id, d.department_nm, v.provider_id, p.provider_nm, v.month, count(*) AS n_encounters,
    count(*) FILTER (v.end_dts IS NULL) AS n_open, count(DISTINCT v.patient_id) AS n_patients,
    CAST(coalesce(sum(r.n), 0) AS BIGINT) AS n_diagnoses
FROM valid v
LEFT JOIN recorded r USING (encounter_id)
LEFT JOIN departments d ON d.department_id = v.department_id
LEFT JOIN providers p ON p.provider_id = v.provider_id
GROUP BY ALL
