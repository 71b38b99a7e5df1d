WITH stays AS (
    SELECT * FROM encounters
    WHERE deleted_ind <> 1 AND start_dts <= end_dts AND end_dts <= TIMESTAMP '2020-01-01 00:00:00'
),
opened AS (
    SELECT *, coalesce(start_dts > max(end_dts) OVER (
        PARTITION BY patient_id ORDER BY start_dts, encounter_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ), true) AS opens
    FROM stays
),
numbered AS (
    SELECT *, sum(CAST(opens AS INT)) OVER (PARTITION BY patient_id ORDER BY start_dts, encounter_id ROWS UNBOUNDED PRECEDING) AS episode
    FROM opened
)
SELECT patient_id, min(start_dts) AS episode_start, max(end_dts) AS episode_end, count(*) AS n_encounters,
    count(DISTINCT department_id) AS n_departments, count(DISTINCT provider_id) AS n_providers
FROM numbered
GROUP BY patient_id, episode
