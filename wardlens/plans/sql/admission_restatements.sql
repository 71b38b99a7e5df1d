WITH versions AS (
    SELECT encounter_id, start_dts, deleted_ind, CAST(NULL AS TIMESTAMP) AS updated_dts FROM encounters
    UNION
    SELECT encounter_id, start_dts, deleted_ind, updated_dts FROM encounter_updates
    WHERE updated_dts <= TIMESTAMP '2020-01-01 00:00:00'
),
months AS (
    SELECT DISTINCT encounter_id, date_trunc('month', start_dts) AS month FROM versions
    WHERE date_trunc('month', start_dts) + INTERVAL 1 MONTH <= TIMESTAMP '2020-01-01 00:00:00'
),
moments AS (
    SELECT encounter_id, month, 'first' AS moment, month + INTERVAL 1 MONTH AS t FROM months
    UNION ALL
    SELECT encounter_id, month, 'now', TIMESTAMP '2020-01-01 00:00:00' FROM months
),
states AS (
    SELECT m.encounter_id, m.month, m.moment, v.start_dts, v.deleted_ind
    FROM moments m
    JOIN versions v ON v.encounter_id = m.encounter_id AND (v.updated_dts IS NULL OR v.updated_dts <= m.t)
    QUALIFY row_number() OVER (PARTITION BY m.encounter_id, m.month, m.moment ORDER BY v.updated_dts DESC NULLS LAST) = 1
),
counted AS (
    SELECT encounter_id, month, bool_or(moment = 'first') AS at_first, bool_or(moment = 'now') AS at_now
    FROM states
    WHERE deleted_ind <> 1 AND date_trunc('month', start_dts) = month
    GROUP BY encounter_id, month
)
SELECT CAST(month AS DATE) AS month,
       count(*) FILTER (at_first) AS n_first,
       count(*) FILTER (at_now) AS n_now,
       count(*) FILTER (at_now AND NOT at_first) AS n_added,
       count(*) FILTER (at_first AND NOT at_now) AS n_removed
FROM counted
GROUP BY month
