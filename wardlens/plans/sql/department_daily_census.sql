WITH stays AS (
    SELECT department_id, CAST(start_dts AS DATE) AS first_day, CAST(end_dts AS DATE) AS last_day
    FROM encounters
    WHERE deleted_ind <> 1 AND start_dts IS NOT NULL AND start_dts <= TIMESTAMP '2020-01-01 00:00:00'
      AND end_dts >= start_dts AND end_dts <= TIMESTAMP '2020-01-01 00:00:00'
),
changes AS (
    SELECT department_id, first_day AS day, 1 AS d FROM stays
    UNION ALL
    SELECT department_id, CAST(last_day + INTERVAL 1 DAY AS DATE) AS day, -1 AS d FROM stays
),
per_day AS (
    SELECT department_id, day, sum(d) AS change FROM changes GROUP BY department_id, day
)
SELECT department_id, day,
       CAST(sum(change) OVER (PARTITION BY department_id ORDER BY day) AS BIGINT) AS n_stays_in_bed
FROM per_day
QUALIFY change <> 0
