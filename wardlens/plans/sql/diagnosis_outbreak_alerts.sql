WITH valid AS (
    SELECT encounter_id, CAST(date_trunc('week', start_dts) AS DATE) AS week FROM encounters
    WHERE deleted_ind <> 1 AND start_dts <= TIMESTAMP '2020-01-01 00:00:00'
),
cases AS (
    SELECT ed.diagnosis_id, v.week, count(DISTINCT v.encounter_id) AS n
    FROM encounter_diagnoses ed JOIN valid v ON v.encounter_id = ed.encounter_id
    GROUP BY 1, 2
),
judged AS (
    SELECT c.diagnosis_id, c.week, c.n, coalesce(sum(b.n), 0) AS total, coalesce(sum(b.n * b.n), 0) AS squares
    FROM cases c
    LEFT JOIN cases b ON b.diagnosis_id = c.diagnosis_id AND b.week < c.week AND b.week >= c.week - 84
    WHERE c.week - 84 >= (SELECT min(week) FROM valid)
    GROUP BY c.diagnosis_id, c.week, c.n
)
SELECT j.diagnosis_id, d.title, j.week, j.n AS n_cases,
       CAST(total AS DOUBLE) / 12 AS baseline_mean,
       sqrt(CAST(12 * squares - total * total AS DOUBLE)) / 12 AS baseline_sd
FROM judged j LEFT JOIN diagnoses d ON d.diagnosis_id = j.diagnosis_id
WHERE j.n >= 3 AND 12 * j.n > total
  AND (12 * j.n - total) * (12 * j.n - total) > 9 * (12 * squares - total * total)
