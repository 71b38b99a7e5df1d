WITH visits AS (
    SELECT patient_id, encounter_id, department_id, start_dts,
           lag(start_dts) OVER w AS start_before, lag(department_id) OVER w AS department_before
    FROM encounters
    WHERE deleted_ind <> 1 AND start_dts <= TIMESTAMP '2020-01-01 00:00:00' AND department_id IS NOT NULL
    WINDOW w AS (PARTITION BY patient_id ORDER BY start_dts, encounter_id)
),
numbered AS (
    SELECT *, count(*) FILTER (start_before IS NULL OR start_dts > start_before + INTERVAL 30 DAY)
                  OVER (PARTITION BY patient_id ORDER BY start_dts, encounter_id ROWS UNBOUNDED PRECEDING) AS course
    FROM visits
),
courses AS (
    SELECT patient_id, course, date_diff('day', min(start_dts), max(start_dts)) AS days,
           string_agg(department_id::VARCHAR, '>' ORDER BY start_dts, encounter_id)
               FILTER (start_before IS NULL OR start_dts > start_before + INTERVAL 30 DAY
                       OR department_id <> department_before) AS pathway
    FROM numbered
    GROUP BY patient_id, course
)
SELECT pathway, count(*) AS n_courses, count(DISTINCT patient_id) AS n_patients, quantile_disc(days, 0.5) AS median_days
FROM courses
GROUP BY pathway
