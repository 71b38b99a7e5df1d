WITH v AS (
    SELECT patient_id, encounter_id, start_dts
    FROM encounters
    WHERE deleted_ind <> 1 AND start_dts IS NOT NULL AND start_dts <= TIMESTAMP '2020-01-01 00:00:00'
),
gaps AS (
    SELECT patient_id,
           date_diff('day', CAST(start_dts AS DATE),
                     CAST(lead(start_dts) OVER (PARTITION BY patient_id ORDER BY start_dts, encounter_id) AS DATE)) AS gap
    FROM v
)
SELECT patient_id, count(gap) AS n_gaps, max(gap) AS max_gap_days, avg(gap) AS mean_gap_days
FROM gaps
GROUP BY patient_id
HAVING count(gap) >= 1
