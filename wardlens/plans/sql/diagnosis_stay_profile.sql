WITH stays AS (
    SELECT DISTINCT ed.diagnosis_id, e.encounter_id,
           date_diff('day', CAST(e.start_dts AS DATE), CAST(e.end_dts AS DATE)) * 24
               + hour(e.end_dts) - hour(e.start_dts) AS hours
    FROM encounter_diagnoses ed
    JOIN encounters e ON e.encounter_id = ed.encounter_id
    WHERE e.deleted_ind <> 1 AND e.end_dts >= e.start_dts AND e.end_dts <= TIMESTAMP '2020-01-01 00:00:00'
)
SELECT d.diagnosis_id, d.code, d.title, count(s.encounter_id) AS n_stays,
       CAST(quantile_disc(s.hours, 0.5) AS BIGINT) AS median_hours,
       CAST(quantile_disc(s.hours, 0.9) AS BIGINT) AS p90_hours
FROM diagnoses d
LEFT JOIN stays s ON s.diagnosis_id = d.diagnosis_id
GROUP BY d.diagnosis_id, d.code, d.title
