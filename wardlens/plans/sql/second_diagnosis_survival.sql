WITH valid AS (
    SELECT encounter_id, patient_id, CAST(start_dts AS DATE) AS day FROM encounters
    WHERE deleted_ind <> 1 AND start_dts <= TIMESTAMP '2020-01-01 00:00:00'
),
carried AS (
    SELECT v.patient_id, v.day, lower(rtrim(d.title)) AS title
    FROM valid v
    JOIN encounter_diagnoses ed ON ed.encounter_id = v.encounter_id
    JOIN diagnoses d ON d.diagnosis_id = ed.diagnosis_id
),
entries AS (SELECT patient_id, min(day) AS entry FROM carried WHERE title = 'hypertension' GROUP BY patient_id),
events AS (SELECT patient_id, min(day) AS event FROM carried WHERE title = 'chest pain' GROUP BY patient_id),
ends AS (SELECT patient_id, max(day) AS last FROM valid GROUP BY patient_id),
followed AS (
    SELECT coalesce(event, last) - entry AS day_no, event IS NOT NULL AS had_event
    FROM entries JOIN ends USING (patient_id) LEFT JOIN events USING (patient_id)
    WHERE event IS NULL OR event > entry
),
days AS (
    SELECT day_no, count(*) FILTER (had_event) AS n_events, count(*) FILTER (NOT had_event) AS n_censored
    FROM followed GROUP BY day_no
),
risk AS (
    SELECT *, CAST(sum(n_events + n_censored) OVER (ORDER BY day_no DESC) AS BIGINT) AS n_at_risk FROM days
)
SELECT day_no, n_at_risk, n_events, n_censored,
       product(1 - n_events / n_at_risk) OVER (ORDER BY day_no) AS survival
FROM risk
