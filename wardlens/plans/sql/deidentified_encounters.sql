WITH valid AS (
    SELECT *, min(start_dts) OVER (PARTITION BY patient_id) AS first_dts FROM encounters
    WHERE deleted_ind <> 1 AND start_dts <= TIMESTAMP '2020-01-01 00:00:00'
),
recorded AS (
    SELECT encounter_id, list(code ORDER BY diagnosis_id) AS codes
    FROM (SELECT DISTINCT encounter_id, diagnosis_id FROM encounter_diagnoses) JOIN diagnoses USING (diagnosis_id)
    GROUP BY encounter_id
)
SELECT sha256('test:encounter:' || v.encounter_id) AS encounter_key, sha256('test:patient:' || v.patient_id) AS patient_key,
    date_diff('day', CAST(first_dts AS DATE), CAST(start_dts AS DATE)) AS day_no,
    CASE WHEN p.dob IS NOT NULL THEN least(year(start_dts) - year(p.dob), 90) END AS age,
    g.gender_title, d.department_nm, coalesce(r.codes, []) AS diagnosis_codes
FROM valid v
LEFT JOIN patients p ON p.patient_id = v.patient_id
LEFT JOIN gender_codes g ON g.gender_code_id = p.gender_cd
LEFT JOIN departments d ON d.department_id = v.department_id
LEFT JOIN recorded r ON r.encounter_id = v.encounter_id
