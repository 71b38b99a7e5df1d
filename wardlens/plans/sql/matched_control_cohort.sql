WITH carrying AS (
    SELECT DISTINCT encounter_id
    FROM encounter_diagnoses
    JOIN diagnoses USING (diagnosis_id)
    WHERE lower(rtrim(title, ' ')) = 'hypertension'
),
seen AS (
    SELECT p.patient_id, p.gender_cd, year(p.dob) AS birth_year, min(e.start_dts) FILTER (c.encounter_id IS NOT NULL) AS index_dts
    FROM patients p
    JOIN encounters e USING (patient_id)
    LEFT JOIN carrying c USING (encounter_id)
    WHERE e.deleted_ind <> 1 AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00'
    GROUP BY ALL
),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY gender_cd, birth_year, index_dts IS NULL ORDER BY patient_id) AS n
    FROM seen
)
SELECT a.patient_id, a.gender_cd, a.birth_year, a.index_dts, b.patient_id AS control_id
FROM numbered a
LEFT JOIN numbered b
    ON b.index_dts IS NULL AND a.gender_cd = b.gender_cd AND a.birth_year = b.birth_year AND a.n = b.n
WHERE a.index_dts IS NOT NULL
