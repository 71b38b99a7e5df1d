WITH e AS (
    SELECT *, coalesce(deleted_ind <> 1 AND start_dts IS NOT NULL AND start_dts <= TIMESTAMP '2020-01-01 00:00:00', false) AS v FROM encounters
),
per_patient AS (
    SELECT patient_id, count(*) AS n_encounters, count(*) FILTER (WHERE v) AS n_valid,
           min(start_dts) FILTER (WHERE v) AS first_start, max(start_dts) FILTER (WHERE v) AS last_start,
           count(DISTINCT provider_id) FILTER (WHERE v) AS n_providers,
           count(DISTINCT department_id) FILTER (WHERE v) AS n_departments
    FROM e
    GROUP BY patient_id
),
diagnosed AS (
    SELECT e.patient_id, count(*) AS n_diagnoses
    FROM e
    JOIN encounter_diagnoses ed ON ed.encounter_id = e.encounter_id
    WHERE e.v
    GROUP BY e.patient_id
)
SELECT p.patient_id, p.patient_nm,
       coalesce(a.n_encounters, 0) AS n_encounters, coalesce(a.n_valid, 0) AS n_valid,
       a.first_start, a.last_start,
       coalesce(a.n_providers, 0) AS n_providers, coalesce(a.n_departments, 0) AS n_departments,
       coalesce(g.n_diagnoses, 0) AS n_diagnoses
FROM patients p
LEFT JOIN per_patient a ON a.patient_id = p.patient_id
LEFT JOIN diagnosed g ON g.patient_id = p.patient_id
