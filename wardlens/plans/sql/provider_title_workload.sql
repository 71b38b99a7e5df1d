WITH per_title AS (
    SELECT title, count(*) AS n_providers FROM providers GROUP BY title
),
worked AS (
    SELECT p.title, count(*) AS n_encounters, count(DISTINCT e.patient_id) AS n_patients
    FROM encounters e
    JOIN providers p ON p.provider_id = e.provider_id
    WHERE e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00'
    GROUP BY p.title
)
SELECT t.title, t.n_providers,
       coalesce(w.n_encounters, 0) AS n_encounters, coalesce(w.n_patients, 0) AS n_patients
FROM per_title t
LEFT JOIN worked w ON t.title IS NOT DISTINCT FROM w.title
