WITH RECURSIVE treated AS (
    SELECT DISTINCT provider_id, patient_id
    FROM encounters
    WHERE deleted_ind <> 1 AND start_dts IS NOT NULL AND start_dts <= TIMESTAMP '2020-01-01 00:00:00' AND provider_id IS NOT NULL
),
links AS (
    SELECT DISTINCT a.provider_id AS a, b.provider_id AS b
    FROM treated a
    JOIN treated b ON a.patient_id = b.patient_id
),
reach(a, b) AS (
    SELECT a, b FROM links
    UNION
    SELECT r.a, l.b FROM reach r JOIN links l ON l.a = r.b
),
components AS (
    SELECT a AS provider_id, min(b) AS component_id FROM reach GROUP BY a
)
SELECT provider_id, component_id, count(*) OVER (PARTITION BY component_id) AS component_size
FROM components
