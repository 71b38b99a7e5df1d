WITH newest AS (
    SELECT encounter_id, deleted_ind,
           row_number() OVER (PARTITION BY encounter_id ORDER BY updated_dts DESC) AS rn
    FROM encounter_updates
),
per_id AS (
    SELECT encounter_id, count(*) AS n_rows, count(DISTINCT updated_dts) AS n_versions,
           min(updated_dts) AS first_updated_dts, max(updated_dts) AS last_updated_dts
    FROM encounter_updates
    GROUP BY encounter_id
)
SELECT h.encounter_id, h.n_rows, h.n_versions, h.n_rows - h.n_versions AS n_exact_repeats,
       h.first_updated_dts, h.last_updated_dts,
       EXISTS (SELECT 1 FROM encounters e WHERE e.encounter_id = h.encounter_id) AS in_base,
       coalesce(n.deleted_ind = 1, false) AS deleted_now
FROM per_id h
JOIN newest n ON n.encounter_id = h.encounter_id AND n.rn = 1
