WITH grouped AS (
    SELECT p.provider_nm, p.title, count(e.encounter_id) AS n_encounters
    FROM providers p
    LEFT JOIN encounters e
      ON e.provider_id = p.provider_id
     AND e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00'
    GROUP BY p.provider_nm, p.title
)
SELECT provider_nm || ',' || title AS name_title, n_encounters,
       CAST(dense_rank() OVER (ORDER BY n_encounters DESC) AS BIGINT) AS ranking
FROM grouped
ORDER BY ranking
