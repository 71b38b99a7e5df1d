SELECT count(*) AS n_encounters, provider_id
FROM encounters
GROUP BY provider_id
ORDER BY n_encounters DESC
