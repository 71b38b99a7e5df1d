SELECT provider_nm, count(provider_id) AS n_providers, min(provider_id) AS min_provider_id,
       max(provider_id) AS max_provider_id, count(DISTINCT title) AS n_titles
FROM providers
GROUP BY provider_nm
HAVING count(provider_id) >= 2
