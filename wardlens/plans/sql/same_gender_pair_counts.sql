SELECT gender_cd, count(*) AS n_patients, count(*) * (count(*) - 1) AS n_ordered_pairs
FROM patients
WHERE gender_cd IS NOT NULL
GROUP BY gender_cd
