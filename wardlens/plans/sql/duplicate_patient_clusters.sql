WITH keyed AS (
    SELECT patient_id, lower(regexp_replace(trim(patient_nm), ' +', ' ', 'g')) AS name_key, dob
    FROM patients
    WHERE dob IS NOT NULL
),
clusters AS (
    SELECT name_key, dob, min(patient_id) AS cluster_id, count(*) AS cluster_size
    FROM keyed
    GROUP BY name_key, dob
    HAVING count(*) >= 2
)
SELECT k.patient_id, c.cluster_id, k.name_key, k.dob, c.cluster_size
FROM keyed k
JOIN clusters c ON c.name_key = k.name_key AND c.dob = k.dob
