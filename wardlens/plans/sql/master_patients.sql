WITH keyed AS (
    SELECT *, lower(regexp_replace(trim(patient_nm), ' +', ' ', 'g')) AS name,
        CASE WHEN dob IS NULL THEN patient_id END AS alone
    FROM patients
),
records AS (SELECT *, min(patient_id) OVER (PARTITION BY name, dob, alone) AS master_id FROM keyed),
persons AS (
    SELECT master_id, arg_min(patient_nm, patient_id) AS patient_nm, min(dob) AS dob, arg_min(gender_cd, patient_id) AS gender_cd,
        count(*) AS n_records
    FROM records GROUP BY master_id
),
mrns AS (SELECT master_id, count(*) AS n FROM patient_mrns JOIN records USING (patient_id) GROUP BY master_id),
visits AS (SELECT master_id, count(*) AS n FROM encounters JOIN records USING (patient_id) GROUP BY master_id)
SELECT master_id AS patient_id, patient_nm, dob, gender_cd, n_records, coalesce(mrns.n, 0) AS n_mrns, coalesce(visits.n, 0) AS n_encounters
FROM persons LEFT JOIN mrns USING (master_id) LEFT JOIN visits USING (master_id)
