SELECT count(*) AS n_encounters FROM encounters WHERE patient_id = 1
