SELECT encounter_id, patient_id, start_dts,
       CAST(row_number() OVER (PARTITION BY patient_id ORDER BY start_dts ASC NULLS FIRST, encounter_id) AS BIGINT)
           AS row_num
FROM encounters
