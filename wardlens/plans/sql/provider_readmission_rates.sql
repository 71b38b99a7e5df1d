WITH v AS (
    SELECT encounter_id, patient_id, provider_id, start_dts, end_dts
    FROM encounters
    WHERE deleted_ind <> 1 AND start_dts IS NOT NULL AND start_dts <= TIMESTAMP '2020-01-01 00:00:00'
),
idx AS (
    SELECT * FROM v WHERE end_dts >= start_dts AND end_dts <= TIMESTAMP '2020-01-01 00:00:00'
),
readmitted AS (
    SELECT DISTINCT i.encounter_id
    FROM idx i
    JOIN v n
      ON n.patient_id = i.patient_id AND n.encounter_id <> i.encounter_id
     AND n.start_dts > i.end_dts AND n.start_dts <= i.end_dts + INTERVAL 30 DAY
)
SELECT i.provider_id, p.provider_nm,
       count(*) AS n_discharges,
       count(r.encounter_id) AS n_readmitted,
       CAST(count(r.encounter_id) AS DOUBLE) / count(*) AS readmission_rate
FROM idx i
LEFT JOIN readmitted r ON r.encounter_id = i.encounter_id
LEFT JOIN providers p ON p.provider_id = i.provider_id
GROUP BY i.provider_id, p.provider_nm
