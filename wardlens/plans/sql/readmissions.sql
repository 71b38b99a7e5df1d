WITH v AS (
    SELECT encounter_id, patient_id, start_dts, end_dts FROM encounters WHERE deleted_ind <> 1 AND start_dts IS NOT NULL AND start_dts <= TIMESTAMP '2020-01-01 00:00:00'
),
idx AS (
    SELECT * FROM v WHERE end_dts IS NOT NULL AND end_dts >= start_dts
),
candidates AS (
    SELECT i.encounter_id, n.encounter_id AS next_id, n.start_dts AS next_start,
           row_number() OVER (PARTITION BY i.encounter_id ORDER BY n.start_dts, n.encounter_id) AS rn
    FROM idx i
    JOIN v n
      ON n.patient_id = i.patient_id AND n.encounter_id <> i.encounter_id
     AND n.start_dts > i.end_dts AND n.start_dts <= i.end_dts + INTERVAL 30 DAY
)
SELECT i.encounter_id, i.patient_id, i.end_dts,
       c.next_id AS next_encounter_id, c.next_start AS next_start_dts,
       c.next_id IS NOT NULL AS is_readmitted
FROM idx i
LEFT JOIN candidates c ON c.encounter_id = i.encounter_id AND c.rn = 1
