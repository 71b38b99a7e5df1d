SELECT DISTINCT pa.patient_nm, e.start_dts, pr.provider_nm
FROM encounters e
LEFT JOIN patients pa ON pa.patient_id = e.patient_id
LEFT JOIN providers pr ON pr.provider_id = e.provider_id
WHERE e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00'
  AND e.encounter_id IN (
      SELECT ed.encounter_id
      FROM encounter_diagnoses ed
      JOIN diagnoses d ON d.diagnosis_id = ed.diagnosis_id
      WHERE lower(rtrim(d.title)) = lower(rtrim('Hypertension')))
