SELECT m.patient_id, p.patient_nm, count(DISTINCT m.patient_mrn_id) AS n_mrns,
       min(m.patient_mrn_id) AS min_mrn_id, max(m.patient_mrn_id) AS max_mrn_id
FROM patient_mrns m
LEFT JOIN patients p ON p.patient_id = m.patient_id
GROUP BY m.patient_id, p.patient_nm
HAVING count(DISTINCT m.patient_mrn_id) >= 2
