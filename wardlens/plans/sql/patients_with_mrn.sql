SELECT DISTINCT patient_id FROM patient_mrns
