SELECT p.patient_id, p.patient_nm, p.dob, p.gender_cd, g.gender_title
FROM patients p
FULL JOIN gender_codes g ON p.gender_cd = g.gender_code_id
