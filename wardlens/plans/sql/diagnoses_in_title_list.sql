SELECT diagnosis_id, code, title
FROM diagnoses
WHERE lower(rtrim(title)) IN (lower(rtrim('Shortness of breath')), lower(rtrim('Chest pain')))
