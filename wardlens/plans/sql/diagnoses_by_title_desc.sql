SELECT diagnosis_id, code, title FROM diagnoses ORDER BY lower(title) DESC
