SELECT diagnosis_id, code, title FROM diagnoses WHERE NOT contains(lower(title), lower('HYPER'))
