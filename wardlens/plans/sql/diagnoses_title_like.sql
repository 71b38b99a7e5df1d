SELECT diagnosis_id, code, title FROM diagnoses WHERE contains(lower(title), lower('HYPER'))
