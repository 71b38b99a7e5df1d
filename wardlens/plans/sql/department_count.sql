SELECT count(*) AS n_departments FROM departments
