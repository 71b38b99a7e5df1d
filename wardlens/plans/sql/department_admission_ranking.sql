WITH counted AS (
    SELECT d.department_id, d.department_nm, count(*) AS n_admissions
    FROM encounters e
    JOIN departments d ON d.department_id = e.department_id
    WHERE e.deleted_ind <> 1 AND e.start_dts IS NOT NULL AND e.start_dts <= TIMESTAMP '2020-01-01 00:00:00'
      AND e.start_dts >= TIMESTAMP '2005-01-01 00:00:00'
      AND e.start_dts <= TIMESTAMP '2011-12-31 00:00:00'
    GROUP BY d.department_id, d.department_nm
)
SELECT department_nm, n_admissions,
       CAST(dense_rank() OVER (ORDER BY n_admissions DESC) AS BIGINT) AS ranking
FROM counted
ORDER BY ranking
