WITH labelled AS (
    SELECT CASE
               WHEN start_dts > end_dts THEN 'hours: Not possible!'
               WHEN start_dts < end_dts THEN 'hours'
               WHEN start_dts > TIMESTAMP '2020-01-01 00:00:00' THEN 'Future start date: Not possible!'
               WHEN end_dts > TIMESTAMP '2020-01-01 00:00:00' THEN 'Future end date: Not possible!'
               ELSE 'UNKNOWN'
           END AS kind,
           (date_diff('day', CAST(start_dts AS DATE), CAST(end_dts AS DATE)) * 24 + hour(end_dts) - hour(start_dts)) AS h
    FROM encounters
),
kinds AS (
    SELECT * FROM (VALUES
        ('hours', true),
        ('hours: Not possible!', true),
        ('Future start date: Not possible!', false),
        ('Future end date: Not possible!', false),
        ('UNKNOWN', false)) AS k(kind, with_hours)
)
SELECT k.kind, count(l.kind) AS n_encounters,
       CASE WHEN k.with_hours THEN min(l.h) END AS min_hours,
       CASE WHEN k.with_hours THEN max(l.h) END AS max_hours
FROM kinds k
LEFT JOIN labelled l ON l.kind = k.kind
GROUP BY k.kind, k.with_hours
