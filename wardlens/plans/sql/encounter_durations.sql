WITH spans AS (
    SELECT encounter_id, start_dts, end_dts, (date_diff('day', CAST(start_dts AS DATE), CAST(end_dts AS DATE)) * 24 + hour(end_dts) - hour(start_dts)) AS h FROM encounters
)
SELECT encounter_id, start_dts, end_dts,
       CASE
           WHEN start_dts > end_dts THEN CAST(h AS VARCHAR) || ' hours: Not possible!'
           WHEN start_dts < end_dts THEN CAST(h AS VARCHAR) || ' hours'
           WHEN start_dts > TIMESTAMP '2020-01-01 00:00:00' THEN 'Future start date: Not possible!'
           WHEN end_dts > TIMESTAMP '2020-01-01 00:00:00' THEN 'Future end date: Not possible!'
           ELSE 'UNKNOWN'
       END AS duration
FROM spans
