WITH spans AS (
    SELECT patient_nm, dob,
           year(TIMESTAMP '2020-01-01 00:00:00') - year(dob) AS by_year,
           date_diff('day', CAST(dob AS DATE), CAST(TIMESTAMP '2020-01-01 00:00:00' AS DATE)) AS days,
           (date_diff('day', CAST(dob AS DATE), CAST(TIMESTAMP '2020-01-01 00:00:00' AS DATE)) * 24 + hour(TIMESTAMP '2020-01-01 00:00:00') - hour(dob)) AS hours
    FROM patients
)
SELECT patient_nm, dob,
       CAST(by_year AS BIGINT) AS age_by_year,
       CAST(floor(days / 365.242199) AS BIGINT) AS age_by_day,
       CAST(hours AS DOUBLE) / 8766 AS age_decimal,
       CAST(round(CAST(hours AS DOUBLE) / 8766) AS BIGINT) AS age_rounded,
       CAST(hours // 8766 AS BIGINT) AS age_truncated
FROM spans
