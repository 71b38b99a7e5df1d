SELECT diagnosis_id,
       upper(title) AS title_upper,
       lower(title) AS title_lower,
       CAST(length(rtrim(title)) AS BIGINT) AS title_len,
       ltrim(title) AS title_ltrim,
       substring(title, 1, 2) AS title_substring,
       left(title, 2) AS title_left,
       replace(title, 'LO', 'P!') AS title_replaced
FROM diagnoses
