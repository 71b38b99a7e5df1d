SELECT p.patient_id, p.patient_nm, e.start_dts, e.end_dts,
       date_diff('day', CAST(e.start_dts AS DATE), CAST(e.end_dts AS DATE)) AS los_days,
       (date_diff('day', CAST(e.start_dts AS DATE), CAST(e.end_dts AS DATE)) * 24 + hour(e.end_dts) - hour(e.start_dts)) AS los_hours
FROM encounters e
JOIN patients p ON p.patient_id = e.patient_id
