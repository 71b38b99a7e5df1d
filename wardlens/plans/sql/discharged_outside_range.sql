SELECT encounter_id, start_dts, end_dts
FROM encounters
WHERE end_dts < TIMESTAMP '2011-01-01 00:00:00' OR end_dts > TIMESTAMP '2011-12-31 00:00:00'
