SELECT encounter_id, start_dts, end_dts FROM encounters WHERE end_dts IS NULL
