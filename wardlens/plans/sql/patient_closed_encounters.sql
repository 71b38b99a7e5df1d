SELECT start_dts, end_dts FROM encounters WHERE patient_id = 1 AND end_dts IS NOT NULL
