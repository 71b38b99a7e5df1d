SELECT start_dts AS "start", end_dts AS "end" FROM encounters WHERE patient_id = 1
