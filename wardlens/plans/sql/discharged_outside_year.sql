SELECT encounter_id, start_dts, end_dts FROM encounters WHERE year(end_dts) <> 2011
