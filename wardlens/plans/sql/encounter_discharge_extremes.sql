SELECT min(end_dts) AS min_end_dts, max(end_dts) AS max_end_dts,
       count(*) AS n_encounters, count(end_dts) AS n_with_end
FROM encounters
