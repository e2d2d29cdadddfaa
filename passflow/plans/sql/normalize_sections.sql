-- Track sections with working names, integer ids and an empty run time.
SELECT CAST(qj_id AS INTEGER) AS id, CAST(cz1_id AS INTEGER) AS station_in, CAST(cz2_id AS INTEGER) AS station_out,
       CAST(qj_sxx AS INTEGER) AS section_direction, qj_ljm AS line_name, CAST(qj_length AS DOUBLE) AS length,
       CAST(NULL AS INTEGER) AS travel_time
FROM track_sections
