-- Network stations with working names and integer ids.
SELECT CAST(cz_id AS INTEGER) AS id, cz_name AS name, ljm AS line_name, cz_xz AS type FROM station_master
