-- Fare-system stations with integer ids.
SELECT TRY_CAST(trim(stationid) AS INTEGER) AS id, czname AS name, linename AS line_name, type FROM fare_stations
