-- Fare stations with no network id and the taps that name them.
WITH f AS (SELECT TRY_CAST(trim(stationid) AS INTEGER) AS afc_id, czname AS name, linename AS line_name
           FROM fare_stations),
cw AS (SELECT TRY_CAST(trim(f.stationid) AS INTEGER) AS afc_id
       FROM station_master s JOIN fare_stations f ON s.cz_name = f.czname AND s.ljm = f.linename),
t AS (SELECT TRY_CAST(trim(station_id) AS INTEGER) AS afc_id, count(*) AS taps FROM gate_taps GROUP BY 1)
SELECT f.afc_id, f.name, f.line_name, CAST(coalesce(t.taps, 0) AS BIGINT) AS taps
FROM f LEFT JOIN t ON f.afc_id = t.afc_id
WHERE f.afc_id NOT IN (SELECT afc_id FROM cw WHERE afc_id IS NOT NULL)
