-- Fare ids matched to network ids on exact station and line name.
SELECT CAST(s.cz_id AS INTEGER) AS station_id, TRY_CAST(trim(f.stationid) AS INTEGER) AS afc_id
FROM station_master s JOIN fare_stations f ON s.cz_name = f.czname AND s.ljm = f.linename
