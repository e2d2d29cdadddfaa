-- Every ordered pair of different network stations.
SELECT a.id AS origin, b.id AS destination
FROM (SELECT DISTINCT CAST(cz_id AS INTEGER) AS id FROM station_master) a
JOIN (SELECT DISTINCT CAST(cz_id AS INTEGER) AS id FROM station_master) b ON a.id <> b.id
