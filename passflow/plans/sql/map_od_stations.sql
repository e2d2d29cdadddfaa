-- 15-minute OD mapped from fare ids to network station ids.
WITH seq AS (
  SELECT ticket_id, trading_time, transaction_event, station_id,
         row_number() OVER (PARTITION BY ticket_id, transaction_event
                            ORDER BY trading_time, station_id NULLS FIRST) AS seq
  FROM (SELECT ticket_id, trading_time, transaction_event,
               TRY_CAST(trim(station_id) AS INTEGER) AS station_id
        FROM gate_taps WHERE transaction_event IN ('21', '22'))),
trips AS (
  SELECT i.trading_time AS in_station_time, i.station_id AS in_station_id,
         o.station_id AS out_station_id, CAST(timezone('UTC', i.trading_time) AS DATE) AS trading_date
  FROM seq i JOIN seq o ON i.ticket_id = o.ticket_id AND i.seq = o.seq
  WHERE i.transaction_event = '21' AND o.transaction_event = '22'),
od AS (
  SELECT to_timestamp(floor(epoch(in_station_time) / 900) * 900) AS start,
         to_timestamp(floor(epoch(in_station_time) / 900) * 900 + 900) AS "end",
         in_station_id, out_station_id, count(*) AS passengers, trading_date
  FROM trips GROUP BY 1, 2, 3, 4, 6),
crosswalk AS (
  SELECT CAST(s.cz_id AS INTEGER) AS station_id, TRY_CAST(trim(f.stationid) AS INTEGER) AS afc_id
  FROM station_master s JOIN fare_stations f ON s.cz_name = f.czname AND s.ljm = f.linename)
SELECT od.start, od."end", od.trading_date, a.station_id AS origin, b.station_id AS destination, od.passengers
FROM od JOIN crosswalk a ON od.in_station_id = a.afc_id JOIN crosswalk b ON od.out_station_id = b.afc_id
