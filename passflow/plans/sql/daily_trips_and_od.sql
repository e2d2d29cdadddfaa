-- OD at every grain from the taps of 2026-03-04 alone, paired over that day.
WITH day AS (
  SELECT * FROM gate_taps WHERE CAST(timezone('UTC', trading_time) AS DATE) = DATE '2026-03-04'),
seq AS (
  SELECT ticket_id, trading_time, transaction_event, station_id,
         row_number() OVER (PARTITION BY ticket_id, transaction_event
                            ORDER BY trading_time, station_id NULLS FIRST) AS seq
  FROM (SELECT ticket_id, trading_time, transaction_event,
               TRY_CAST(trim(station_id) AS INTEGER) AS station_id
        FROM day WHERE transaction_event IN ('21', '22'))),
trips AS (
  SELECT i.trading_time AS in_station_time, i.station_id AS in_station_id, o.station_id AS out_station_id
  FROM seq i JOIN seq o ON i.ticket_id = o.ticket_id AND i.seq = o.seq
  WHERE i.transaction_event = '21' AND o.transaction_event = '22')
SELECT to_timestamp(floor(epoch(in_station_time) / (g * 60)) * g * 60) AS start,
       to_timestamp(floor(epoch(in_station_time) / (g * 60)) * g * 60 + g * 60) AS "end",
       in_station_id, out_station_id, count(*) AS passengers, DATE '2026-03-04' AS trading_date,
       CAST(g AS INTEGER) AS granularity
FROM trips CROSS JOIN (VALUES (15), (30), (60)) AS grains(g)
GROUP BY 1, 2, 3, 4, 7
