-- n-th entry paired with n-th exit of each ticket over the whole table.
WITH seq AS (
  SELECT ticket_id, trading_time, transaction_event, station_id,
         row_number() OVER (PARTITION BY ticket_id, transaction_event
                            ORDER BY trading_time, station_id NULLS FIRST) AS seq
  FROM (SELECT ticket_id, trading_time, transaction_event,
               TRY_CAST(trim(station_id) AS INTEGER) AS station_id
        FROM gate_taps WHERE transaction_event IN ('21', '22')))
SELECT i.ticket_id, CAST(i.seq AS INTEGER) AS seq, i.trading_time AS in_station_time,
       i.station_id AS in_station_id, o.trading_time AS out_station_time,
       o.station_id AS out_station_id, CAST(timezone('UTC', i.trading_time) AS DATE) AS trading_date
FROM seq i JOIN seq o ON i.ticket_id = o.ticket_id AND i.seq = o.seq
WHERE i.transaction_event = '21' AND o.transaction_event = '22'
