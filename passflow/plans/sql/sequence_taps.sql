-- Entries and exits numbered per ticket and event code in time order.
SELECT ticket_id, trading_time, transaction_event, station_id,
       CAST(row_number() OVER (PARTITION BY ticket_id, transaction_event
                               ORDER BY trading_time, station_id NULLS FIRST) AS INTEGER) AS seq
FROM (SELECT ticket_id, trading_time, transaction_event,
             TRY_CAST(trim(station_id) AS INTEGER) AS station_id
      FROM gate_taps WHERE transaction_event IN ('21', '22'))
