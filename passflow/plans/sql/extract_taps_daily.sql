-- Detail taps of 2026-03-04.
SELECT ticket_id, trading_time, transaction_event, station_id,
       CAST(timezone('UTC', trading_time) AS DATE) AS trading_date
FROM gate_taps
WHERE CAST(timezone('UTC', trading_time) AS DATE) = DATE '2026-03-04'
