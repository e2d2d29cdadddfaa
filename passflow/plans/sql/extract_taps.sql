-- Detail taps: four columns plus the UTC trading date.
SELECT ticket_id, trading_time, transaction_event, station_id,
       CAST(timezone('UTC', trading_time) AS DATE) AS trading_date
FROM gate_taps
