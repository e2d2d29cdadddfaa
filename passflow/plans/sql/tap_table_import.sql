-- Raw taps of 2026-03-04 tagged with their trading date.
SELECT *, DATE '2026-03-04' AS trading_date
FROM gate_taps
WHERE CAST(timezone('UTC', trading_time) AS DATE) = DATE '2026-03-04'
