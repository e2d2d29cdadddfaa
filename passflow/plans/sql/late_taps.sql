-- Taps per trading date sent before or after the next day's 10:00 UTC import.
WITH t AS (
  SELECT CAST(timezone('UTC', trading_time) AS DATE) AS trading_date,
         CASE WHEN sending_time >= timezone('UTC', CAST(CAST(timezone('UTC', trading_time) AS DATE) + 1 AS TIMESTAMP)
                                   + INTERVAL 10 HOUR)
              THEN 'after_import' ELSE 'on_time' END AS band,
         epoch(sending_time) - epoch(trading_time) AS delay
  FROM gate_taps)
SELECT trading_date, band, count(*) AS taps, CAST(floor(max(delay)) AS BIGINT) AS max_delay_seconds
FROM t GROUP BY 1, 2
