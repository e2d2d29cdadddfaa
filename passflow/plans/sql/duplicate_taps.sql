-- Gate records sent more than once, per trading date.
WITH copies AS (
  SELECT *, count(*) AS n FROM gate_taps GROUP BY ALL HAVING count(*) > 1)
SELECT CAST(timezone('UTC', trading_time) AS DATE) AS trading_date, count(*) AS records,
       CAST(sum(n - 1) AS BIGINT) AS extra_rows
FROM copies GROUP BY 1
