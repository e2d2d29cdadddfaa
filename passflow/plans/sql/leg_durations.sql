-- Running time of every leg in seconds, across midnight too.
WITH c AS (SELECT DISTINCT * FROM stop_calls),
legs AS (
  SELECT a.lcxh AS run_id, a.xh AS stop_no, CAST(a.cz_id AS INTEGER) AS start_station_id,
         CAST(b.cz_id AS INTEGER) AS end_station_id, a.dep_time AS departure_time, b.arr_time AS arrival_time
  FROM c a JOIN c b ON a.lcxh = b.lcxh AND b.xh = a.xh + 1
  WHERE a.dep_time NOT LIKE '%-%' AND b.arr_time NOT LIKE '%-%'),
dur AS (
  SELECT *, CAST(CASE WHEN d < 0 THEN d + 86400 ELSE d END AS INTEGER) AS duration
  FROM (SELECT *, (TRY_CAST(split_part(arrival_time, '.', 1) AS INTEGER) * 3600
                   + TRY_CAST(split_part(arrival_time, '.', 2) AS INTEGER) * 60
                   + TRY_CAST(split_part(arrival_time, '.', 3) AS INTEGER))
                - (TRY_CAST(split_part(departure_time, '.', 1) AS INTEGER) * 3600
                   + TRY_CAST(split_part(departure_time, '.', 2) AS INTEGER) * 60
                   + TRY_CAST(split_part(departure_time, '.', 3) AS INTEGER)) AS d
        FROM legs))
SELECT run_id, stop_no, start_station_id, end_station_id, departure_time, arrival_time, duration FROM dur
