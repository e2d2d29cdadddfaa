-- Time-of-day slot of every departure at 15, 30 and 60 minutes.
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
        FROM legs)),
ops AS (
  SELECT l.run_id, l.stop_no, s.id AS section_id,
         lpad(split_part(l.departure_time, '.', 1), 2, '0') || ':' || split_part(l.departure_time, '.', 2) || ':'
           || split_part(l.departure_time, '.', 3) AS start_time,
         lpad(split_part(l.arrival_time, '.', 1), 2, '0') || ':' || split_part(l.arrival_time, '.', 2) || ':'
           || split_part(l.arrival_time, '.', 3) AS end_time,
         (TRY_CAST(split_part(l.departure_time, '.', 1) AS INTEGER) * 3600
          + TRY_CAST(split_part(l.departure_time, '.', 2) AS INTEGER) * 60
          + TRY_CAST(split_part(l.departure_time, '.', 3) AS INTEGER)) AS dep_second
  FROM legs l JOIN (SELECT CAST(qj_id AS INTEGER) AS id, CAST(cz1_id AS INTEGER) AS station_in,
                           CAST(cz2_id AS INTEGER) AS station_out FROM track_sections) s
    ON l.start_station_id = s.station_in AND l.end_station_id = s.station_out),
fleet AS (SELECT id, row_number() OVER (ORDER BY id) AS pos, count(*) OVER () AS n FROM rolling_stock),
assigned AS (
  SELECT o.run_id, o.stop_no, o.section_id, o.start_time, o.end_time, f.id AS train_id
  FROM ops o JOIN fleet f ON f.pos = 1 + ((o.section_id + o.dep_second) % f.n))
SELECT a.*, CAST(g AS INTEGER) AS granularity,
       CAST(floor((60 * CAST(split_part(start_time, ':', 1) AS INTEGER)
                   + CAST(split_part(start_time, ':', 2) AS INTEGER)) / g) AS INTEGER) AS slot
FROM assigned a CROSS JOIN (VALUES (15), (30), (60)) AS grains(g)
