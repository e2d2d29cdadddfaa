-- Sections with travel time from the measured medians.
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
sections AS (
  SELECT CAST(qj_id AS INTEGER) AS id, CAST(cz1_id AS INTEGER) AS station_in, CAST(cz2_id AS INTEGER) AS station_out,
         CAST(qj_sxx AS INTEGER) AS section_direction, qj_ljm AS line_name, CAST(qj_length AS DOUBLE) AS length
  FROM track_sections),
run_times AS (
  SELECT s.id AS section_id, s.station_in, s.station_out, CAST(trunc(m.median) AS INTEGER) AS run_time
  FROM sections s JOIN (SELECT start_station_id, end_station_id, quantile_cont(duration, 0.5) AS median
                        FROM dur WHERE duration IS NOT NULL GROUP BY 1, 2) m
    ON s.station_in = m.start_station_id AND s.station_out = m.end_station_id),
timed AS (
  SELECT s.id, s.station_in, s.station_out, s.section_direction, s.line_name, s.length, r.run_time AS travel_time
  FROM sections s LEFT JOIN run_times r ON s.id = r.section_id),
pace AS (
  SELECT sum(CAST(travel_time AS DOUBLE)) / sum(length) AS pace FROM timed WHERE travel_time IS NOT NULL)
SELECT id, station_in, station_out, section_direction, line_name, length, travel_time FROM timed
