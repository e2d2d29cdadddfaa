-- Transfer edges between different ids of one station name.
WITH transfers AS (
  SELECT CAST(a.cz_id AS INTEGER) AS from_id, CAST(b.cz_id AS INTEGER) AS to_id, a.ljm AS from_line, b.ljm AS to_line
  FROM station_master a JOIN station_master b ON a.cz_name = b.cz_name AND a.cz_id <> b.cz_id)
SELECT from_id, to_id, from_line, to_line, 0 AS section_id, 0 AS direction, 900 AS weight FROM transfers
