-- Entries beyond the ticket's number of exits, and exits beyond its entries.
WITH seq AS (
  SELECT ticket_id, trading_time, transaction_event, station_id,
         row_number() OVER (PARTITION BY ticket_id, transaction_event
                            ORDER BY trading_time, station_id NULLS FIRST) AS seq
  FROM (SELECT ticket_id, trading_time, transaction_event,
               TRY_CAST(trim(station_id) AS INTEGER) AS station_id
        FROM gate_taps WHERE transaction_event IN ('21', '22'))),
counts AS (
  SELECT ticket_id, count(*) FILTER (WHERE transaction_event = '21') AS n_in,
         count(*) FILTER (WHERE transaction_event = '22') AS n_out
  FROM seq GROUP BY ticket_id)
SELECT s.ticket_id, s.transaction_event, CAST(s.seq AS INTEGER) AS seq, s.trading_time, s.station_id
FROM seq s JOIN counts c USING (ticket_id)
WHERE s.seq > CASE WHEN s.transaction_event = '21' THEN c.n_out ELSE c.n_in END
