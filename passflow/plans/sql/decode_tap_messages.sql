-- Typed taps of the bus messages whose payload is a JSON object.
WITH m AS (SELECT message_id, arrival_time, decode(value) AS v FROM tap_messages),
ok AS (SELECT * FROM m WHERE json_valid(v) AND json_type(v) = 'OBJECT'),
decoded AS (
  SELECT message_id,
         TRY_CAST(json_extract_string(v, '$.reserve') AS INTEGER) AS reserve,
         CASE WHEN json_type(v, '$.sendingTime') IN ('UBIGINT', 'BIGINT')
              THEN to_timestamp(CAST(json_extract_string(v, '$.sendingTime') AS BIGINT) / 1000.0)
              ELSE timezone('UTC', TRY_STRPTIME(json_extract_string(v, '$.sendingTime'), '%Y-%m-%d %H:%M:%S')) END
           AS sending_time,
         TRY_CAST(json_extract_string(v, '$.recordNumber') AS INTEGER) AS record_number,
         TRY_CAST(json_extract_string(v, '$.recordSeq') AS INTEGER) AS record_seq,
         json_extract_string(v, '$.ticketId') AS ticket_id,
         CASE WHEN json_type(v, '$.tradingTime') IN ('UBIGINT', 'BIGINT')
              THEN to_timestamp(CAST(json_extract_string(v, '$.tradingTime') AS BIGINT) / 1000.0)
              ELSE timezone('UTC', TRY_STRPTIME(json_extract_string(v, '$.tradingTime'), '%Y-%m-%d %H:%M:%S')) END
           AS trading_time,
         json_extract_string(v, '$.cardType') AS card_type,
         json_extract_string(v, '$.transactionEvent') AS transaction_event,
         json_extract_string(v, '$.stationId') AS station_id,
         TRY_CAST(json_extract_string(v, '$.jointTransaction') AS INTEGER) AS joint_transaction,
         json_extract_string(v, '$.equipmentNumber') AS equipment_number,
         arrival_time
  FROM ok)
SELECT * EXCLUDE (arrival_time) FROM decoded
