"""Declared schemas of the raw inputs and of the working tables.

Raw tables are read with these schemas instead of inferring them, so a scan
never needs an extra pass and a drifting source fails loudly.
"""

from __future__ import annotations

from pyspark.sql import types as T

_DEC = T.DecimalType(38, 10)

# Raw fare-gate records as the fare system exports them.
GATE_TAPS = T.StructType([
    T.StructField("reserve", T.IntegerType()),
    T.StructField("sending_time", T.TimestampType()),
    T.StructField("record_number", T.IntegerType()),
    T.StructField("record_seq", T.IntegerType()),
    T.StructField("ticket_id", T.StringType()),
    T.StructField("trading_time", T.TimestampType()),
    T.StructField("card_type", T.StringType()),
    T.StructField("transaction_event", T.StringType()),
    T.StructField("station_id", T.StringType()),
    T.StructField("joint_transaction", T.IntegerType()),
    T.StructField("equipment_number", T.StringType()),
])

# Messages as delivered by the message bus.
TAP_MESSAGES = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("kafka_partition", T.IntegerType()),
    T.StructField("arrival_time", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

# JSON payload of one tap message. Times arrive as epoch milliseconds or as
# 'yyyy-MM-dd HH:mm:ss' text, so they are read as text and converted later.
TAP_PAYLOAD = T.StructType([
    T.StructField("reserve", T.IntegerType()),
    T.StructField("sendingTime", T.StringType()),
    T.StructField("recordNumber", T.IntegerType()),
    T.StructField("recordSeq", T.IntegerType()),
    T.StructField("ticketId", T.StringType()),
    T.StructField("tradingTime", T.StringType()),
    T.StructField("cardType", T.StringType()),
    T.StructField("transactionEvent", T.StringType()),
    T.StructField("stationId", T.StringType()),
    T.StructField("jointTransaction", T.IntegerType()),
    T.StructField("equipmentNumber", T.StringType()),
])

STATION_MASTER = T.StructType([
    T.StructField("cz_id", _DEC),
    T.StructField("cz_name", T.StringType()),
    T.StructField("ljm", T.StringType()),
    T.StructField("cz_xz", T.StringType()),
])

FARE_STATIONS = T.StructType([
    T.StructField("stationid", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("czname", T.StringType()),
    T.StructField("linename", T.StringType()),
])

TRACK_SECTIONS = T.StructType([
    T.StructField("qj_id", _DEC),
    T.StructField("cz1_id", _DEC),
    T.StructField("cz2_id", _DEC),
    T.StructField("qj_sxx", _DEC),
    T.StructField("qj_ljm", T.StringType()),
    T.StructField("qj_length", _DEC),
])

STOP_CALLS = T.StructType([
    T.StructField("lcxh", T.LongType()),
    T.StructField("xh", T.IntegerType()),
    T.StructField("cz_id", _DEC),
    T.StructField("cz_name", T.StringType()),
    T.StructField("arr_time", T.StringType()),
    T.StructField("dep_time", T.StringType()),
])

ROLLING_STOCK = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("formation", T.IntegerType()),
    T.StructField("speed_level", T.StringType()),
    T.StructField("transport_capacity", T.IntegerType()),
    T.StructField("staffing", T.IntegerType()),
])

RAW = {
    "gate_taps": GATE_TAPS,
    "tap_messages": TAP_MESSAGES,
    "station_master": STATION_MASTER,
    "fare_stations": FARE_STATIONS,
    "track_sections": TRACK_SECTIONS,
    "stop_calls": STOP_CALLS,
    "rolling_stock": ROLLING_STOCK,
}

# Working tables.
STATIONS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("line_name", T.StringType()),
    T.StructField("type", T.StringType()),
])

SECTIONS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("station_in", T.IntegerType()),
    T.StructField("station_out", T.IntegerType()),
    T.StructField("section_direction", T.IntegerType()),
    T.StructField("line_name", T.StringType()),
    T.StructField("length", T.DoubleType()),
    T.StructField("travel_time", T.IntegerType()),
])

ROUTES = T.StructType([
    T.StructField("origin", T.IntegerType()),
    T.StructField("destination", T.IntegerType()),
    T.StructField("route_rank", T.IntegerType()),
    T.StructField("raw_cost", T.IntegerType()),
    T.StructField("cost", T.IntegerType()),
    T.StructField("n_edges", T.IntegerType()),
    T.StructField("nodes", T.ArrayType(T.IntegerType())),
])
