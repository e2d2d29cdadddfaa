"""Decode tap messages and land them in the lake with Structured Streaming.

The bus carries one JSON object per tap with camelCase fields. Decoding is
stateless: invalid payloads drop, everything else is appended, so a retried
message lands twice, exactly as it was sent. The file sink and the
checkpoint make the landing exactly-once across stops and restarts: a
restarted query resumes after the last committed batch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passflow import schemas
from passflow.functions.timecols import text_or_millis_to_timestamp, utc_date

# Payload fields in bus order, with the column each lands in.
FIELD_NAMES = [
    ("reserve", "reserve"),
    ("sendingTime", "sending_time"),
    ("recordNumber", "record_number"),
    ("recordSeq", "record_seq"),
    ("ticketId", "ticket_id"),
    ("tradingTime", "trading_time"),
    ("cardType", "card_type"),
    ("transactionEvent", "transaction_event"),
    ("stationId", "station_id"),
    ("jointTransaction", "joint_transaction"),
    ("equipmentNumber", "equipment_number"),
]

# Standard JSON only: Spark's parser is more lenient by default.
STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

TIME_FIELDS = {"sendingTime", "tradingTime"}


def is_object(text: str) -> Column:
    """Whether a column of text holds one valid JSON object and nothing else."""
    # One object alone parses both as a list's only element and as a field's value.
    return F.coalesce(
        F.col(text).rlike(r"^\s*\{")
        & (F.size(F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT)) == 1)
        & F.from_json(F.concat(F.lit('{"m":'), text, F.lit("}")), "m string", STRICT)["m"].isNotNull(), F.lit(False))


def decode_taps(messages: DataFrame, keep: Sequence[str] = ("arrival_time",)) -> DataFrame:
    """Typed tap rows from bus messages (batch or streaming).

    A payload is kept when its UTF-8 text is valid JSON whose top level is an
    object; empty text, words, truncated JSON, ``null``, arrays, anything after
    the object's end, single quotes and raw control characters drop. Of a repeated field name the last value counts.
    Field names match exactly. Columns of the message named in ``keep`` stay. Times are epoch milliseconds or
    'yyyy-MM-dd HH:mm:ss' text in UTC.
    """
    parsed = (messages.withColumn("_text", F.col("value").cast("string")).where(is_object("_text"))
              .withColumn("_p", F.from_json("_text", schemas.TAP_PAYLOAD)))
    cols = []
    for src, dst in FIELD_NAMES:
        c = F.col(f"_p.{src}")
        cols.append((text_or_millis_to_timestamp(c) if src in TIME_FIELDS else c).alias(dst))
    extra = [c for c in ("arrival_time", "value") if c in messages.columns and c in keep]
    return parsed.select("message_id", *cols, *extra)


def read_tap_stream(spark: SparkSession, fmt: str = "kafka", path: str | None = None,
                    **options: str) -> DataFrame:
    """Subscribe to the tap messages.

    With ``fmt="kafka"`` the options are those of Spark's Kafka source
    (``kafka.bootstrap.servers``, ``subscribe``, ``startingOffsets``); the
    Kafka columns are renamed to the message schema, and partition and offset
    together form the ``message_id``. Otherwise files of the
    message schema under ``path`` are read in arrival order of their names;
    ``pathGlobFilter`` and ``maxFilesPerTrigger`` can be passed as options.
    """
    if fmt == "kafka":
        opts = {"startingOffsets": "latest"}
        opts.update(options)
        raw = spark.readStream.format("kafka").options(**opts).load()
        return raw.select((F.shiftleft(F.col("partition").cast("long"), 48) + F.col("offset")).alias("message_id"), "topic",
                          F.col("partition").alias("kafka_partition"),
                          F.col("timestamp").alias("arrival_time"), "key", "value")
    return spark.readStream.format(fmt).schema(schemas.TAP_MESSAGES).options(**options).load(path)


def follow_tap_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the table ``tap_messages`` of a folder, be it one file or a folder of files, about 128 MB at a time."""
    # A pattern, since the file source takes no path of a single file.
    return read_tap_stream(spark, fmt="parquet", path=f"{tables_dir.rstrip('/')}/tap_messages*.parquet", maxBytesPerTrigger=str(128 << 20))


def land_taps(decoded: DataFrame, path: str, checkpoint: str, by: str = "trading",
              available_now: bool = True, query_name: str | None = None) -> StreamingQuery:
    """Append decoded taps to a Parquet folder partitioned by the event date
    (``by="trading"``, column ``trading_date``) or by the arrival date
    (``by="arrival"``, column ``landing_date``). No watermark: late taps are
    never dropped. Returns the started query."""
    if by == "trading":
        out = decoded.withColumn("trading_date", utc_date("trading_time"))
        key = "trading_date"
    elif by == "arrival":
        out = decoded.withColumn("landing_date", utc_date("arrival_time"))
        key = "landing_date"
    else:
        raise ValueError("by must be 'trading' or 'arrival'")
    if "arrival_time" in out.columns:
        out = out.drop("arrival_time")
    writer = (out.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).partitionBy(key))
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start(path)
