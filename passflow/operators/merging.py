"""One layer of taps from the tap table and the message stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.functions.timecols import utc_date
from passflow.streaming.taps import decode_taps

TAP_KEY = ["ticket_id", "trading_time", "transaction_event", "station_id"]


def _is_tap():
    return F.col("ticket_id").isNotNull() & F.col("trading_time").isNotNull()


def merged_taps(table: DataFrame, messages: DataFrame) -> DataFrame:
    """Every tap of both sources once, with how many rows each source has of it.

    Rows that agree in ticket, time, event and station (nulls agree, text is compared
    exactly) are one tap. ``first_sent`` is the earliest known sending time. Messages that
    are no taps are left to ``messages_set_aside``.
    """
    def rows(df: DataFrame, in_table: int) -> DataFrame:
        return df.select(*TAP_KEY, "sending_time", F.lit(in_table).alias("t"), F.lit(1 - in_table).alias("s"))

    both = rows(table, 1).union(rows(decode_taps(messages).where(_is_tap()), 0))
    return (both.groupBy(*TAP_KEY)
            .agg(F.min("sending_time").alias("first_sent"), F.sum("t").alias("table_rows"), F.sum("s").alias("stream_rows"))
            .select(*TAP_KEY, utc_date("trading_time").alias("trading_date"), "first_sent", "table_rows", "stream_rows"))


def messages_set_aside(messages: DataFrame) -> DataFrame:
    """``message_id`` and ``value`` of the messages that hold no tap: those that
    don't decode, and those without a ticket or a trading time."""
    taps = decode_taps(messages).where(_is_tap()).select("message_id")
    return messages.select("message_id", "value").join(taps, "message_id", "left_anti")
