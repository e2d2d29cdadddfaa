"""Trips rebuilt from each ticket's taps in time order.

Pairing the n-th entry with the n-th exit shifts all later trips of a ticket when one tap is
lost. Here an entry takes the exit that directly follows it, and where there is none, the
passenger most likely left where they next entered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passflow.functions.ids import text_id
from passflow.functions.numbering import DEFAULT_HOT_ROWS, PIECE_SECONDS, dealt, split_hot
from passflow.functions.timecols import utc_date
from passflow.operators.trips import ENTRY, EXIT


def _ahead(taps: DataFrame, keys: list[str]) -> DataFrame:
    """Adds each tap's next tap and next entry within ``keys``.

    The rows are read backwards, so both are found among those already read.
    """
    back = Window.partitionBy(*keys).orderBy(F.desc("tap"))
    return (taps.withColumn("next_tap", F.lag("tap").over(back))
            .withColumn("next_entry", F.last(F.when(F.col("tap.enters"), F.col("tap")), ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1))))


def _hot_ahead(taps: DataFrame) -> DataFrame:
    """As ``_ahead`` for tickets with very many taps: hour by hour, so that no task holds a whole ticket.

    The last taps of an hour look into the first of the hours after it.
    """
    pieces = taps.withColumn("piece", F.floor(F.unix_seconds("tap.trading_time") / PIECE_SECONDS))
    firsts = pieces.groupBy("ticket_id", "piece").agg(F.min("tap").alias("first_tap"), F.min(F.when(F.col("tap.enters"), F.col("tap"))).alias("first_entry"))
    back = Window.partitionBy("ticket_id").orderBy(F.desc("piece"))
    later = firsts.select("ticket_id", "piece", F.lag("first_tap").over(back).alias("later_tap"),
                          F.last("first_entry", ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, -1)).alias("later_entry"))
    found = _ahead(pieces, ["ticket_id", "piece"]).join(later, ["ticket_id", "piece"])
    return found.select("ticket_id", "tap", F.coalesce("next_tap", "later_tap").alias("next_tap"), F.coalesce("next_entry", "later_entry").alias("next_entry"))


def completed_trips(taps: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """One trip per entry, with the recorded exit or the likely exit station.

    Taps that agree in ticket, time, event and station count once. At equal times exits come
    first, then lower station ids, nulls first. ``likely_station_id`` is where the ticket next
    enters. If the next tap is an exit, the trip ends there; otherwise the exit is inferred: its
    station is the likely one and its time unknown. Exits without an entry before them give no trip.
    """
    kept = (taps.where(F.col("transaction_event").isin(ENTRY, EXIT))
            .select("ticket_id", F.struct("trading_time", (F.col("transaction_event") == ENTRY).alias("enters"),
                                          text_id("station_id").alias("station_id")).alias("tap")))
    ordinary, hot = split_hot(kept, ["ticket_id"], hot_rows)
    found = _ahead(dealt(ordinary, ["ticket_id"], taps).distinct(), ["ticket_id"])
    if hot is not None:
        found = found.unionByName(_hot_ahead(hot.distinct()))
    recorded = F.coalesce(~F.col("next_tap.enters"), F.lit(False))
    return found.where("tap.enters").select(
        "ticket_id", utc_date("tap.trading_time").alias("trading_date"), F.col("tap.trading_time").alias("in_station_time"), F.col("tap.station_id").alias("in_station_id"),
        F.when(recorded, F.col("next_tap.trading_time")).alias("out_station_time"),
        F.when(recorded, F.col("next_tap.station_id")).otherwise(F.col("next_entry.station_id")).alias("out_station_id"),
        (~recorded).alias("inferred"), F.col("next_entry.station_id").alias("likely_station_id"))


def inference_hits(trips: DataFrame) -> DataFrame:
    """How often the likely exit station is the recorded one, per trading date."""
    known = trips.where(~F.col("inferred") & F.col("out_station_id").isNotNull() & F.col("likely_station_id").isNotNull())
    return (known.groupBy("trading_date").agg(F.count(F.lit(1)).alias("trips"), F.count(F.when(F.col("out_station_id") == F.col("likely_station_id"), 1)).alias("hits"))
            .withColumn("hit_rate", F.col("hits") / F.col("trips")))
