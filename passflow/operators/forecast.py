"""Expected entries and exits of a coming day, from the days before it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.functions.ids import text_id
from passflow.functions.timecols import DAY_SECONDS, utc_date
from passflow.operators.trips import ENTRY, EXIT


def demand_forecast(taps: DataFrame, date: dt.date, minutes: int = 15, days_back: int = 28) -> DataFrame:
    """Expected entries and exits per station and window of ``date``.

    The forecast is the mean of the same time of day over the earlier days of the same kind
    (Monday to Friday, or weekend) among the last ``days_back``, or over all of them if there
    are none of that kind. Neighbouring windows count too, by half of the window's own weight
    each, because a quarter hour of one day says little. Only taps before ``date`` are read. Every
    station with an entry or exit before ``date`` gets a row for each window of the day.
    """
    today = (date - dt.date(1970, 1, 1)).days
    size, event = minutes * 60, F.col("transaction_event")
    seconds = F.unix_seconds("trading_time")
    past = (taps.where((F.col("trading_time") < F.timestamp_seconds(F.lit(today * DAY_SECONDS))) & event.isin(ENTRY, EXIT))
            .select(utc_date("trading_time").alias("day"), F.floor(F.pmod(seconds, F.lit(DAY_SECONDS)) / size).alias("slot"), text_id("station_id").alias("station_id"), event)
            .where("station_id is not null").groupBy("day", "slot", "station_id")
            .agg(F.count(F.when(event == ENTRY, 1)).alias("entries"), F.count(F.when(event == EXIT, 1)).alias("exits")))

    # A row per date at most: the days to learn from.
    days = [r["day"] for r in past.where(F.col("day") >= F.lit(date - dt.timedelta(days=days_back))).select("day").distinct().collect()]
    alike = [d for d in days if (d.weekday() > 4) == (date.weekday() > 4)] or days
    last = DAY_SECONDS // size - 1
    near = F.explode(F.array(*[F.struct(F.lit(s).alias("shift"), F.lit(w).alias("weight")) for s, w in ((-1, 0.25), (0, 0.5), (1, 0.25))]))
    # At the ends of the day the missing neighbour's weight goes to the window itself.
    spread = (past.where(F.col("day").isin(alike)).select("*", near.alias("near"))
              .withColumn("slot", F.greatest(F.lit(0), F.least(F.lit(last), F.col("slot") + F.col("near.shift")))))
    usual = spread.groupBy("station_id", "slot").agg(*[(F.sum(F.col(c) * F.col("near.weight")) / max(len(alike), 1)).alias(c) for c in ("entries", "exits")])
    grid = past.select("station_id").distinct().withColumn("slot", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(last).cast("long"))))
    start = today * DAY_SECONDS + F.col("slot") * size
    return grid.join(usual, ["station_id", "slot"], "left").select(
        F.timestamp_seconds(start).alias("start_time"), F.timestamp_seconds(start + size).alias("end_time"), "station_id",
        *[F.coalesce(c, F.lit(0.0)).alias(c) for c in ("entries", "exits")])
