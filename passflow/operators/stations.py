"""Station master data: working columns and the fare-to-network crosswalk.

The network knows one station id per station and line, so an interchange is
several ids with one name. The fare system has its own ids; the crosswalk
matches the two lists on exact (name, line name).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.functions.ids import decimal_id, text_id
from passflow.functions.timecols import utc_date


def normalize_stations(raw: DataFrame) -> DataFrame:
    """``cz_id, cz_name, ljm, cz_xz`` become ``id, name, line_name, type``."""
    return raw.select(decimal_id("cz_id").alias("id"), F.col("cz_name").alias("name"),
                      F.col("ljm").alias("line_name"), F.col("cz_xz").alias("type"))


def normalize_fare_stations(raw: DataFrame) -> DataFrame:
    """``stationid`` (text with leading zeros) becomes an integer ``id``;
    names and type keep their text exactly."""
    return raw.select(text_id("stationid").alias("id"), F.col("czname").alias("name"),
                      F.col("linename").alias("line_name"), F.col("type"))


def station_crosswalk(fare_stations: DataFrame, stations: DataFrame) -> DataFrame:
    """Pairs (station_id, afc_id) of network and fare ids whose name and line
    name are exactly equal. Null names match nothing; a fare row matching two
    network rows gives two rows."""
    f = fare_stations.select(F.col("id").alias("afc_id"), F.col("name").alias("f_name"),
                             F.col("line_name").alias("f_line"))
    s = stations.select(F.col("id").alias("station_id"), "name", "line_name")
    return (s.join(f, (s.name == f.f_name) & (s.line_name == f.f_line), "inner")
            .select("station_id", "afc_id"))


def unmapped_fare_stations(fare_stations: DataFrame, crosswalk: DataFrame,
                           taps: DataFrame) -> DataFrame:
    """Fare stations with no network id, with how many taps (any event code,
    repeats included) name them."""
    lost = fare_stations.join(crosswalk, fare_stations.id == crosswalk.afc_id, "left_anti")
    counts = taps.groupBy(text_id("station_id").alias("afc_id")).agg(F.count(F.lit(1)).alias("taps"))
    return (lost.select(F.col("id").alias("afc_id"), "name", "line_name")
            .join(counts, "afc_id", "left")
            .select("afc_id", "name", "line_name", F.coalesce("taps", F.lit(0)).cast("long").alias("taps")))


def unmapped_taps_by_day(crosswalk: DataFrame, taps: DataFrame) -> DataFrame:
    """Taps whose fare station has no network id, per UTC date and fare station.

    Stations missing from the fare list count too, and null or non-numeric
    ones under a null id. Taps are counted before the join, so a busy station
    is one row per day in it.
    """
    event = F.col("transaction_event")
    counts = (taps.groupBy(utc_date("trading_time").alias("trading_date"), text_id("station_id").alias("afc_id"))
              .agg(F.count(F.lit(1)).alias("taps"), F.count(F.when(event == "21", 1)).alias("entries"),
                   F.count(F.when(event == "22", 1)).alias("exits")))
    return counts.join(crosswalk.select("afc_id").distinct(), "afc_id", "left_anti").select(
        "trading_date", "afc_id", "taps", "entries", "exits")
