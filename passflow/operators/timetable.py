"""Recorded train runs: legs, running times, train operations and slots.

One timetable serves every date, so runs carry times of day only, written
'H.MM.SS' with an unpadded hour; '-' marks a missing time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passflow.functions.ids import decimal_id
from passflow.functions.joins import broadcast_if_small
from passflow.functions.timecols import DAY_SECONDS, colon_seconds, dotted_seconds, dotted_to_colon
from passflow.params import DEFAULT, FlowParams


def timetable_legs(stop_calls: DataFrame) -> DataFrame:
    """Station-to-station legs: call ``xh`` joined to call ``xh + 1`` of the
    same run.

    Exact copies of a call count once. A gap in ``xh`` gives no leg across it
    (a plain ``lead`` would bridge it). Legs whose departure or arrival
    contains '-' drop. Equal legs of different runs all stay.
    """
    calls = stop_calls.distinct()
    a = calls.select(F.col("lcxh").alias("run_id"), F.col("xh").alias("stop_no"),
                     decimal_id("cz_id").alias("start_station_id"),
                     F.col("dep_time").alias("departure_time"))
    b = calls.select(F.col("lcxh").alias("b_run"), (F.col("xh") - 1).alias("b_stop"),
                     decimal_id("cz_id").alias("end_station_id"),
                     F.col("arr_time").alias("arrival_time"))
    legs = a.join(b, (a.run_id == b.b_run) & (a.stop_no == b.b_stop), "inner")
    return (legs.where(~F.col("departure_time").contains("-") & ~F.col("arrival_time").contains("-"))
            .select("run_id", "stop_no", "start_station_id", "end_station_id",
                    "departure_time", "arrival_time"))


def leg_durations(legs: DataFrame) -> DataFrame:
    """Running time in seconds, adding a day when the leg crosses midnight."""
    diff = dotted_seconds("arrival_time") - dotted_seconds("departure_time")
    return legs.withColumn("duration", F.when(diff < 0, diff + DAY_SECONDS).otherwise(diff).cast("int"))


def section_run_times(durations: DataFrame, sections: DataFrame) -> DataFrame:
    """Exact median running time per directed station pair, truncated to whole
    seconds, for every section on that pair.

    ``percentile`` keeps a count per distinct duration and merges partial
    counts, so even a pair with a very large number of legs is aggregated
    without holding its rows in one task.
    """
    medians = (durations.where(F.col("duration").isNotNull())
               .groupBy("start_station_id", "end_station_id")
               .agg(F.percentile("duration", 0.5).alias("median")))
    s = sections.select(F.col("id").alias("section_id"), "station_in", "station_out")
    return (s.join(medians, (s.station_in == medians.start_station_id)
                   & (s.station_out == medians.end_station_id), "inner")
            .select("section_id", "station_in", "station_out",
                    F.col("median").cast("int").alias("run_time")))


def apply_run_times(sections: DataFrame, run_times: DataFrame) -> DataFrame:
    """Keyed update of ``travel_time``: the measured run time where there is
    one, the previous value elsewhere."""
    rt = run_times.select(F.col("section_id").alias("_sid"), "run_time")
    return (sections.join(rt, sections.id == rt._sid, "left")
            .withColumn("travel_time", F.coalesce(F.col("run_time"), F.col("travel_time")).cast("int"))
            .select(*sections.columns))


def train_operations(legs: DataFrame, sections: DataFrame, trains: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Timetable legs on known sections with 'HH:MM:SS' times and a train.

    With N trains in ascending id, the train is the one at position
    1 + ((section_id + departure second of the day) mod N), a deterministic
    spread of the fleet over departures.
    """
    s = sections.select(F.col("id").alias("section_id"), "station_in", "station_out")
    ops = legs.join(s, (legs.start_station_id == s.station_in)
                    & (legs.end_station_id == s.station_out), "inner")
    # The fleet is a small master table; its numbering runs in one task.
    fleet = trains.select("id").withColumn("pos", F.row_number().over(Window.orderBy("id")) - 1)
    n = trains.agg(F.count(F.lit(1)).alias("n_trains"))
    ops = ops.withColumn("_one", F.lit(1)).join(F.broadcast(n.withColumn("_one", F.lit(1))), "_one")
    ops = ops.withColumn("pos", F.pmod(F.col("section_id") + dotted_seconds("departure_time"),
                                       F.col("n_trains")))
    ops = ops.join(broadcast_if_small(fleet, params.max_network_rows), "pos", "inner")
    return ops.select("run_id", "stop_no", "section_id",
                      dotted_to_colon("departure_time").alias("start_time"),
                      dotted_to_colon("arrival_time").alias("end_time"),
                      F.col("id").alias("train_id"))


def departure_slots(operations: DataFrame, granularities: Sequence[int] = (15, 30, 60)) -> DataFrame:
    """One row per departure and grain: slot = floor((60 h + m) / g) of the
    departure's time of day."""
    minute = F.floor(colon_seconds("start_time") / 60)
    return (operations.withColumn("granularity", F.explode(F.array(*[F.lit(g) for g in granularities])))
            .withColumn("slot", F.floor(minute / F.col("granularity")).cast("int"))
            .withColumn("granularity", F.col("granularity").cast("int")))
