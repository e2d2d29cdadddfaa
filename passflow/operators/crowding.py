"""Train capacity per section window, the crowding degree, and the serving
tables the reports read.

One timetable serves every date. A window of g minutes spans exactly one
time-of-day slot of g minutes, so the departures serving it are those with
the same section, grain and slot: capacity is pre-aggregated per
(section, grain, slot) and then equi-joined, instead of a range join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passflow.functions.timecols import minute_of_day, utc_date
from passflow.params import DEFAULT, FlowParams


def attach_section_ids(flow: DataFrame, sections: DataFrame) -> DataFrame:
    """Replace the station pair of section flow rows with the section id.

    A pair with two parallel sections gives a row for each; a pair with no
    section drops.
    """
    s = sections.select(F.col("id").alias("section_id"), "station_in", "station_out")
    return (flow.join(s, (flow.start_station_id == s.station_in) & (flow.end_station_id == s.station_out), "inner")
            .select("section_id", "start_time", "end_time", "granularity", "ds", "flow"))


def slot_capacity(slots: DataFrame, trains: DataFrame) -> DataFrame:
    """Summed transport capacity and seats of the departures of every
    (section, grain, slot), one term per departure."""
    t = trains.select(F.col("id").alias("train_id"), "transport_capacity", "staffing")
    return (slots.join(t, "train_id", "inner")
            .groupBy("section_id", "granularity", "slot")
            .agg(F.sum("transport_capacity").cast("long").alias("transport_capacity"),
                 F.sum("staffing").cast("long").alias("staffing")))


def section_capacity(attached: DataFrame, slots: DataFrame, trains: DataFrame,
                     keep_unserved: bool = False) -> DataFrame:
    """Each section window with the capacity and seats of the departures in
    its slot; windows without a departure drop, or keep null capacity with
    ``keep_unserved``."""
    cap = slot_capacity(slots, trains)
    f = attached.withColumn("slot", F.floor(minute_of_day("start_time") / F.col("granularity")).cast("int"))
    return (f.join(cap, ["section_id", "granularity", "slot"], "left" if keep_unserved else "inner")
            .select("section_id", "start_time", "end_time", "granularity", "ds", "flow",
                    "transport_capacity", "staffing"))


def crowd_degree(loaded: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Crowding degree from flow, seats (``staffing``) and capacity.

    cap = (transport_capacity div 60) * 3. The degree is 0 below the seats;
    above them alpha * (flow - seats) / seats, plus beta * (flow - cap) / cap
    above the capacity. The seats test comes first even when cap < seats. A
    zero divisor that is used gives null.
    """
    seats = F.col("staffing").cast("double")
    cap = (F.floor(F.col("transport_capacity") / 60) * 3).cast("double")
    flow = F.col("flow")
    standing = F.try_divide(F.lit(params.alpha) * (flow - seats), F.when(seats != 0, seats))
    overload = F.try_divide(F.lit(params.beta) * (flow - cap), F.when(cap != 0, cap))
    degree = (F.when(flow < seats, F.lit(0.0))
              .when(flow > cap, standing + overload)
              .otherwise(standing))
    return loaded.withColumn("crowd_degree", degree.cast("double"))


def served_section_flow(crowded: DataFrame) -> DataFrame:
    """Serving rows of section flow: ``ds`` is the UTC date of start_time and
    ``id`` numbers the rows of one ds from 1 in (granularity, section_id,
    start_time) order."""
    rows = crowded.select(utc_date("start_time").alias("ds"), "section_id", "start_time", "end_time",
                          "granularity", "flow", "crowd_degree")
    # A day holds at most (sections x windows per day x grains) rows, a bound
    # set by the network and not by the number of taps, so one task per day
    # numbers it.
    order = Window.partitionBy("ds").orderBy("granularity", "section_id", "start_time")
    numbered = rows.withColumn("id", F.row_number().over(order))
    return numbered.select(F.col("id").cast("long").alias("id"), "ds", "section_id", "start_time",
                           "end_time", "granularity", "flow", "crowd_degree")


def served_station_flow(station_marts: DataFrame) -> DataFrame:
    """Serving rows of station flow, without the total."""
    return station_marts.select(utc_date("start_time").alias("ds"), "station_id", "start_time", "end_time",
                                "granularity", "in_flow", "out_flow")


def served_transfer_flow(transfer_marts: DataFrame) -> DataFrame:
    """Serving rows of transfer flow, without line names."""
    return transfer_marts.select(utc_date("start_time").alias("ds"), "transfer_out_station_id",
                                 "transfer_in_station_id", "start_time", "end_time", "granularity", "flow")
