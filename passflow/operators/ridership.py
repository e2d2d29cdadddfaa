"""Ridership per line, trains and their loads, and the check against gate counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passflow.functions.ids import text_id
from passflow.functions.joins import broadcast_if_small, shuffled
from passflow.functions.timecols import DAY_SECONDS, add_seconds, colon_seconds, utc_date, window_start
from passflow.operators.crowding import crowd_degree
from passflow.operators.trips import ENTRY, EXIT
from passflow.params import DEFAULT, FlowParams


def edge_sections(edges: DataFrame) -> DataFrame:
    """The section that the search graph holds for each directed station pair."""
    return edges.where(~F.col("is_transfer")).select("from_id", "to_id", "section_id")


def line_ridership(demand: DataFrame, legs: DataFrame, edges: DataFrame, sections: DataFrame,
                   params: FlowParams = DEFAULT) -> DataFrame:
    """Boardings, transfers, passenger-kilometres and passenger-hours per date and line.

    Passengers get on at a route's first ride leg and at each ride leg behind a transfer;
    they ride on between the other legs. What a passenger of a station pair does on each
    line depends on the network alone, so it is summed over the pair's routes first.
    """
    route = Window.partitionBy("origin", "destination", "route_rank").orderBy("leg_no")
    changed = F.coalesce(F.lag("is_transfer").over(route), F.lit(False))
    lengths = (edge_sections(edges).join(sections.select(F.col("id").alias("section_id"), "length"), "section_id")
               .select("from_id", "to_id", "length"))
    rides = (legs.withColumn("changed", changed).withColumn("first", F.row_number().over(route) == 1).where(~F.col("is_transfer"))
             .join(broadcast_if_small(lengths, params.max_network_rows), ["from_id", "to_id"], "left"))
    share = F.col("share")
    per_pair = rides.groupBy("origin", "destination", F.col("out_line").alias("line_name"), "offset_seconds").agg(
        F.sum(F.when(F.col("changed") | F.col("first"), share).otherwise(0.0)).alias("boardings"),
        F.sum(F.when(F.col("changed"), share).otherwise(0.0)).alias("transfer_boardings"),
        F.sum(share * F.coalesce("length", F.lit(0.0))).alias("passenger_km"),
        F.sum(share * F.col("duration_seconds") / 3600).alias("passenger_hours"))
    figures = ["boardings", "transfer_boardings", "passenger_km", "passenger_hours"]
    return (demand.join(shuffled(per_pair), ["origin", "destination"])
            .groupBy(utc_date(add_seconds("start", F.col("offset_seconds"))).alias("ds"), "line_name")
            .agg(*[F.sum(F.col("passengers") * F.col(f)).alias(f) for f in figures]))


def next_departures(wanted: DataFrame, operations: DataFrame) -> DataFrame:
    """The first departure at or after each wanted second of the day.

    ``wanted`` has ``section_id`` and ``second``. After a day's last departure comes the next
    day's first. Of departures in one second that with the lowest (run_id, stop_no) counts.
    A section has one row per second at most, so a task never holds more than a day.
    """
    trains = (operations.select("section_id", colon_seconds("start_time").alias("second"), F.struct("run_id", "stop_no", "train_id").alias("train"))
              .where("second is not null").groupBy("section_id", "second").agg(F.min("train").alias("train")))
    departure = F.when(F.col("train").isNotNull(), F.struct("second", "train"))
    both = (wanted.select("section_id", "second").distinct().withColumn("train", F.lit(None).cast(trains.schema["train"].dataType)).withColumn("asks", F.lit(True))
            .unionByName(trains.withColumn("asks", F.lit(False))))
    # Backwards through the day, the last departure met is the next one.
    later = Window.partitionBy("section_id").orderBy(F.desc("second")).rangeBetween(Window.unboundedPreceding, 0)
    found = both.select("section_id", "second", "asks", F.last(departure, ignorenulls=True).over(later).alias("next"),
                        F.min(departure).over(Window.partitionBy("section_id")).alias("first"))
    taken = F.coalesce("next", "first")
    return (found.where("asks").withColumn("taken", taken)
            .select("section_id", "second", (F.col("taken.second") - F.col("second") + F.when(F.col("next").isNull(), DAY_SECONDS).otherwise(0)).alias("wait"),
                    "taken.train.run_id", "taken.train.stop_no", "taken.train.train_id"))


def train_loads(demand: DataFrame, ride_legs: DataFrame, edges: DataFrame, operations: DataFrame, trains: DataFrame,
                params: FlowParams = DEFAULT) -> DataFrame:
    """Passengers aboard each train on each section, and how crowded it is.

    Every assigned passenger boards the first departure on the section at or after the
    ride's start, however full. Sections without departures give one row with their load.
    ``ride_legs`` are the ride legs of a pair's routes summed by edge and clock offset.
    """
    sections = broadcast_if_small(edge_sections(edges), params.max_network_rows)
    boarding = (demand.join(shuffled(ride_legs), ["origin", "destination"]).join(sections, ["from_id", "to_id"])
                .groupBy("section_id", F.unix_seconds(add_seconds("start", F.col("offset_seconds"))).alias("at"))
                .agg(F.sum(F.col("passengers") * F.col("share")).alias("flow"))
                .withColumn("second", F.pmod("at", F.lit(DAY_SECONDS)).cast("int")))
    aboard = (boarding.join(next_departures(boarding, operations), ["section_id", "second"], "left")
              .groupBy("section_id", F.timestamp_seconds(F.col("at") + F.col("wait")).alias("departure_time"), "run_id", "stop_no", "train_id")
              .agg(F.sum("flow").alias("flow")))
    fleet = broadcast_if_small(trains.select(F.col("id").alias("train_id"), "transport_capacity", "staffing"), params.max_network_rows)
    return crowd_degree(aboard.join(fleet, "train_id", "left"), params).select(
        "section_id", "departure_time", "run_id", "stop_no", "train_id", F.col("flow").alias("load"),
        F.when(F.col("train_id").isNotNull(), F.col("crowd_degree")).alias("crowd_degree"))


def gate_count_verification(taps: DataFrame, fare_stations: DataFrame, station_marts: DataFrame, stations: DataFrame,
                            params: FlowParams = DEFAULT) -> DataFrame:
    """Assigned entries and exits beside the gates' own counts, per hour and station name.

    Gate records count each time they were sent. Taps whose station is unknown to the fare
    system count under a null name. Both sides are reduced to a row per hour and station
    before names are looked up, and a count missing on one side is 0.
    """
    event = F.col("transaction_event")
    gates = (taps.where(event.isin(ENTRY, EXIT)).groupBy(window_start("trading_time", 60).alias("start_time"), text_id("station_id").alias("id"))
             .agg(F.count(F.when(event == ENTRY, 1)).alias("gate_entries"), F.count(F.when(event == EXIT, 1)).alias("gate_exits")))
    assigned = station_marts.where("granularity = 60").select("start_time", F.col("station_id").alias("id"), "in_flow", "out_flow")

    def named(df: DataFrame, names: DataFrame) -> DataFrame:
        return df.join(broadcast_if_small(names.select("id", "name"), params.max_network_rows), "id", "left")

    both = named(gates, fare_stations).unionByName(named(assigned, stations), allowMissingColumns=True)
    total = both.groupBy("start_time", "name").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("gate_entries", "gate_exits")],
        F.coalesce(F.sum("in_flow"), F.lit(0.0)).alias("assigned_entries"), F.coalesce(F.sum("out_flow"), F.lit(0.0)).alias("assigned_exits"))
    ratio = lambda a, g: F.when(F.col(g) != 0, F.col(a) / F.col(g))
    return total.select("start_time", "name", "gate_entries", "assigned_entries", ratio("assigned_entries", "gate_entries").alias("entry_ratio"),
                        "gate_exits", "assigned_exits", ratio("assigned_exits", "gate_exits").alias("exit_ratio"))
