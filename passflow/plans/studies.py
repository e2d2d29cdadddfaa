"""Named queries and jobs for watching, checking and planning operations.

They build on the chain of ``passflow.plans.pipeline`` and, like those of
``passflow.plans.queries``, take a session and the folder of raw tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from passflow.operators import closures as CL
from passflow.operators import journeys as JN
from passflow.operators import merging as M
from passflow.operators import ridership as RS
from passflow.operators import route_learning as RL
from passflow.operators.crowd_response import crowded_assignment as assign_with_crowding
from passflow.operators.forecast import demand_forecast
from passflow.operators.routes import correct_routes, route_legs
from passflow.plans.jobs import Lake, correct_late_taps
from passflow.plans.pipeline import Pipeline
from passflow.plans.queries import all_routes
from passflow.session import cut_lineage, lake_root
from passflow.sources.lake import replace_partitioned, replace_table
from passflow.sources.tables import read_raw
from passflow.streaming import counts as SC
from passflow.streaming.taps import follow_tap_messages

# Stations of the closure study: all track between them is taken out of service.
CLOSED_BETWEEN = (301009, 301010)
# The day that is forecast from the days before it.
FORECAST_DAY = dt.date(2026, 3, 5)


def _lake(spark: SparkSession, tables_dir: str) -> Lake:
    return Lake(lake_root(spark, tables_dir))


def merge_tap_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge imported and streamed taps into one layer in which each tap stands once.

    Messages that hold no tap are kept beside it, in ``dwd/messages_set_aside``.
    """
    lake = _lake(spark, tables_dir)
    messages = read_raw(spark, tables_dir, "tap_messages")
    replace_table(M.messages_set_aside(messages), lake.path("dwd", "messages_set_aside"))
    merged = M.merged_taps(read_raw(spark, tables_dir, "gate_taps"), messages)
    return replace_partitioned(merged, lake.path("dwd", "merged_taps"), ["trading_date"])


def live_station_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count entries and exits per station and quarter hour from the message stream."""
    lake = _lake(spark, tables_dir)
    path = lake.path("stream", "station_counts")
    SC.count_live(follow_tap_messages(spark, tables_dir), path, lake.path("stream", "_checkpoint_station_counts")).awaitTermination()
    return SC.current_counts(spark, path)


def line_daily_ridership(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boardings, transfers, passenger-kilometres and passenger-hours per date and line."""
    p = Pipeline(spark, tables_dir)
    return RS.line_ridership(p.demand, p.routes.legs, p.edges, p.base_sections, p.params)


def gate_count_verification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assigned entries and exits against gate counts, per hour and station name."""
    p = Pipeline(spark, tables_dir)
    return RS.gate_count_verification(p.raw.gate_taps, p.fare_stations, p.station_marts, p.stations, p.params)


def train_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load and crowding of every train from station to station."""
    p = Pipeline(spark, tables_dir)
    return RS.train_loads(p.demand, p.ride_legs, p.edges, p.train_operations, p.raw.rolling_stock, p.params)


def crowded_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section flow when passengers avoid crowded trains, with the crowding degree."""
    p = Pipeline(spark, tables_dir)
    return assign_with_crowding(p.demand, p.routes.corrected, p.routes.legs, p.edges, p.departure_slots, p.raw.rolling_stock, p.params)


def section_closure_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each section's daily flow before and after the track between two stations closes.

    Passengers left without a route are kept per trading date in ``studies/closure_stranded``.
    """
    p = Pipeline(spark, tables_dir)
    pairs, found, left = CL.rerouted(p.routes.raw, p.edges, *CLOSED_BETWEEN, p.params)
    pairs, found = cut_lineage(pairs), cut_lineage(found)
    replace_table(CL.stranded_passengers(p.demand, pairs, found), _lake(spark, tables_dir).path("studies", "closure_stranded"))
    return CL.closure_impact(p.demand, p.ride_legs, pairs, found, left, p.params)


def track_criticality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers delayed and stranded, and time lost, if each stretch of track closed alone."""
    p = Pipeline(spark, tables_dir)
    return CL.track_criticality(p.demand, p.routes.raw, p.edges, p.params)


def completed_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild trips in time order and infer missing exits; store them by trading date.

    How often the inferred station is right is kept in ``dwd/completed_trips_hits``.
    """
    lake = _lake(spark, tables_dir)
    trips = replace_partitioned(JN.completed_trips(read_raw(spark, tables_dir, "gate_taps")), lake.path("dwd", "completed_trips"), ["trading_date"])
    replace_table(JN.inference_hits(trips), lake.path("dwd", "completed_trips_hits"))
    return trips


def station_demand_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expected entries and exits per station and quarter hour of the forecast day."""
    return demand_forecast(read_raw(spark, tables_dir, "gate_taps"), FORECAST_DAY)


def learned_route_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn from journey times which routes passengers take, and store the shares for assignment."""
    p = Pipeline(spark, tables_dir)
    corrected = correct_routes(all_routes(spark, tables_dir), p.params)
    journeys = RL.journey_times(JN.completed_trips(p.raw.gate_taps), p.crosswalk, p.params)
    found = RL.learned_route_shares(corrected, route_legs(corrected, p.edges, p.params), journeys, p.params)
    path = _lake(spark, tables_dir).path("studies", "learned_route_shares")
    replace_table(found, path)
    return spark.read.schema(found.schema).parquet(path)


def late_tap_correction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correct the flows of past trading dates for late taps; section flow before and after."""
    p = Pipeline(spark, tables_dir)
    legs = {"section_flow": p.ride_legs, "transfer_flow": p.transfer_legs, "station_flow": p.route_ends}
    return correct_late_taps(spark, p, _lake(spark, tables_dir), p.raw.gate_taps, legs, p.params)
