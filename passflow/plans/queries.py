"""Named queries and jobs over one folder of raw tables.

Each function takes a session and the folder holding the raw Parquet tables
(``gate_taps``, ``tap_messages``, ``station_master``, ``fare_stations``,
``track_sections``, ``stop_calls``, ``rolling_stock``) and returns a
DataFrame. Jobs also write their tables to the lake folder of that input
(see ``passflow.session.lake_root``) and return a scan of what they wrote.

Report and daily-job parameters default to the values below; the operators
in ``passflow.operators`` and the jobs in ``passflow.plans.jobs`` take them
as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from passflow.functions.joins import broadcast_if_small
from passflow.operators import assignment as A
from passflow.operators import network as N
from passflow.operators import reports as RP
from passflow.operators import routes as R
from passflow.operators import stations as S
from passflow.operators import trips as P
from passflow.plans import jobs as J
from passflow.plans.pipeline import Network, Pipeline
from passflow.session import cut_lineage, lake_root
from passflow.sources.lake import replace_partitioned
from passflow.sources.tables import read_raw
from passflow.streaming import taps as ST

# The business day the daily jobs and day reports run for by default.
BUSINESS_DAY = dt.date(2026, 3, 4)
# Recent-flow report: the day it looks back from, and how many days.
RECENT_AS_OF = dt.date(2026, 3, 8)
RECENT_DAYS = 3
# Section of the default flow-series report.
SERIES_SECTION = 70001
# Columns of the daily flow matrix: one week of dates.
MATRIX_DATES = [dt.date(2026, 3, 2) + dt.timedelta(days=i) for i in range(7)]
# Busiest-sections report: sections kept per frame.
BUSIEST_K = 20
# Section sample: draws and seed.
SAMPLE_N = 10
SAMPLE_SEED = 20260308


def _lake(spark: SparkSession, tables_dir: str) -> J.Lake:
    return J.Lake(lake_root(spark, tables_dir))


# ------------------------------------------------------------------ ingest

def decode_tap_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed tap rows of every bus message whose payload is a JSON object."""
    return ST.decode_taps(read_raw(spark, tables_dir, "tap_messages")).drop("arrival_time")


def _land(spark: SparkSession, tables_dir: str, by: str) -> DataFrame:
    lake = _lake(spark, tables_dir)
    folder = lake.path("stream", f"taps_by_{by}")
    query = ST.land_taps(ST.decode_taps(ST.follow_tap_messages(spark, tables_dir)), folder, lake.path("stream", f"_checkpoint_{by}"), by=by)
    query.awaitTermination()
    return spark.read.schema(J.landed_schema(by)).parquet(folder)


def tap_stream_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream the bus messages into the lake partitioned by event date and
    return everything landed so far; a rerun resumes from the checkpoint."""
    return _land(spark, tables_dir, "trading")


def tap_stream_landing_by_arrival(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As ``tap_stream_landing``, partitioned by the day messages arrived."""
    return _land(spark, tables_dir, "arrival")


def tap_table_import(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the business day's raw taps into the lake's raw layer."""
    return J.import_taps(spark, read_raw(spark, tables_dir, "gate_taps"), _lake(spark, tables_dir), BUSINESS_DAY)


# ------------------------------------------------------------------ trips and OD

def extract_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Detail taps: ticket, time, event code and station, with the UTC trading date."""
    return P.extract_taps(read_raw(spark, tables_dir, "gate_taps"))


def extract_taps_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the business day's detail taps to the lake, replacing that date."""
    return J.extract_taps_daily(spark, read_raw(spark, tables_dir, "gate_taps"), _lake(spark, tables_dir),
                                BUSINESS_DAY)


def sequence_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ticket's entries numbered by time, and its exits separately."""
    return P.sequence_taps(read_raw(spark, tables_dir, "gate_taps")).drop("trading_date")


def pair_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips: each ticket's n-th entry paired with its n-th exit over the whole table."""
    return P.pair_trips(read_raw(spark, tables_dir, "gate_taps"))


def pair_trips_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips with the numbering restarted on every trading date."""
    return P.pair_trips(read_raw(spark, tables_dir, "gate_taps"), per_day=True)


def pair_trips_valid_only(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips whose exit does not precede their entry."""
    return P.pair_trips(read_raw(spark, tables_dir, "gate_taps"), valid_only=True)


def unpaired_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry and exit taps left without a partner, for data-quality review."""
    return P.unpaired_taps(read_raw(spark, tables_dir, "gate_taps"))


def od_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trips per 15-minute entry window, origin, destination and date."""
    return P.od_matrix(P.pair_trips(read_raw(spark, tables_dir, "gate_taps")), 15)


def od_matrices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """OD counts at 15, 30 and 60 minutes, tagged with the granularity."""
    return P.od_matrices(P.pair_trips(read_raw(spark, tables_dir, "gate_taps")))


def daily_trips_and_od(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair the business day's taps alone and write its trips and OD matrices."""
    lake = _lake(spark, tables_dir)
    return J.daily_trips_and_od(spark, read_raw(spark, tables_dir, "gate_taps"), lake, BUSINESS_DAY)


def od_export_shifted(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the business day's OD rows relabelled to the following date."""
    od = P.od_matrices(P.pair_trips(read_raw(spark, tables_dir, "gate_taps")))
    return J.export_shifted_od(spark, od, _lake(spark, tables_dir), BUSINESS_DAY)


def late_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taps per trading date sent before or after the next day's 10:00 UTC
    import, i.e. those the daily chain misses until the date is re-run."""
    return P.late_taps(read_raw(spark, tables_dir, "gate_taps"))


def duplicate_taps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gate records sent more than once, per trading date."""
    return P.duplicate_taps(read_raw(spark, tables_dir, "gate_taps"))


# ------------------------------------------------------------------ stations

def normalize_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network stations with working column names and integer ids."""
    return Network(spark, tables_dir).stations


def normalize_fare_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare-system stations in the same four columns, ids as integers."""
    return Network(spark, tables_dir).fare_stations


def normalize_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Track sections with working names, integer ids and an empty run time."""
    return Network(spark, tables_dir).base_sections


def station_crosswalk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare ids matched to network ids on exact station and line name."""
    return Network(spark, tables_dir).crosswalk


def unmapped_fare_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fare stations without a network id and how many taps name them."""
    net = Network(spark, tables_dir)
    return S.unmapped_fare_stations(net.fare_stations, net.crosswalk, net.raw.gate_taps)


def unmapped_taps_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Taps lost before assignment, per day and fare station without a network id."""
    net = Network(spark, tables_dir)
    return S.unmapped_taps_by_day(net.crosswalk, net.raw.gate_taps)


def station_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the network station table; a rerun replaces it."""
    net = Network(spark, tables_dir)
    return J.store_dimension(spark, net.stations, _lake(spark, tables_dir), "stations")


def fare_station_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fare station table; a rerun replaces it."""
    net = Network(spark, tables_dir)
    return J.store_dimension(spark, net.fare_stations, _lake(spark, tables_dir), "fare_stations")


def crosswalk_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the fare-to-network crosswalk; a rerun replaces it."""
    net = Network(spark, tables_dir)
    return J.store_dimension(spark, net.crosswalk, _lake(spark, tables_dir), "crosswalk")


def section_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the section table; a rerun replaces it."""
    net = Network(spark, tables_dir)
    return J.store_dimension(spark, net.base_sections, _lake(spark, tables_dir), "sections")


# ------------------------------------------------------------------ timetable

def timetable_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs between consecutive stop calls of each recorded run."""
    return Network(spark, tables_dir).timetable_legs


def leg_durations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running time of every leg in seconds, across midnight too."""
    return Network(spark, tables_dir).leg_durations


def section_run_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Truncated exact median running time of each section."""
    return Network(spark, tables_dir).run_times


def apply_run_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sections with travel times filled from the measured medians."""
    return Network(spark, tables_dir).sections


def run_time_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recompute run times and store a new section snapshot."""
    net = Network(spark, tables_dir)
    return J.store_dimension(spark, net.sections, _lake(spark, tables_dir), "sections_timed")


def timetable_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the timetable legs; a rerun replaces them."""
    net = Network(spark, tables_dir)
    return J.store_dimension(spark, net.timetable_legs, _lake(spark, tables_dir), "timetable_legs")


def train_operations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs on known sections with 'HH:MM:SS' times and a train."""
    return Network(spark, tables_dir).train_operations


def train_operation_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the train operations used for crowding."""
    net = Network(spark, tables_dir)
    return J.store_dimension(spark, net.train_operations, _lake(spark, tables_dir), "train_operations")


def departure_slots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Time-of-day slot of every departure at 15, 30 and 60 minutes."""
    return Network(spark, tables_dir).departure_slots


# ------------------------------------------------------------------ network and routes

def network_pace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Network-wide seconds per km over sections with a measured time."""
    return Network(spark, tables_dir).pace


def ride_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One edge per section weighted by length times the network pace."""
    return Network(spark, tables_dir).ride_edges


def ride_edges_measured(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ride edges weighted by the measured time where there is one."""
    return Network(spark, tables_dir).ride_edges_measured


def transfer_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer edges between the ids of one interchange."""
    return Network(spark, tables_dir).transfer_edges


def network_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search graph: ride and transfer edges, one per ordered node pair."""
    return Network(spark, tables_dir).edges


def station_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every ordered pair of different network stations."""
    return N.station_pairs(Network(spark, tables_dir).stations)


def all_routes(spark: SparkSession, tables_dir: str, k: int | None = None) -> DataFrame:
    """Routes of every station pair from the network's stored route table,
    searched on first use (pairs of stations without track have no route, so
    searching every node of the graph covers them). Nodes of the graph that the
    station list lacks are left out."""
    p = Pipeline(spark, tables_dir)
    known = broadcast_if_small(p.stations.select("id").distinct(), p.params.max_network_rows)
    routes = R.stored_routes(p.edges, p.route_store, k=k, params=p.params)
    for end in ("origin", "destination"):
        routes = routes.join(known.withColumnRenamed("id", end), end, "left_semi")
    return routes.select(*[f.name for f in R.RAW_ROUTES.fields])


def shortest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Least-cost route of every station pair."""
    return R.shortest_routes(all_routes(spark, tables_dir, k=1))


def k_shortest_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Up to four loopless least-cost routes of every station pair."""
    return all_routes(spark, tables_dir).select("origin", "destination", "route_rank", "raw_cost", "nodes")


def correct_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routes with end transfers trimmed and dwell cost added."""
    return R.correct_routes(all_routes(spark, tables_dir)).drop("transfers")


def route_legs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legs of every corrected route with share, clock offset and duration."""
    net = Network(spark, tables_dir)
    return R.route_legs(R.correct_routes(all_routes(spark, tables_dir)), net.edges, net.params)


def route_shares(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Route-choice table: the logit share of every corrected route of every
    station pair, read from the network's stored route table."""
    p = Pipeline(spark, tables_dir)
    routes = R.stored_routes(p.edges, p.route_store, params=p.params)
    return R.route_shares(R.correct_routes(routes, p.params), p.params).select(
        "origin", "destination", "route_rank", "cost", "share")


def route_table_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search every station pair once and store the corrected route table."""
    return J.build_route_table(spark, Network(spark, tables_dir), _lake(spark, tables_dir))


# ------------------------------------------------------------------ demand and assignment

def map_od_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """15-minute OD mapped from fare ids to network station ids."""
    return Pipeline(spark, tables_dir).demand


def unroutable_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mapped demand that gets no route, with the reason."""
    p = Pipeline(spark, tables_dir)
    return A.unroutable_demand(p.demand, p.routes.corrected)


def attach_routes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every demand row with each route of its pair."""
    p = Pipeline(spark, tables_dir)
    return A.attach_routes(p.demand, p.routes.corrected)


def assign_demand(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand split over its pair's routes by the logit shares."""
    return Pipeline(spark, tables_dir).assigned


def section_traversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed flow on each ride leg of every assigned route."""
    p = Pipeline(spark, tables_dir)
    return A.section_traversals(p.assigned, p.routes.legs)


def transfer_traversals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Timed flow through each transfer of every assigned route."""
    p = Pipeline(spark, tables_dir)
    return A.transfer_traversals(p.assigned, p.routes.legs)


def station_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entry and exit events of every assigned route."""
    p = Pipeline(spark, tables_dir)
    return A.station_events(p.assigned, p.routes.legs)


def section_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per directed section per 15 minutes."""
    return Pipeline(spark, tables_dir).section_flow(15)


def transfer_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passengers per transfer direction and line pair per 15 minutes."""
    return Pipeline(spark, tables_dir).transfer_flow(15)


def station_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assigned entries and exits per station per 15 minutes."""
    return Pipeline(spark, tables_dir).station_flow(15)


def assignment_conservation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per trading date: routable demand, lost demand, entries and exits."""
    p = Pipeline(spark, tables_dir)
    return A.assignment_conservation(p.demand, p.routes.shared, p.route_ends)


def taps_to_section_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole chain with default parameters, from raw taps to passengers
    per directed section per 15 minutes."""
    return Pipeline(spark, tables_dir).section_flow(15)


def section_flow_all_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section flow at 15, 30 and 60 minutes with the window date."""
    return Pipeline(spark, tables_dir).section_marts


def station_flow_all_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station entries and exits at 15, 30 and 60 minutes with the window date."""
    return Pipeline(spark, tables_dir).station_marts


def transfer_flow_all_grains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transfer flow at 15, 30 and 60 minutes with the window date."""
    return Pipeline(spark, tables_dir).transfer_marts


def flow_granularity_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write section flow of each grain to its own folder, then fold the
    three folders into one table keyed by date and granularity."""
    p = Pipeline(spark, tables_dir)
    lake = _lake(spark, tables_dir)
    parts = {}
    for g in p.params.granularities:
        path = lake.path("merge", f"section_flow_{g}")
        J.replace_table(p.section_flow(g), path)
        parts[g] = path
    return J.merge_granularities(spark, parts, lake.path("merge", "section_flow"))


def daily_flow_assignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign the business day's OD over the stored routes and write its flows."""
    lake = _lake(spark, tables_dir)
    J.daily_trips_and_od(spark, read_raw(spark, tables_dir, "gate_taps"), lake, BUSINESS_DAY)
    return J.daily_flow_assignment(spark, Network(spark, tables_dir), lake, BUSINESS_DAY)


def previous_day_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The scheduled daily chain for the business day: import, extract, pair
    and count OD, then assign and write flows. Each step starts only after
    the previous one has succeeded; a failure stops the chain."""
    lake = _lake(spark, tables_dir)
    day = BUSINESS_DAY
    imported = J.import_taps(spark, read_raw(spark, tables_dir, "gate_taps"), lake, day)
    detail = J.extract_taps_daily(spark, imported, lake, day)
    J.daily_trips_and_od(spark, detail, lake, day)
    return J.daily_flow_assignment(spark, Network(spark, tables_dir), lake, day)


# ------------------------------------------------------------------ crowding and serving

def attach_section_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section flow rows keyed by section id instead of station pair."""
    return Pipeline(spark, tables_dir).attached


def section_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Section windows with the capacity and seats of their departures."""
    return Pipeline(spark, tables_dir).capacity


def section_crowding(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crowding degree of each served section window."""
    return Pipeline(spark, tables_dir).crowding


def served_section_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows of section flow with crowding and a per-day id."""
    return Pipeline(spark, tables_dir).served_sections


def served_station_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows of station entries and exits."""
    return Pipeline(spark, tables_dir).served_stations


def served_transfer_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving rows of transfer flow."""
    return Pipeline(spark, tables_dir).served_transfers


def crowding_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the flow marts by window date, then publish the business day's
    section rows with crowding and its station and transfer rows."""
    p = Pipeline(spark, tables_dir)
    lake = _lake(spark, tables_dir)
    stored = [replace_partitioned(marts, lake.path("ads_by_ds", name), ["ds", "granularity"])
              for name, marts in (("section_flow", p.section_marts), ("station_flow", p.station_marts),
                                  ("transfer_flow", p.transfer_marts))]
    return J.publish_flows(spark, p, lake, BUSINESS_DAY, *stored, p.params)


# ------------------------------------------------------------------ reports

def _served(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cut_lineage(Pipeline(spark, tables_dir).served_sections)


def _labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    p = Pipeline(spark, tables_dir)
    return RP.label_sections(_served(spark, tables_dir), p.base_sections, p.stations)


def select_flows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served section rows of the business day at 15 minutes."""
    return RP.select_flows(_served(spark, tables_dir), BUSINESS_DAY, 15)


def flow_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One section's 15-minute flow over the business day."""
    return RP.flow_series(_served(spark, tables_dir), BUSINESS_DAY, 15, SERIES_SECTION)


def recent_daily_flow(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily flow per section over the recent days, from hourly rows."""
    return RP.recent_daily_flow(_served(spark, tables_dir), RECENT_AS_OF, RECENT_DAYS)


def sample_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A reproducible sample of sections, drawn with replacement."""
    return RP.sample_sections(Network(spark, tables_dir).base_sections, SAMPLE_N, SAMPLE_SEED)


def label_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Served section rows with a readable from-to station label."""
    return _labelled(spark, tables_dir)


def daily_flow_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label-by-date matrix of daily flow over one week."""
    return RP.daily_flow_matrix(_labelled(spark, tables_dir), MATRIX_DATES)


def flow_frames(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business day's labelled 15-minute flows, one per time and label."""
    return RP.flow_frames(_labelled(spark, tables_dir), BUSINESS_DAY)


def frame_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The business day's distinct section labels, the legend of its frames."""
    return RP.frame_labels(_labelled(spark, tables_dir), BUSINESS_DAY)


def busiest_sections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top twenty sections by flow in each 15-minute frame of the business day."""
    return RP.busiest_sections(RP.flow_frames(_labelled(spark, tables_dir), BUSINESS_DAY), BUSIEST_K)


def available_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates with served section flow."""
    return RP.available_dates(_served(spark, tables_dir))


def rows_by_granularity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of served section rows with a flow per grain for the business day."""
    return RP.rows_by_granularity(_served(spark, tables_dir), BUSINESS_DAY)
