"""The whole passenger-flow chain over one folder of raw tables.

``Pipeline`` builds every intermediate lazily and at most once per object:
network master data, the timetable, trips and OD demand, routes for the
pairs that carry demand, flows, crowding and serving rows. Two stages are
materialised in the checkpoint folder because they feed several consumers:
the mapped 15-minute demand (the end of the tap-pairing shuffles) and the
raw routes (the output of the Python route search). Everything else stays
one Catalyst plan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from passflow.functions.joins import shuffled
from passflow.operators import assignment as A
from passflow.operators import crowding as C
from passflow.operators import network as N
from passflow.operators import routes as R
from passflow.operators import stations as S
from passflow.operators import timetable as TT
from passflow.operators import trips as P
from passflow.params import DEFAULT, FlowParams
from passflow.session import cut_lineage, lake_root
from passflow.sources.tables import RawTables


class Network:
    """Stations, sections, timetable and the search graph of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str, params: FlowParams = DEFAULT):
        self.spark = spark
        self.tables_dir = tables_dir
        self.params = params
        self.raw = RawTables(spark, tables_dir)

    @cached_property
    def stations(self) -> DataFrame:
        return S.normalize_stations(self.raw.station_master)

    @cached_property
    def fare_stations(self) -> DataFrame:
        return S.normalize_fare_stations(self.raw.fare_stations)

    @cached_property
    def crosswalk(self) -> DataFrame:
        return S.station_crosswalk(self.fare_stations, self.stations)

    @cached_property
    def base_sections(self) -> DataFrame:
        return N.normalize_sections(self.raw.track_sections)

    @cached_property
    def timetable_legs(self) -> DataFrame:
        return TT.timetable_legs(self.raw.stop_calls)

    @cached_property
    def leg_durations(self) -> DataFrame:
        return TT.leg_durations(self.timetable_legs)

    @cached_property
    def run_times(self) -> DataFrame:
        return TT.section_run_times(self.leg_durations, self.base_sections)

    @cached_property
    def sections(self) -> DataFrame:
        """Sections with travel times measured from the recorded runs."""
        return TT.apply_run_times(self.base_sections, self.run_times)

    @cached_property
    def pace(self) -> DataFrame:
        return N.network_pace(self.sections)

    @cached_property
    def ride_edges(self) -> DataFrame:
        return N.ride_edges(self.sections)

    @cached_property
    def ride_edges_measured(self) -> DataFrame:
        return N.ride_edges(self.sections, prefer_measured=True)

    @cached_property
    def transfer_edges(self) -> DataFrame:
        return N.transfer_edges(self.stations, self.params)

    @cached_property
    def edges(self) -> DataFrame:
        """The search graph, materialised once: the route search, its size
        check and the leg lookup all read it."""
        return cut_lineage(N.network_edges(self.ride_edges, self.transfer_edges, self.params))

    @cached_property
    def train_operations(self) -> DataFrame:
        return TT.train_operations(self.timetable_legs, self.base_sections, self.raw.rolling_stock)

    @cached_property
    def departure_slots(self) -> DataFrame:
        return TT.departure_slots(self.train_operations, self.params.granularities)

    def search(self, pairs: DataFrame, store: str | None = None) -> "RouteSet":
        return RouteSet(self, pairs, store)


class RouteSet:
    """K routes, corrected routes, shares and legs for a set of pairs.

    With ``store`` the routes come from the all-pairs route table of the
    network, searched once and kept under that folder (see
    ``passflow.operators.routes.stored_routes``); otherwise the pairs are
    searched now.
    """

    def __init__(self, network: Network, pairs: DataFrame, store: str | None = None):
        self.network = network
        self.pairs = pairs
        self.store = store

    @cached_property
    def raw(self) -> DataFrame:
        """Search output, materialised so the search never runs twice."""
        params = self.network.params
        if self.store:
            table = R.stored_routes(self.network.edges, self.store, params=params)
            return shuffled(table).join(self.pairs.select("origin", "destination").distinct(),
                                        ["origin", "destination"], "left_semi")
        found = R.k_shortest_routes(self.pairs, self.network.edges, params=params)
        return cut_lineage(found)

    @property
    def k_shortest(self) -> DataFrame:
        return self.raw.select("origin", "destination", "route_rank", "raw_cost", "nodes")

    @cached_property
    def corrected(self) -> DataFrame:
        return R.correct_routes(self.raw, self.network.params)

    @cached_property
    def shared(self) -> DataFrame:
        return R.route_shares(self.corrected, self.network.params)

    @cached_property
    def legs(self) -> DataFrame:
        return R.route_legs(self.corrected, self.network.edges, self.network.params)


class Pipeline(Network):
    """The full chain from raw taps to served flows and crowding."""

    # ---- trips and demand
    @cached_property
    def trips(self) -> DataFrame:
        return P.pair_trips(self.raw.gate_taps)

    @cached_property
    def od(self) -> DataFrame:
        return P.od_matrix(self.trips, 15)

    @cached_property
    def demand(self) -> DataFrame:
        """15-minute OD on network ids, materialised: it feeds the route
        search and every flow."""
        return cut_lineage(A.map_od_stations(self.od, self.crosswalk, self.params))

    @cached_property
    def routes(self) -> RouteSet:
        """Routes of the pairs that carry demand, from the network's stored
        all-pairs route table."""
        return self.search(self.demand.select("origin", "destination"), self.route_store)

    @cached_property
    def route_store(self) -> str:
        return lake_root(self.spark) + "/route-store"

    # ---- assignment
    @cached_property
    def assigned(self) -> DataFrame:
        return A.assign_demand(self.demand, self.routes.shared)

    @cached_property
    def _collapsed(self) -> dict:
        """Legs of every pair's routes collapsed for assignment; they depend
        on the network and the parameters only, so they are stored with the
        route table and read back by every flow job."""
        return R.stored_leg_tables(self.edges, self.route_store, {
            "ride": A.collapsed_ride_legs, "transfer": A.collapsed_transfer_legs,
            "ends": A.collapsed_route_ends}, self.params)

    @property
    def ride_legs(self) -> DataFrame:
        return self._collapsed["ride"]

    @property
    def transfer_legs(self) -> DataFrame:
        return self._collapsed["transfer"]

    @property
    def route_ends(self) -> DataFrame:
        return self._collapsed["ends"]

    @cached_property
    def section_marts(self) -> DataFrame:
        return A.section_flow_marts(self.demand, self.ride_legs, self.params.granularities)

    @cached_property
    def transfer_marts(self) -> DataFrame:
        return A.transfer_flow_marts(self.demand, self.transfer_legs, self.params.granularities)

    @cached_property
    def station_marts(self) -> DataFrame:
        return A.station_flow_marts(self.demand, self.route_ends, self.params.granularities)

    def section_flow(self, minutes: int = 15) -> DataFrame:
        marts = A.section_flow_marts(self.demand, self.ride_legs, (minutes,))
        return marts.select("start_time", "end_time", "start_station_id", "end_station_id", "flow")

    def transfer_flow(self, minutes: int = 15) -> DataFrame:
        marts = A.transfer_flow_marts(self.demand, self.transfer_legs, (minutes,))
        return marts.drop("ds", "granularity")

    def station_flow(self, minutes: int = 15) -> DataFrame:
        marts = A.station_flow_marts(self.demand, self.route_ends, (minutes,))
        return marts.drop("ds", "granularity")

    # ---- crowding and serving rows
    @cached_property
    def attached(self) -> DataFrame:
        return C.attach_section_ids(self.section_marts, self.base_sections)

    @cached_property
    def capacity(self) -> DataFrame:
        return C.section_capacity(self.attached, self.departure_slots, self.raw.rolling_stock)

    @cached_property
    def crowding(self) -> DataFrame:
        return C.crowd_degree(self.capacity, self.params)

    @cached_property
    def served_sections(self) -> DataFrame:
        return C.served_section_flow(self.crowding)

    @cached_property
    def served_stations(self) -> DataFrame:
        return C.served_station_flow(self.station_marts)

    @cached_property
    def served_transfers(self) -> DataFrame:
        return C.served_transfer_flow(self.transfer_marts)


