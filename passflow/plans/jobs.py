"""Batch jobs that read, compute and write the lake's tables.

Layers: ``ods`` holds raw taps copied per trading date, ``dwd`` detail taps
and trips, ``dwm`` OD matrices, ``dim`` master-data snapshots, ``routes`` the
precomputed route table, ``ads`` flow marts and ``serve`` the rows reports
read. Every job replaces all its date holds, so rerunning a job
for a date leaves the lake exactly as after one run, and returns a scan of
what it wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from passflow import schemas
from passflow.functions.joins import shuffled
from passflow.functions.timecols import utc_date
from passflow.operators import assignment as A
from passflow.operators import crowding as C
from passflow.operators import routes as R
from passflow.operators import trips as P
from passflow.params import DEFAULT, FlowParams
from passflow.plans.pipeline import Network
from passflow.session import cut_lineage
from passflow.sources.lake import is_complete, load_routes, read_partition, replace_date, replace_partitioned, replace_table, save_routes, write_partitioned

SECTION_FLOW = "start_time timestamp, end_time timestamp, start_station_id int, end_station_id int, flow double"


class Lake:
    """Folder layout of the tables the jobs write."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    @property
    def raw_taps(self) -> str:
        return self.path("ods", "gate_taps")

    @property
    def stream_taps(self) -> str:
        return self.path("stream", "gate_taps")

    @property
    def detail_taps(self) -> str:
        return self.path("dwd", "taps")

    @property
    def trips(self) -> str:
        return self.path("dwd", "trips")

    @property
    def od(self) -> str:
        return self.path("dwm", "od")

    @property
    def routes(self) -> str:
        return self.path("routes")

    def dim(self, name: str) -> str:
        return self.path("dim", name)

    def ads(self, name: str) -> str:
        return self.path("ads", name)

    def serve(self, name: str) -> str:
        return self.path("serve", name)


def day_range(date) -> tuple[F.Column, F.Column]:
    """The UTC day [start, next start) of a date as timestamp literals, so
    that a day filter reaches the Parquet scan as a pushed range."""
    d = dt.date.fromisoformat(str(date))
    start = int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp())
    return F.timestamp_seconds(F.lit(start)), F.timestamp_seconds(F.lit(start + 86_400))


def taps_of_day(taps: DataFrame, date) -> DataFrame:
    lo, hi = day_range(date)
    return taps.where((F.col("trading_time") >= lo) & (F.col("trading_time") < hi))


# ---------------------------------------------------------------- taps and OD

def import_taps(spark: SparkSession, raw_taps: DataFrame, lake: Lake, date) -> DataFrame:
    """Copy one trading day of the raw tap table into ``ods``, tagged with
    its trading date. Rows of other dates are not copied, however late they
    were sent; the stream lands in its own folder."""
    day = taps_of_day(raw_taps, date).withColumn("trading_date", F.lit(str(date)).cast("date"))
    return replace_date(day, lake.raw_taps, "trading_date", date)


def extract_taps_daily(spark: SparkSession, raw_taps: DataFrame, lake: Lake, date) -> DataFrame:
    """Write the detail taps of one trading date to ``dwd``."""
    day = P.extract_taps(taps_of_day(raw_taps, date))
    return replace_date(day, lake.detail_taps, "trading_date", date)


def daily_trips_and_od(spark: SparkSession, day_taps: DataFrame, lake: Lake, date,
                       params: FlowParams = DEFAULT) -> DataFrame:
    """Pair one date's taps into trips (numbered over that date alone) and
    write the trips and the OD matrices at every grain."""
    taps = taps_of_day(day_taps, date)
    trips = P.pair_trips(taps).withColumn("trading_date", F.lit(str(date)).cast("date"))
    stored = replace_date(trips, lake.trips, "trading_date", date)
    od = P.od_matrices(stored, params.granularities)
    return replace_date(od, lake.od, "trading_date", date, ["granularity"]).select(
        "start", "end", "in_station_id", "out_station_id", "passengers", "trading_date",
        F.col("granularity").cast("int"))


def export_shifted_od(spark: SparkSession, od: DataFrame, lake: Lake, date, days: int = 1) -> DataFrame:
    """Export one day's OD rows relabelled ``days`` later."""
    shifted = P.shift_od(od, date, days)
    path = lake.path("export", "od_shifted")
    target = dt.date.fromisoformat(str(date)) + dt.timedelta(days=days)
    return replace_date(shifted, path, "trading_date", target, ["granularity"]).select(*od.columns)


# ---------------------------------------------------------------- master data

def store_dimension(spark: SparkSession, df: DataFrame, lake: Lake, name: str) -> DataFrame:
    """Replace a master-data snapshot and return it as stored."""
    replace_table(df, lake.dim(name))
    return spark.read.schema(df.schema).parquet(lake.dim(name))


def _routes_of(network: Network, lake: Lake) -> str:
    """The route table's folder, named after the network it was searched on and
    all parameters that shape its rows."""
    _, digest = R.edge_payload(network.edges, network.params)
    p = network.params
    return f"{lake.routes}/{digest[:20]}-k{p.k}-dwell{p.dwell_seconds}"


def build_route_table(spark: SparkSession, network: Network, lake: Lake) -> DataFrame:
    """Search routes for every ordered station pair once and store the
    corrected route table for the daily assignment."""
    found = cut_lineage(R.all_pairs_routes(network.edges, params=network.params))
    save_routes(R.correct_routes(found, network.params), _routes_of(network, lake))
    return load_routes(spark, _routes_of(network, lake))


def route_table(spark: SparkSession, network: Network, lake: Lake) -> DataFrame:
    """The network's stored route table, built first unless it is complete."""
    path = _routes_of(network, lake)
    return load_routes(spark, path) if is_complete(spark, path) else build_route_table(spark, network, lake)


# ---------------------------------------------------------------- assignment

def daily_flow_assignment(spark: SparkSession, network: Network, lake: Lake, date,
                          params: FlowParams = DEFAULT) -> DataFrame:
    """Assign one trading date's 15-minute OD over the stored routes and
    write section, transfer and station flow at every grain.

    Output is partitioned by the source ``trading_date`` and granularity, so
    a rerun replaces only that date's flows; flow that spilled past midnight
    stays apart from the next date's run and readers sum across source dates.
    """
    od = read_partition(spark, lake.od, trading_date=date, granularity=15)
    demand = cut_lineage(A.map_od_stations(od, network.crosswalk, params))
    stored = route_table(spark, network, lake)
    routes = shuffled(stored).join(demand.select("origin", "destination").distinct(), ["origin", "destination"],
                                   "left_semi")
    legs = cut_lineage(R.route_legs(routes, network.edges, params))
    marts = {
        "section_flow": A.section_flow_marts(demand, A.collapsed_ride_legs(legs), params.granularities),
        "transfer_flow": A.transfer_flow_marts(demand, A.collapsed_transfer_legs(legs), params.granularities),
        "station_flow": A.station_flow_marts(demand, A.collapsed_route_ends(legs), params.granularities),
    }
    stored = {name: replace_date(df, lake.ads(name), "trading_date", date, ["granularity"]) for name, df in marts.items()}
    return (stored["section_flow"]
            .select("start_time", "end_time", "start_station_id", "end_station_id", "flow", "ds",
                    F.col("granularity").cast("int")))


def late_od_changes(taps: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """How taps sent after a date's daily run change its OD counts, as signed passengers.

    A late tap can renumber its ticket's other taps of that date, so all of a touched ticket's
    trips of the date are paired with and without the late taps; other tickets are not read again.
    """
    dated = taps.withColumn("trading_date", utc_date("trading_time")).withColumn("late", P.sent_late())
    touched = dated.join(dated.where("late").select("ticket_id", "trading_date").distinct(), ["ticket_id", "trading_date"], "left_semi")
    counts = [P.od_matrix(P.pair_trips(rows, per_day=True), 15).withColumn("passengers", sign * F.col("passengers"))
              for rows, sign in ((touched, 1), (touched.where("not late"), -1))]
    return (counts[0].unionByName(counts[1]).groupBy(*[c for c in counts[0].columns if c != "passengers"])
            .agg(F.sum("passengers").alias("passengers")).where("passengers <> 0"))


def correct_late_taps(spark: SparkSession, network: Network, lake: Lake, taps: DataFrame, legs: dict[str, DataFrame],
                      params: FlowParams = DEFAULT) -> DataFrame:
    """Bring the flows of all trading dates up to date with taps sent after their daily run.

    ``ads_daily`` keeps the flows as the daily runs saw them, ``ads_current`` the flows to read.
    Only dates with changed demand are written anew, each as its daily flows plus the flows of the
    signed demand changes, so a rerun applies nothing twice. ``legs`` are the collapsed legs of each
    flow table. Returns section flow before and after per trading date.
    """
    changes = replace_partitioned(late_od_changes(taps, params), lake.path("dwm", "od_changes"), ["trading_date"])
    on_time = P.od_matrix(P.pair_trips(taps.where(~P.sent_late()), per_day=True), 15)
    demand, late = (cut_lineage(A.map_od_stations(od, network.crosswalk, params)) for od in (on_time, changes))
    dates = [r["trading_date"] for r in late.select("trading_date").distinct().collect()]
    tables = {"section_flow": A.section_flow_marts, "transfer_flow": A.transfer_flow_marts, "station_flow": A.station_flow_marts}
    stored = {}
    for name, marts in tables.items():
        day = ["trading_date"]
        daily = replace_partitioned(marts(demand, legs[name], params.granularities, by=day), lake.path("ads_daily", name), day)
        change = marts(late, legs[name], params.granularities, by=day)
        measures = [c for c in daily.columns if c.endswith("flow")]
        new = (daily.where(F.col("trading_date").isin(dates)).unionByName(change)
               .groupBy(*[c for c in daily.columns if c not in measures]).agg(*[F.sum(m).alias(m) for m in measures]).select(*daily.columns))
        current = lake.path("ads_current", name)
        write_partitioned(new.unionByName(missing_dates(daily.where(~F.col("trading_date").isin(dates)), current)), current, day)
        stored[name] = daily, spark.read.schema(daily.schema).parquet(current)
    before, after = (df.select("trading_date", "granularity", "start_time", "end_time", "start_station_id", "end_station_id",
                               *[(F.col("flow") if own else F.lit(0.0)).alias(side) for side, own in (("flow_before", i == 0), ("flow_after", i == 1))])
                     for i, df in enumerate(stored["section_flow"]))
    both = before.unionByName(after)
    return both.groupBy(*both.columns[:6]).agg(F.sum("flow_before").alias("flow_before"), F.sum("flow_after").alias("flow_after"))


def missing_dates(rows: DataFrame, path: str) -> DataFrame:
    """The rows of trading dates that the table at ``path`` doesn't hold yet."""
    try:
        held = rows.sparkSession.read.parquet(path).select("trading_date").distinct()
    except AnalysisException:
        return rows
    return rows.join(cut_lineage(held), "trading_date", "left_anti").select(*rows.columns)


def publish_flows(spark: SparkSession, network: Network, lake: Lake, date,
                  section_marts: DataFrame, station_marts: DataFrame, transfer_marts: DataFrame,
                  params: FlowParams = DEFAULT) -> DataFrame:
    """Compute crowding for one date and publish the serving rows of
    sections, stations and transfers with ``ds`` = date.

    The marts are scans of the stored flows, read by window date; rows of several
    source dates are summed, so flow that spilled past midnight is counted on its own day.
    """
    def day(marts, keys, measures):
        rows = marts.where(F.col("ds") == F.lit(str(date)).cast("date"))
        if "trading_date" in rows.columns:
            # A journey ends within a day of its entry, so the partitions around the date hold all its windows.
            near = F.lit(str(date)).cast("date")
            rows = rows.where(F.col("trading_date").between(F.date_sub(near, 1), F.date_add(near, 1)))
        return (rows.groupBy("start_time", "end_time", *keys, "ds", F.col("granularity").cast("int").alias("granularity"))
                .agg(*[F.sum(m).alias(m) for m in measures]))

    sections = day(section_marts, ["start_station_id", "end_station_id"], ["flow"])
    attached = C.attach_section_ids(sections, network.base_sections)
    loaded = C.section_capacity(attached, network.departure_slots, network.raw.rolling_stock)
    served = C.served_section_flow(C.crowd_degree(loaded, params))
    published = replace_date(served, lake.serve("section_flow"), "ds", date)

    stations = day(station_marts, ["station_id"], ["in_flow", "out_flow"])
    replace_date(C.served_station_flow(stations), lake.serve("station_flow"), "ds", date)
    transfers = day(transfer_marts, ["transfer_out_station_id", "transfer_in_station_id"], ["flow"])
    replace_date(C.served_transfer_flow(transfers), lake.serve("transfer_flow"), "ds", date)
    return (published.select("id", "ds", "section_id", "start_time", "end_time", "granularity", "flow", "crowd_degree"))


def merge_granularities(spark: SparkSession, parts: dict[int, str], target: str) -> DataFrame:
    """Fold per-granularity section-flow folders into one table partitioned
    by window date and granularity."""
    frames = [spark.read.schema(SECTION_FLOW).parquet(path).withColumn("granularity", F.lit(g).cast("int"))
              for g, path in sorted(parts.items())]
    merged = frames[0]
    for f in frames[1:]:
        merged = merged.unionByName(f)
    merged = merged.withColumn("ds", utc_date("start_time"))
    return replace_partitioned(merged, target, ["ds", "granularity"]).select(
        "start_time", "end_time", "start_station_id", "end_station_id", "flow", "ds", "granularity")


def landed_schema(by: str = "trading"):
    """Schema of the stream landing folder."""
    from pyspark.sql import types as T

    key = "trading_date" if by == "trading" else "landing_date"
    fields = [T.StructField("message_id", T.LongType())]
    fields += [f for f in schemas.GATE_TAPS.fields]
    fields.append(T.StructField(key, T.DateType()))
    return T.StructType(fields)
