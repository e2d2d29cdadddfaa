"""What closing a stretch of track does to passengers.

A closure changes nothing for station pairs whose routes avoid the closed track: their
least-cost routes stay the least-cost routes. Only the pairs that an index from edges to
pairs names are searched again.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.functions.joins import shuffled
from passflow.functions.timecols import add_seconds, utc_date
from passflow.operators import routes as R
from passflow.operators.assignment import collapsed_ride_legs
from passflow.operators.search import Graph
from passflow.params import DEFAULT, FlowParams


def _between(a: int, b: int):
    return F.col("from_id").isin(a, b) & F.col("to_id").isin(a, b) & (F.col("from_id") != F.col("to_id"))


def rerouted(routes: DataFrame, edges: DataFrame, a: int, b: int, params: FlowParams = DEFAULT) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Closes all track between stations ``a`` and ``b``, in both directions.

    ``routes`` are the routes of the open network as searched. Returns the pairs whose
    routes used the track, their corrected routes without it (none if they are cut off),
    and the edges left. Transfers stay open.
    """
    left = edges.where(F.col("is_transfer") | ~_between(a, b))
    pairs = R.edge_users(routes).where(_between(a, b)).select("origin", "destination").distinct()
    return pairs, R.correct_routes(R.k_shortest_routes(pairs, left, params=params), params), left


def closure_impact(demand: DataFrame, ride_legs: DataFrame, pairs: DataFrame, new_routes: DataFrame, edges_left: DataFrame,
                   params: FlowParams = DEFAULT) -> DataFrame:
    """Daily flow per directed station pair before and after a closure.

    ``ride_legs`` are the open network's ride legs summed per pair, edge and offset; the
    other tables come from ``rerouted``. Demand is joined and summed once for both sides.
    """
    keys = ["origin", "destination", "from_id", "to_id", "offset_seconds"]
    none = F.lit(0.0)
    old = (ride_legs.join(shuffled(pairs.withColumn("moved", F.lit(True))), ["origin", "destination"], "left")
           .select(*keys, F.col("share").alias("before"), F.when(F.col("moved"), none).otherwise(F.col("share")).alias("after")))
    new = collapsed_ride_legs(R.route_legs(new_routes, edges_left, params)).select(*keys, none.alias("before"), F.col("share").alias("after"))
    flow = lambda side: F.sum(F.col("passengers") * F.col(side)).alias(f"flow_{side}")
    return (demand.join(shuffled(old.unionByName(new)), ["origin", "destination"])
            .groupBy(utc_date(add_seconds("start", F.col("offset_seconds"))).alias("ds"),
                     F.col("from_id").alias("start_station_id"), F.col("to_id").alias("end_station_id"))
            .agg(flow("before"), flow("after")))


def stranded_passengers(demand: DataFrame, pairs: DataFrame, new_routes: DataFrame) -> DataFrame:
    """Passengers per trading date whose last route a closure takes."""
    lost = pairs.join(new_routes.select("origin", "destination").distinct(), ["origin", "destination"], "left_anti")
    return demand.join(shuffled(lost), ["origin", "destination"]).groupBy("trading_date").agg(F.sum("passengers").alias("stranded"))


def track_criticality(demand: DataFrame, routes: DataFrame, edges: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """What closing each stretch of track alone costs: passengers delayed, seconds lost, passengers stranded.

    A stretch is all track between two stations, both ways. Only pairs whose least-cost
    route uses it are searched again, once per origin and stretch; a task holds the pairs of
    one stretch, which the size of the network bounds.
    """
    payload, _ = R.edge_payload(edges, params)
    shared = demand.sparkSession.sparkContext.broadcast(payload)
    a, b = F.least("from_id", "to_id").alias("station_a_id"), F.greatest("from_id", "to_id").alias("station_b_id")
    best = R.shortest_routes(routes)
    totals = demand.groupBy("origin", "destination").agg(F.sum("passengers").alias("passengers"))
    used = (R.edge_users(routes.where("route_rank = 1")).select(a, b, "origin", "destination").distinct()
            .join(shuffled(best.select("origin", "destination", "raw_cost").join(shuffled(totals), ["origin", "destination"])), ["origin", "destination"]))

    def closed(rows: pd.DataFrame) -> pd.DataFrame:
        ends = {int(rows["station_a_id"].iloc[0]), int(rows["station_b_id"].iloc[0])}
        kept = [e for e in zip(*shared.value) if e[3] or {e[0], e[1]} != ends]
        graph = Graph(*map(list, zip(*kept))) if kept else Graph([], [], [])
        delayed = lost = stranded = 0
        for origin, some in rows.groupby("origin"):
            cost = graph.distances_from(int(origin))
            for destination, old, n in zip(some["destination"].tolist(), some["raw_cost"].tolist(), some["passengers"].tolist()):
                new = cost.get(destination)
                if new is None:
                    stranded += n
                elif new > old:
                    delayed += n
                    lost += n * (new - old)
        return pd.DataFrame([(min(ends), max(ends), delayed, lost, stranded)], columns=["station_a_id", "station_b_id", *figures])

    figures = ["delayed", "lost_seconds", "stranded"]
    found = used.groupBy("station_a_id", "station_b_id").applyInPandas(
        closed, "station_a_id int, station_b_id int, delayed bigint, lost_seconds bigint, stranded bigint")
    stretches = edges.where(~F.col("is_transfer") & (F.col("from_id") != F.col("to_id"))).select(a, b).distinct()
    return stretches.join(found, ["station_a_id", "station_b_id"], "left").na.fill(0, figures)
