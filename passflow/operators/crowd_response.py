"""Assignment in which passengers avoid crowded trains.

Crowding makes routes costlier, passengers shift to others, and the crowding changes with
them. The flows wanted are those that agree with themselves: routes priced with their
crowding give the same flows again. They are found by repetition, moving part of the way
towards the answer of each round, with smaller steps when a round overshoots.

Demand is kept by date, station pair and block, with the legs of the pair's routes beside it. A
round prices and splits each block where it lies, so flows per window and edge are all that it adds up.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passflow.functions.joins import broadcast_if_small, shuffled
from passflow.functions.timecols import DAY_SECONDS, minute_of_day
from passflow.operators.crowding import crowd_degree, slot_capacity
from passflow.operators.ridership import edge_sections
from passflow.params import DEFAULT, FlowParams
from passflow.session import cut_lineage

WINDOW_SECONDS = 900
CELL = ["window", "edge"]
PAIR = ["origin", "destination"]
#: Demand rows of one date in a block, about, and those that are split at once.
BLOCK_ROWS, ROWS = 100_000, 10_000


class FlowsNotSettled(RuntimeError):
    """Flows and crowding didn't come to agree within the allowed rounds."""


def _lists(table: pa.Table, name: str) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the lists in a column, and their values in one array."""
    column = table[name].combine_chunks()
    return column.value_lengths().to_numpy(), column.flatten().to_numpy()


def _ranges(first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each ``i`` the ``count[i]`` numbers from ``first[i]`` on, and beside each number its ``i``."""
    of = np.repeat(np.arange(len(count)), count)
    return np.arange(len(of)) + (first - np.cumsum(count) + count)[of], of


def _split(n_edges: int, theta: float) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """Flow per window and edge of one block of demand, if the crowding that comes with it sets the costs.

    Shares are those of ``passflow.operators.routes.route_shares``.
    """
    def run(demand: pa.Table, busy: pa.Table) -> pa.Table:
        if not demand.num_rows:
            return pa.table({"window": pa.array([], pa.int64()), "edge": pa.array([], pa.int32()), "flow": pa.array([], pa.float64())})
        (n_rows, start), (_, passengers) = _lists(demand, "starts"), _lists(demand, "passengers")
        (n_routes, cost), (_, n_legs) = _lists(demand, "costs"), _lists(demand, "n_legs")
        edge, offset, duration = (_lists(demand, name)[1] for name in ("edges", "offsets", "durations"))
        first_route, first_leg = np.cumsum(n_routes) - n_routes, np.cumsum(n_legs) - n_legs
        pair = np.repeat(np.arange(len(n_rows)), n_rows)
        earliest = start.min() // WINDOW_SECONDS
        n_windows = (start.max() + offset.max(initial=0)) // WINDOW_SECONDS - earliest + 1
        degree, flow, met = np.zeros(n_windows * n_edges), np.zeros(n_windows * n_edges), np.zeros(n_windows * n_edges, bool)
        window = busy["window"].to_numpy() - earliest
        inside = (window >= 0) & (window < n_windows)
        degree[(window * n_edges + busy["edge"].to_numpy())[inside]] = busy["crowd_degree"].to_numpy()[inside]
        for at in range(0, len(pair), ROWS):
            own = pair[at : at + ROWS]
            route, row = _ranges(first_route[own], n_routes[own])
            leg, taken = _ranges(first_leg[route], n_legs[route])
            cell = ((start[at : at + ROWS][row[taken]] + offset[leg]) // WINDOW_SECONDS - earliest) * n_edges + edge[leg]
            priced = cost[route] + np.bincount(taken, duration[leg] * degree[cell], len(route))
            begin = np.flatnonzero(np.diff(row, prepend=-1))
            weight = np.exp(-theta * priced / np.minimum.reduceat(priced, begin)[row])
            carried = passengers[at : at + ROWS][row] * weight / np.add.reduceat(weight, begin)[row]
            flow += np.bincount(cell, carried[taken], len(flow))
            met[cell] = True
        cells = np.flatnonzero(met)
        return pa.table({"window": pa.array(cells // n_edges + earliest, pa.int64()), "edge": pa.array(cells % n_edges, pa.int32()), "flow": flow[cells]})
    return run


def _demand_with_routes(demand: DataFrame, routes: DataFrame, legs: DataFrame, numbered: DataFrame) -> DataFrame:
    """Demand per date and station pair as lists, with the costs and ride legs of the pair's routes."""
    ride = (legs.where(~F.col("is_transfer")).join(numbered.select("from_id", "to_id", "edge"), ["from_id", "to_id"])
            .groupBy(*PAIR, "route_rank").agg(F.collect_list(F.struct("edge", "offset_seconds", "duration_seconds")).alias("legs")))
    priced = (routes.select(*PAIR, "route_rank", F.col("cost").cast("double").alias("cost")).join(shuffled(ride), [*PAIR, "route_rank"], "left")
              .groupBy(*PAIR).agg(F.collect_list(F.struct("cost", F.coalesce("legs", F.array()).alias("legs"))).alias("routes"))
              .withColumn("legs", F.flatten("routes.legs"))
              .select(*PAIR, F.col("routes.cost").alias("costs"), F.transform("routes.legs", F.size).alias("n_legs"), F.col("legs.edge").alias("edges"),
                      F.col("legs.offset_seconds").alias("offsets"), F.col("legs.duration_seconds").alias("durations")))
    start = F.unix_seconds("start")
    daily = (demand.groupBy(*PAIR, F.floor(start / DAY_SECONDS).alias("day"))
             .agg(F.collect_list(F.struct(start.alias("start"), F.col("passengers").cast("double").alias("passengers"))).alias("rows"))
             .select(*PAIR, "day", F.col("rows.start").alias("starts"), F.col("rows.passengers").alias("passengers")))
    return daily.join(shuffled(priced), PAIR)


def crowded_assignment(demand: DataFrame, routes: DataFrame, legs: DataFrame, edges: DataFrame, slots: DataFrame, trains: DataFrame,
                       params: FlowParams = DEFAULT, tolerance: float = 0.0005, max_rounds: int = 40) -> DataFrame:
    """Section flow per 15 minutes with route costs that include crowding, and the crowding degree.

    ``routes`` are corrected routes, ``legs`` their legs. A route costs
    ``duration_seconds`` times the crowding degree of the leg's window more for each ride leg.
    The flows returned differ from those their own costs give by at most ``tolerance`` of their
    total; ``FlowsNotSettled`` is raised if no such flows are found in ``max_rounds`` rounds.
    """
    numbered = cut_lineage(edge_sections(edges).withColumn("edge", F.row_number().over(Window.orderBy("from_id", "to_id")) - 1))
    n_edges = numbered.count()
    numbered = broadcast_if_small(numbered, params.max_network_rows)
    capacity = (slot_capacity(slots.where("granularity = 15"), trains).join(numbered, "section_id")
                .select("edge", "slot", "transport_capacity", "staffing"))
    capacity = broadcast_if_small(cut_lineage(capacity), params.max_network_rows)

    rows = cut_lineage(_demand_with_routes(demand, routes, legs, numbered))
    n_rows, n_days, latest = rows.agg(F.sum(F.size("starts")), F.count_distinct("day"), F.max(F.array_max("offsets"))).first()
    n_blocks = 1 + (n_rows or 0) // (BLOCK_ROWS * max(n_days, 1))
    blocks = rows.withColumn("block", F.pmod(F.hash(*PAIR), F.lit(n_blocks))).groupBy("day", "block")
    # Trips of earlier days may be under way in a window.
    day, days_before = F.floor(F.col("window") * WINDOW_SECONDS / DAY_SECONDS), -(-(latest or 0) // DAY_SECONDS)

    def response(busy: DataFrame) -> DataFrame:
        """The flows if ``busy`` sets the costs."""
        sent = (busy.select(*CELL, "crowd_degree", F.explode(F.sequence(day - days_before, day)).alias("day"))
                .withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))))
        return (blocks.cogroup(sent.groupBy("day", "block")).applyInArrow(_split(n_edges, params.theta), "window long, edge int, flow double")
                .groupBy(*CELL).agg(F.sum("flow").alias("flow")))

    def with_crowding(flow: DataFrame) -> DataFrame:
        slot = F.floor(minute_of_day(F.timestamp_seconds(F.col("window") * WINDOW_SECONDS)) / 15).cast("int")
        loaded = crowd_degree(flow.withColumn("slot", slot).join(capacity, ["edge", "slot"], "left"), params)
        return loaded.select(*CELL, "flow", F.when(F.col("staffing").isNull(), 0.0).otherwise(F.coalesce("crowd_degree", F.lit(0.0))).alias("crowd_degree"))

    flow = cut_lineage(response(demand.sparkSession.createDataFrame([], "window long, edge int, crowd_degree double")))
    step, before = 1.0, None
    for _ in range(max_rounds):
        answer = cut_lineage(flow.join(response(with_crowding(flow).where("crowd_degree > 0")).withColumnRenamed("flow", "answer"), CELL))
        off, total = answer.agg(F.sum(F.abs(F.col("answer") - F.col("flow"))), F.sum("flow")).first()
        if not total or off <= tolerance * total:
            start = F.col("window") * WINDOW_SECONDS
            return with_crowding(answer.select(*CELL, F.col("answer").alias("flow"))).join(numbered, "edge").select(
                F.timestamp_seconds(start).alias("start_time"), F.timestamp_seconds(start + WINDOW_SECONDS).alias("end_time"),
                F.col("from_id").alias("start_station_id"), F.col("to_id").alias("end_station_id"), "flow", "crowd_degree")
        if before is not None and off > 0.7 * before:
            step = max(step / 2, 0.02)
        before = off
        flow = answer.select(*CELL, (F.col("flow") + step * (F.col("answer") - F.col("flow"))).alias("flow"))
    raise FlowsNotSettled(f"after {max_rounds} rounds flows still change by {off / total:.2%} of their total")
