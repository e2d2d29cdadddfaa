"""Assignment of OD demand to routes and the resulting flows.

Demand is the 15-minute OD matrix mapped to network station ids. Each demand
row is split over its pair's routes by the logit shares, and each route is
walked from the start of the demand window: a ride leg gives a section
traversal, a transfer leg a transfer traversal, and the first and last legs
the entry and exit events. Flows sum traversals per tumbling window of their
start time.

The route legs depend only on the network, so the flow jobs collapse the legs
of all routes of a pair that share an edge and a clock offset before joining
them to demand; the join then fans out to far fewer rows than one per route
and leg, and all arithmetic stays inside Spark's generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.functions.joins import broadcast_if_small, shuffled
from passflow.functions.timecols import add_seconds, utc_date, window_start
from passflow.params import DEFAULT, FlowParams


def map_od_stations(od: DataFrame, crosswalk: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Map the 15-minute OD rows from fare ids to network station ids.

    Rows with an end that maps to nothing drop; a fare id with two network
    ids multiplies its rows. Rows are not merged.
    """
    cw = broadcast_if_small(crosswalk.select("afc_id", "station_id"), params.max_network_rows)
    cw_in = cw.select(F.col("afc_id").alias("_in_afc"), F.col("station_id").alias("origin"))
    cw_out = cw.select(F.col("afc_id").alias("_out_afc"), F.col("station_id").alias("destination"))
    d = od.where(F.col("granularity") == 15) if "granularity" in od.columns else od
    return (d.join(cw_in, d.in_station_id == cw_in._in_afc, "inner")
            .join(cw_out, d.out_station_id == cw_out._out_afc, "inner")
            .select("start", "end", "trading_date", "origin", "destination", "passengers"))


def unroutable_demand(demand: DataFrame, routes: DataFrame) -> DataFrame:
    """Demand rows whose pair has no route, with the reason they are lost."""
    pairs = shuffled(routes.select("origin", "destination").distinct())
    lost = demand.join(pairs, ["origin", "destination"], "left_anti")
    return lost.select("start", "end", "trading_date", "origin", "destination", "passengers",
                       F.when(F.col("origin") == F.col("destination"), "same_station")
                       .otherwise("no_route").alias("reason"))


def attach_routes(demand: DataFrame, routes: DataFrame) -> DataFrame:
    """Each demand row with each route of its pair; demand without routes drops."""
    r = shuffled(routes.select("origin", "destination", "route_rank", "cost", "nodes"))
    return (demand.join(r, ["origin", "destination"], "inner")
            .select("start", "end", "trading_date", "origin", "destination", "passengers",
                    "route_rank", "cost", "nodes"))


def assign_demand(demand: DataFrame, shared_routes: DataFrame) -> DataFrame:
    """Split each demand row over its routes: flow = passengers * share.

    ``shared_routes`` carries the logit share of each route
    (``passflow.operators.routes.route_shares``). One pass, no rounding and
    no feedback from crowding; the flows of a demand row sum to its
    passengers.
    """
    r = shuffled(shared_routes.select("origin", "destination", "route_rank", "share"))
    return (demand.join(r, ["origin", "destination"], "inner")
            .select("start", "end", "trading_date", "origin", "destination", "passengers",
                    "route_rank", (F.col("passengers") * F.col("share")).alias("flow")))


def section_traversals(assigned: DataFrame, legs: DataFrame) -> DataFrame:
    """One timed row per assigned route and ride leg."""
    ride = legs.where(~F.col("is_transfer")).select(
        "origin", "destination", "route_rank", "leg_no", "from_id", "to_id",
        "offset_seconds", "duration_seconds")
    t = assigned.join(shuffled(ride), ["origin", "destination", "route_rank"], "inner")
    start = add_seconds("start", F.col("offset_seconds"))
    return t.select("origin", "destination", "route_rank", "leg_no",
                    start.alias("start_time"),
                    add_seconds(start, F.col("duration_seconds")).alias("end_time"),
                    F.col("from_id").alias("start_station_id"), F.col("to_id").alias("end_station_id"),
                    "flow")


def transfer_traversals(assigned: DataFrame, legs: DataFrame) -> DataFrame:
    """One timed row per assigned route and transfer leg, with both lines."""
    tr = legs.where(F.col("is_transfer")).select(
        "origin", "destination", "route_rank", "leg_no", "from_id", "to_id",
        "out_line", "in_line", "offset_seconds", "duration_seconds")
    t = assigned.join(shuffled(tr), ["origin", "destination", "route_rank"], "inner")
    start = add_seconds("start", F.col("offset_seconds"))
    return t.select("origin", "destination", "route_rank", "leg_no",
                    start.alias("start_time"),
                    add_seconds(start, F.col("duration_seconds")).alias("end_time"),
                    F.col("from_id").alias("transfer_out_station_id"),
                    F.col("to_id").alias("transfer_in_station_id"),
                    F.col("out_line").alias("transfer_out_line"),
                    F.col("in_line").alias("transfer_in_line"), "flow")


def _route_ends(legs: DataFrame) -> DataFrame:
    """First node, last node and the durations of the first and last leg of
    every route."""
    return (legs.groupBy("origin", "destination", "route_rank")
            .agg(F.min_by("from_id", "leg_no").alias("first_node"),
                 F.min_by("duration_seconds", "leg_no").alias("first_duration"),
                 F.max_by("to_id", "leg_no").alias("last_node"),
                 F.max_by("duration_seconds", "leg_no").alias("last_duration"),
                 F.max_by("offset_seconds", "leg_no").alias("last_offset"),
                 F.max("share").alias("share")))


def _exit_start(exit_time: str):
    """Start of the exit event: the last leg before the end of the entry
    window (``"window"``), or the last leg of the walked route (``"route"``).
    Rows carry ``start``, ``end``, ``last_offset`` and ``last_duration``."""
    if exit_time == "window":
        return add_seconds("end", -F.col("last_duration"))
    if exit_time == "route":
        return add_seconds("start", F.col("last_offset"))
    raise ValueError("exit_time must be 'window' or 'route'")


def station_events(assigned: DataFrame, legs: DataFrame, exit_time: str = "window") -> DataFrame:
    """An entry event at the first node and an exit event at the last node of
    every assigned route.

    The entry spans the first leg from the window start. By default the exit
    ends at the window end (the end of the entry window, not a real exit
    time) and spans the last leg before it; ``exit_time="route"`` places it
    on the last leg of the route walked from the window start instead.
    """
    ends = shuffled(_route_ends(legs).drop("share"))
    t = assigned.join(ends, ["origin", "destination", "route_rank"], "inner")
    ins = t.select("origin", "destination", "route_rank", F.lit("in").alias("kind"),
                   F.col("first_node").alias("station_id"), F.col("start").alias("event_start"),
                   add_seconds("start", F.col("first_duration")).alias("event_end"), "flow")
    exit_start = _exit_start(exit_time)
    outs = t.select("origin", "destination", "route_rank", F.lit("out").alias("kind"),
                    F.col("last_node").alias("station_id"), exit_start.alias("event_start"),
                    add_seconds(exit_start, F.col("last_duration")).alias("event_end"), "flow")
    return ins.unionByName(outs)


def _window_cols(ts: str, minutes: int):
    start = window_start(ts, minutes)
    return start, F.timestamp_seconds(F.unix_seconds(start) + minutes * 60)


def section_flow(traversals: DataFrame, minutes: int = 15) -> DataFrame:
    """Flow per tumbling window and directed station pair; a traversal counts
    wholly in the window where it starts."""
    start, _ = _window_cols("start_time", minutes)
    return (traversals.groupBy(start.alias("start_time"), "start_station_id", "end_station_id")
            .agg(F.sum("flow").alias("flow"))
            .select("start_time", F.timestamp_seconds(F.unix_seconds("start_time") + minutes * 60).alias("end_time"),
                    "start_station_id", "end_station_id", "flow"))


def transfer_flow(traversals: DataFrame, minutes: int = 15) -> DataFrame:
    """Flow per tumbling window, transfer station pair and line pair."""
    start, _ = _window_cols("start_time", minutes)
    keys = ["transfer_out_station_id", "transfer_in_station_id", "transfer_out_line", "transfer_in_line"]
    return (traversals.groupBy(start.alias("start_time"), *keys)
            .agg(F.sum("flow").alias("flow"))
            .select("start_time", F.timestamp_seconds(F.unix_seconds("start_time") + minutes * 60).alias("end_time"),
                    *keys, "flow"))


def station_flow(events: DataFrame, minutes: int = 15) -> DataFrame:
    """Entries and exits per tumbling window (by event start) and station."""
    start, _ = _window_cols("event_start", minutes)
    agg = (events.groupBy(start.alias("start_time"), "station_id")
           .agg(F.sum(F.when(F.col("kind") == "in", F.col("flow"))).alias("in_flow"),
                F.sum(F.when(F.col("kind") == "out", F.col("flow"))).alias("out_flow")))
    return agg.select("start_time", F.timestamp_seconds(F.unix_seconds("start_time") + minutes * 60).alias("end_time"),
                      "station_id", F.coalesce("in_flow", F.lit(0.0)).alias("in_flow"),
                      F.coalesce("out_flow", F.lit(0.0)).alias("out_flow"),
                      (F.coalesce("in_flow", F.lit(0.0)) + F.coalesce("out_flow", F.lit(0.0))).alias("flow"))


# ---------------------------------------------------------------------------
# Flow marts at several grains, computed from collapsed legs.


def _grain_rollup(fine: DataFrame, keys: Sequence[str], measures: Sequence[str],
                  granularities: Sequence[int]) -> DataFrame:
    """Roll rows of the finest grain (``start_time`` aligned to it) up to
    every grain. Each grain divides the coarser ones and all windows are
    aligned to midnight UTC, so a finest window lies inside exactly one
    window of every grain."""
    g = F.col("granularity")
    if len(granularities) == 1:
        only = granularities[0]
        return fine.select("start_time", F.timestamp_seconds(F.unix_seconds("start_time") + only * 60).alias("end_time"),
                           *keys, *measures, utc_date("start_time").alias("ds"),
                           F.lit(only).cast("int").alias("granularity"))
    rolled = (fine.withColumn("granularity", F.explode(F.array(*[F.lit(x) for x in granularities])))
              .withColumn("start_time", F.timestamp_seconds(
                  F.floor(F.unix_seconds("start_time") / (g * 60)) * g * 60)))
    out = rolled.groupBy("granularity", "start_time", *keys).agg(*[F.sum(m).alias(m) for m in measures])
    return out.select("start_time", F.timestamp_seconds(F.unix_seconds("start_time") + g * 60).alias("end_time"),
                      *keys, *measures, utc_date("start_time").alias("ds"),
                      g.cast("int").alias("granularity"))


def _check_grains(granularities: Sequence[int]) -> list[int]:
    grains = sorted(set(granularities))
    if any(x % grains[0] for x in grains):
        raise ValueError("every granularity must be a multiple of the finest one")
    return grains


def collapsed_ride_legs(legs: DataFrame) -> DataFrame:
    """Ride legs of all routes of a pair summed by (edge, clock offset)."""
    return (legs.where(~F.col("is_transfer"))
            .groupBy("origin", "destination", "from_id", "to_id", "offset_seconds")
            .agg(F.sum("share").alias("share")))


def collapsed_transfer_legs(legs: DataFrame) -> DataFrame:
    """Transfer legs of all routes of a pair summed by (edge, lines, offset)."""
    return (legs.where(F.col("is_transfer"))
            .groupBy("origin", "destination", "from_id", "to_id", "out_line", "in_line", "offset_seconds")
            .agg(F.sum("share").alias("share")))


def collapsed_route_ends(legs: DataFrame) -> DataFrame:
    """Entry and exit events of all routes of a pair summed by (kind,
    station, leg duration)."""
    ends = _route_ends(legs)
    ins = ends.select("origin", "destination", F.lit("in").alias("kind"),
                      F.col("first_node").alias("station_id"),
                      F.col("first_duration").alias("duration_seconds"),
                      F.lit(0).alias("offset_seconds"), "share")
    outs = ends.select("origin", "destination", F.lit("out").alias("kind"),
                       F.col("last_node").alias("station_id"),
                       F.col("last_duration").alias("duration_seconds"),
                       F.col("last_offset").alias("offset_seconds"), "share")
    return (ins.unionByName(outs)
            .groupBy("origin", "destination", "kind", "station_id", "duration_seconds", "offset_seconds")
            .agg(F.sum("share").alias("share")))


def section_flow_marts(demand: DataFrame, ride_legs: DataFrame,
                       granularities: Sequence[int] = (15, 30, 60), by: Sequence[str] = ()) -> DataFrame:
    """Section flow at every grain with the window date ``ds``.

    ``ride_legs`` is ``collapsed_ride_legs`` of the route legs. ``by`` names columns of the
    demand, such as ``trading_date``, whose flows are kept apart.
    """
    grains = _check_grains(granularities)
    t = demand.join(shuffled(ride_legs), ["origin", "destination"], "inner")
    start = add_seconds("start", F.col("offset_seconds"))
    fine = (t.groupBy(*by, window_start(start, grains[0]).alias("start_time"),
                      F.col("from_id").alias("start_station_id"), F.col("to_id").alias("end_station_id"))
            .agg(F.sum(F.col("passengers") * F.col("share")).alias("flow")))
    return _grain_rollup(fine, [*by, "start_station_id", "end_station_id"], ["flow"], grains)


def transfer_flow_marts(demand: DataFrame, transfer_legs: DataFrame,
                        granularities: Sequence[int] = (15, 30, 60), by: Sequence[str] = ()) -> DataFrame:
    """Transfer flow at every grain with the window date ``ds``; ``by`` as in ``section_flow_marts``."""
    grains = _check_grains(granularities)
    t = demand.join(shuffled(transfer_legs), ["origin", "destination"], "inner")
    start = add_seconds("start", F.col("offset_seconds"))
    keys = ["transfer_out_station_id", "transfer_in_station_id", "transfer_out_line", "transfer_in_line"]
    fine = (t.groupBy(*by, window_start(start, grains[0]).alias("start_time"),
                      F.col("from_id").alias(keys[0]), F.col("to_id").alias(keys[1]),
                      F.col("out_line").alias(keys[2]), F.col("in_line").alias(keys[3]))
            .agg(F.sum(F.col("passengers") * F.col("share")).alias("flow")))
    return _grain_rollup(fine, [*by, *keys], ["flow"], grains)


def station_flow_marts(demand: DataFrame, route_ends: DataFrame,
                       granularities: Sequence[int] = (15, 30, 60), exit_time: str = "window",
                       by: Sequence[str] = ()) -> DataFrame:
    """Station entries and exits at every grain with the window date ``ds``.

    ``route_ends`` is ``collapsed_route_ends`` of the route legs; ``exit_time``
    is as in ``station_events`` and ``by`` as in ``section_flow_marts``.
    """
    grains = _check_grains(granularities)
    t = demand.join(shuffled(route_ends), ["origin", "destination"], "inner")
    if exit_time == "window":
        exit_start = add_seconds("end", -F.col("duration_seconds"))
    elif exit_time == "route":
        exit_start = add_seconds("start", F.col("offset_seconds"))
    else:
        raise ValueError("exit_time must be 'window' or 'route'")
    event_start = F.when(F.col("kind") == "in", F.col("start")).otherwise(exit_start)
    flow = F.col("passengers") * F.col("share")
    fine = (t.groupBy(*by, window_start(event_start, grains[0]).alias("start_time"), "station_id")
            .agg(F.sum(F.when(F.col("kind") == "in", flow).otherwise(0.0)).alias("in_flow"),
                 F.sum(F.when(F.col("kind") == "out", flow).otherwise(0.0)).alias("out_flow")))
    out = _grain_rollup(fine, [*by, "station_id"], ["in_flow", "out_flow"], grains)
    return out.select("start_time", "end_time", *by, "station_id", "in_flow", "out_flow",
                      (F.col("in_flow") + F.col("out_flow")).alias("flow"), "ds", "granularity")


def assignment_conservation(demand: DataFrame, shared_routes: DataFrame, route_ends: DataFrame) -> DataFrame:
    """Per trading date: routable demand, lost demand, and the assigned
    entries and exits, which must equal the routable demand."""
    pairs = shuffled(shared_routes.select("origin", "destination").distinct().withColumn("_routable", F.lit(True)))
    d = demand.join(pairs, ["origin", "destination"], "left")
    totals = d.groupBy("trading_date").agg(
        F.sum(F.when(F.col("_routable"), F.col("passengers")).otherwise(0)).cast("double").alias("demand"),
        F.sum(F.when(F.col("_routable").isNull(), F.col("passengers")).otherwise(0)).cast("double").alias("lost"))
    ev = demand.join(shuffled(route_ends), ["origin", "destination"], "inner")
    flow = F.col("passengers") * F.col("share")
    moved = ev.groupBy("trading_date").agg(
        F.sum(F.when(F.col("kind") == "in", flow).otherwise(0.0)).alias("entries"),
        F.sum(F.when(F.col("kind") == "out", flow).otherwise(0.0)).alias("exits"))
    return (totals.join(moved, "trading_date", "left")
            .select("trading_date", "demand", "lost",
                    F.coalesce("entries", F.lit(0.0)).alias("entries"),
                    F.coalesce("exits", F.lit(0.0)).alias("exits")))
