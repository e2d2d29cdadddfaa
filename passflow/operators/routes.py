"""Route search and the route-leg table.

``k_shortest_routes`` distributes the distinct station pairs by origin and
runs the exact search of ``passflow.operators.search`` in each task with
``applyInPandas``. The edge list is a network table, bounded by the number
of stations rather than by the number of taps; its size is checked before it
is broadcast to the tasks, exactly as a broadcast join would ship it.

Everything after the search is Spark expressions: trimming transfers at the
ends of a route, the dwell cost, the logit shares and the legs with their
clock offsets. Routes, shares and offsets depend only on the network, so
assignment later needs one join, one multiplication and one aggregate.
"""

from __future__ import annotations

import hashlib

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passflow.functions.joins import broadcast_if_small, require_small
from passflow.operators.search import Graph, routes_from
from passflow.params import DEFAULT, FlowParams
from passflow.session import cut_lineage
from passflow.sources.lake import is_complete, write_complete

RAW_ROUTES = T.StructType([
    T.StructField("origin", T.IntegerType()),
    T.StructField("destination", T.IntegerType()),
    T.StructField("route_rank", T.IntegerType()),
    T.StructField("raw_cost", T.IntegerType()),
    T.StructField("nodes", T.ArrayType(T.IntegerType())),
    T.StructField("transfers", T.ArrayType(T.BooleanType())),
])

# Version of the stored route and leg tables; part of their folder names, so
# tables written by an older layout are never read back.
STORE_VERSION = 3

_GRAPHS: dict[str, Graph] = {}


def _graph(key: str, payload) -> Graph:
    g = _GRAPHS.get(key)
    if g is None:
        src, dst, cost, kind = payload
        g = Graph(src, dst, cost, kind)
        _GRAPHS.clear()
        _GRAPHS[key] = g
    return g


def _search_tasks(spark) -> int:
    return max(int(spark.sparkContext.defaultParallelism) * 2, 1)


def edge_payload(edges: DataFrame, params: FlowParams = DEFAULT):
    """The search graph as plain lists, after checking its size, and a
    fingerprint of its content."""
    small = edges.select("from_id", "to_id", "cost", "is_transfer")
    require_small(small, params.max_network_rows, "network edges")
    rows = sorted((int(r[0]), int(r[1]), int(r[2]), bool(r[3])) for r in small.collect())
    payload = ([r[0] for r in rows], [r[1] for r in rows], [r[2] for r in rows], [r[3] for r in rows])
    digest = hashlib.sha1(repr(rows).encode()).hexdigest()
    return payload, digest


def _run_search(todo: DataFrame, payload, key: str, k: int, every_target: bool) -> DataFrame:
    spark = todo.sparkSession
    shared = spark.sparkContext.broadcast(payload)

    def search(pdf: pd.DataFrame) -> pd.DataFrame:
        g = _graph(key, shared.value)
        origin = int(pdf["origin"].iloc[0])
        targets = g.nodes if every_target else pdf["destination"].tolist()
        out = list(routes_from(g, origin, targets, k))
        return pd.DataFrame(out, columns=[f.name for f in RAW_ROUTES.fields])

    # The pair list is tiny next to the search work it drives, so adaptive
    # execution would pack it into one partition. A range partitioning on
    # origin with an explicit count spreads the work evenly over the search
    # tasks and is never coalesced; it also clusters each origin in one task.
    return (todo.repartitionByRange(_search_tasks(spark), "origin")
            .groupBy("origin").applyInPandas(search, RAW_ROUTES))


def k_shortest_routes(pairs: DataFrame, edges: DataFrame, k: int | None = None,
                      params: FlowParams = DEFAULT) -> DataFrame:
    """Up to ``k`` loopless least-cost routes for every (origin, destination)
    of ``pairs``, in ascending (raw_cost, nodes) order, numbered by
    ``route_rank`` from 1. Unreachable pairs and pairs of one station give no
    row. ``transfers`` flags the transfer edges of each route.
    """
    k = params.k if k is None else k
    payload, digest = edge_payload(edges, params)
    todo = (pairs.select("origin", "destination")
            .where(F.col("origin").isNotNull() & F.col("destination").isNotNull()
                   & (F.col("origin") != F.col("destination")))
            .distinct())
    return _run_search(todo, payload, digest, k, every_target=False)


def all_pairs_routes(edges: DataFrame, k: int | None = None, params: FlowParams = DEFAULT) -> DataFrame:
    """``k_shortest_routes`` for every ordered pair of nodes of the graph.

    Each task takes whole origins and searches every other node as a target,
    so the quadratic pair list is never materialised.
    """
    k = params.k if k is None else k
    payload, digest = edge_payload(edges, params)
    origins = (edges.select(F.col("from_id").alias("origin"))
               .unionByName(edges.select(F.col("to_id").alias("origin")))
               .distinct().withColumn("destination", F.lit(None).cast("int")))
    return _run_search(origins, payload, digest, k, every_target=True)


def _stored(spark, path: str, schema, build):
    """Read the table at ``path``; build and write it first unless it is complete."""
    if not is_complete(spark, path):
        write_complete(build(), path)
    return spark.read.schema(schema).parquet(path) if schema else spark.read.parquet(path)


def stored_leg_tables(edges: DataFrame, store: str, collapse: dict, params: FlowParams = DEFAULT) -> dict:
    """Network-only tables derived from the all-pairs routes, stored next to
    them under a fingerprint of the edge list and every model parameter.

    ``collapse`` maps a table name to a function of the route legs (for
    example the legs of a pair's routes summed by edge and clock offset).
    """
    _, digest = edge_payload(edges, params)
    tag = hashlib.sha1(repr((STORE_VERSION, digest, params.k, params.dwell_seconds, params.theta,
                             params.transfer_seconds, params.transfer_penalty)).encode()).hexdigest()[:20]
    spark = edges.sparkSession
    paths = {name: f"{store.rstrip('/')}/legs-{tag}/{name}" for name in collapse}

    missing = [name for name in collapse if not is_complete(spark, paths[name])]
    if missing:
        # The legs of all routes are computed once, then every table is
        # derived from that materialised copy.
        legs = cut_lineage(route_legs(correct_routes(stored_routes(edges, store, params=params), params),
                                      edges, params))
        for name in missing:
            write_complete(collapse[name](legs), paths[name])
    return {name: spark.read.parquet(path) for name, path in paths.items()}


def stored_routes(edges: DataFrame, store: str, k: int | None = None,
                  params: FlowParams = DEFAULT) -> DataFrame:
    """All-pairs routes of a network from a table stored under ``store``.

    The table's folder is named after a fingerprint of the edge list and
    ``k``, so it is searched once per network and reused by every later
    assignment; a changed network gets a new folder.
    """
    k = params.k if k is None else k
    _, digest = edge_payload(edges, params)
    path = f"{store.rstrip('/')}/v{STORE_VERSION}-k{k}-{digest[:20]}"
    return _stored(edges.sparkSession, path + "/routes", RAW_ROUTES,
                   lambda: all_pairs_routes(edges, k, params))


def edge_users(routes: DataFrame) -> DataFrame:
    """Index from each ride edge to the station pairs whose routes use it."""
    hops = routes.select("origin", "destination", "nodes", F.posexplode("transfers").alias("_at", "is_transfer"))
    return (hops.where(~F.col("is_transfer"))
            .select(F.get("nodes", F.col("_at")).alias("from_id"), F.get("nodes", F.col("_at") + 1).alias("to_id"), "origin", "destination")
            .distinct())


def shortest_routes(k_routes: DataFrame) -> DataFrame:
    """The least-cost route of each pair: rank 1 of the K-route search."""
    return (k_routes.where(F.col("route_rank") == 1)
            .select("origin", "destination", "raw_cost", "nodes"))


def correct_routes(routes: DataFrame, params: FlowParams = DEFAULT, refund_trimmed: bool = False) -> DataFrame:
    """Trim transfer edges before the first and after the last ride edge and
    add the dwell cost of every intermediate stop.

    Routes left without edges drop. Ranks stay those of the search, so they
    may have gaps, and routes that become equal are not merged. The cost of
    trimmed transfers stays in ``raw_cost`` and so in ``cost``, unless
    ``refund_trimmed`` subtracts their penalty from ``cost``.
    """
    first = F.array_position("transfers", False)
    last = F.size("transfers") - F.array_position(F.reverse("transfers"), False) + 1
    trimmed = (routes.withColumn("_first", first.cast("int")).withColumn("_all", F.size("transfers"))
               .where(F.col("_first") > 0)
               .withColumn("n_edges", (last - F.col("_first") + 1).cast("int"))
               .withColumn("nodes", F.slice("nodes", F.col("_first"), F.col("n_edges") + 1))
               .withColumn("transfers", F.slice("transfers", F.col("_first"), F.col("n_edges")))
               .withColumn("cost", (F.col("raw_cost") + params.dwell_seconds * (F.col("n_edges") - 1)).cast("int")))
    if refund_trimmed:
        trimmed_edges = F.col("_all") - F.col("n_edges")
        trimmed = trimmed.withColumn("cost", (F.col("cost") - params.transfer_penalty * trimmed_edges).cast("int"))
    return trimmed.select("origin", "destination", "route_rank", "raw_cost", "cost", "n_edges",
                          "nodes", "transfers")


def route_shares(routes: DataFrame, params: FlowParams = DEFAULT, keys: tuple[str, ...] = ("origin", "destination")) -> DataFrame:
    """Relative-cost logit share of each route of a pair (or of each group of ``keys``):
    u = exp(-theta * cost / min_cost), share = u / sum(u)."""
    pair = Window.partitionBy(*keys)
    u = F.exp(-params.theta * F.col("cost") / F.min("cost").over(pair))
    with_u = routes.withColumn("_u", u)
    return with_u.withColumn("share", F.col("_u") / F.sum("_u").over(pair)).drop("_u")


def route_legs(routes: DataFrame, edges: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """One row per edge of every corrected route, in route order.

    Each leg carries its edge's kind, lines and clock duration, the clock
    offset from the route's departure (dwell never advances the clock) and
    the route's logit share.
    """
    shared = route_shares(routes, params)
    legs = (shared.select("origin", "destination", "route_rank", "share", "nodes",
                          F.posexplode(F.sequence(F.lit(1), F.col("n_edges"))).alias("_pos", "leg_no"))
            .select("origin", "destination", "route_rank", "share", "leg_no",
                    F.element_at("nodes", F.col("leg_no")).alias("from_id"),
                    F.element_at("nodes", F.col("leg_no") + 1).alias("to_id")))
    e = edges.select(F.col("from_id").alias("_f"), F.col("to_id").alias("_t"), "is_transfer",
                     F.col("from_line").alias("out_line"), F.col("to_line").alias("in_line"),
                     F.col("duration").alias("duration_seconds"))
    e = broadcast_if_small(e, params.max_network_rows)
    legs = legs.join(e, (legs.from_id == e._f) & (legs.to_id == e._t), "inner")
    before = (Window.partitionBy("origin", "destination", "route_rank").orderBy("leg_no")
              .rowsBetween(Window.unboundedPreceding, -1))
    legs = legs.withColumn("offset_seconds",
                           F.coalesce(F.sum("duration_seconds").over(before), F.lit(0)).cast("int"))
    return legs.select("origin", "destination", "route_rank", F.col("leg_no").cast("int"),
                       "from_id", "to_id", "is_transfer", "out_line", "in_line",
                       "offset_seconds", "duration_seconds", "share")
