"""The route search equals brute-force enumeration of loopless paths."""

from __future__ import annotations

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from passflow.operators import routes as R
from passflow.operators.search import Graph, k_routes


def all_loopless(edges: dict, s: int, t: int) -> list:
    out: dict = {}
    for (u, v), w in edges.items():
        out.setdefault(u, []).append((v, w))
    found = []

    def dfs(u, path, cost):
        if u == t:
            found.append((cost, tuple(path)))
            return
        for v, w in out.get(u, []):
            if v not in path:
                dfs(v, path + [v], cost + w)

    dfs(s, [s], 0)
    return sorted(found)


graphs = st.dictionaries(
    keys=st.tuples(st.integers(0, 6), st.integers(0, 6)).filter(lambda e: e[0] != e[1]),
    values=st.sampled_from([1, 1, 2, 2, 3, 5]), max_size=24)


@settings(max_examples=150, deadline=None)
@given(graphs, st.integers(1, 6))
def test_k_routes_equal_brute_force(edges, k):
    if not edges:
        return
    src, dst = zip(*edges)
    g = Graph(src, dst, [edges[e] for e in zip(src, dst)])
    for s in range(7):
        for t in range(7):
            if s != t:
                assert k_routes(g, s, t, k) == all_loopless(edges, s, t)[:k]


def test_equal_costs_are_ordered_by_nodes():
    # Four routes of cost 2 from 0 to 9 through 1, 2, 3 and 4.
    edges = {(0, m): 1 for m in (4, 3, 2, 1)} | {(m, 9): 1 for m in (1, 2, 3, 4)}
    src, dst = zip(*edges)
    g = Graph(src, dst, [edges[e] for e in zip(src, dst)])
    assert [p for _, p in k_routes(g, 0, 9, 3)] == [(0, 1, 9), (0, 2, 9), (0, 3, 9)]


def test_spark_search_equals_brute_force(spark):
    rng = random.Random(7)
    edges = {}
    for u in range(10):
        for v in range(10):
            if u != v and rng.random() < 0.3:
                edges[(u, v)] = rng.choice([1, 2, 2, 3])
    rows = [(u, v, 0, 0, "L", "L", w, w, False) for (u, v), w in edges.items()]
    e = spark.createDataFrame(rows, "from_id int, to_id int, section_id int, direction int, from_line string, "
                                    "to_line string, cost int, duration int, is_transfer boolean")
    got = {(r.origin, r.destination, r.route_rank): (r.raw_cost, tuple(r.nodes))
           for r in R.all_pairs_routes(e, k=4).collect()}
    want = {}
    for s in range(10):
        for t in range(10):
            if s != t:
                for rank, (c, p) in enumerate(all_loopless(edges, s, t)[:4], start=1):
                    want[(s, t, rank)] = (c, p)
    assert got == want
    pairs = spark.createDataFrame([(0, 5), (3, 3), (None, 2)], "origin int, destination int")
    some = {(r.origin, r.destination, r.route_rank) for r in R.k_shortest_routes(pairs, e, k=4).collect()}
    assert some == {key for key in want if key[:2] == (0, 5)}


def test_a_section_from_a_station_to_itself_is_skipped():
    graph = Graph([1, 1, 2], [1, 2, 3], [5, 7, 9])
    assert k_routes(graph, 1, 3, 4) == [(16, (1, 2, 3))]
