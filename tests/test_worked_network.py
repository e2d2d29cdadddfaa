"""A hand-worked network: line A is 1-2-3-4 with edge weights 100, 1500 and
100 s, line B is 5-6 with weight 200 s, all edges run both ways, stations 2
and 5 share a name, as do 3 and 6. Default parameters, 100 passengers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from passflow.operators import assignment as A
from passflow.operators import network as N
from passflow.operators import routes as R

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def net(spark):
    stations = spark.createDataFrame(
        [(1, "Ash", "A", None), (2, "Birch", "A", None), (3, "Cedar", "A", None), (4, "Dale", "A", None),
         (5, "Birch", "B", None), (6, "Cedar", "B", None)],
        "id int, name string, line_name string, type string")
    one_way = [(1, 1, 2, "A", 100), (3, 2, 3, "A", 1500), (5, 3, 4, "A", 100), (7, 5, 6, "B", 200)]
    ride_rows = []
    for sid, a, b, line, w in one_way:
        ride_rows += [(sid, a, b, 1, line, w), (sid + 1, b, a, 2, line, w)]
    ride = spark.createDataFrame(ride_rows, "section_id int, from_id int, to_id int, direction int, "
                                            "line_name string, weight int")
    edges = N.network_edges(ride, N.transfer_edges(stations)).cache()
    pairs = spark.createDataFrame([(1, 4), (2, 3), (2, 5)], "origin int, destination int")
    raw = R.k_shortest_routes(pairs, edges).cache()
    corrected = R.correct_routes(raw).cache()
    start = dt.datetime(2026, 3, 4, 8, 0, tzinfo=UTC)
    demand = spark.createDataFrame(
        [(start, start + dt.timedelta(minutes=15), dt.date(2026, 3, 4), o, d, 100) for o, d in
         [(1, 4), (2, 3), (2, 5)]],
        "start timestamp, end timestamp, trading_date date, origin int, destination int, passengers bigint")
    return {"edges": edges, "raw": raw, "corrected": corrected, "demand": demand,
            "legs": R.route_legs(corrected, edges).cache(), "shared": R.route_shares(corrected)}


def test_raw_and_corrected_costs(net):
    raw = {(r.origin, r.destination, tuple(r.nodes)): r.raw_cost for r in net["raw"].collect()}
    assert raw == {(1, 4, (1, 2, 3, 4)): 1700, (1, 4, (1, 2, 5, 6, 3, 4)): 2200,
                   (2, 3, (2, 3)): 1500, (2, 3, (2, 5, 6, 3)): 2000,
                   (2, 5, (2, 5)): 900, (2, 5, (2, 3, 6, 5)): 2600}
    cor = {(r.origin, r.destination, r.route_rank): (tuple(r.nodes), r.cost, r.n_edges)
           for r in net["corrected"].collect()}
    assert cor == {(1, 4, 1): ((1, 2, 3, 4), 1790, 3), (1, 4, 2): ((1, 2, 5, 6, 3, 4), 2380, 5),
                   (2, 3, 1): ((2, 3), 1500, 1), (2, 3, 2): ((5, 6), 2000, 1),
                   (2, 5, 2): ((2, 3, 6, 5), 2690, 3)}


def test_logit_flows(net):
    flows = {(r.origin, r.destination, r.route_rank): r.flow
             for r in A.assign_demand(net["demand"], net["shared"]).collect()}
    assert flows[(1, 4, 1)] == pytest.approx(72.885613, abs=1e-6)
    assert flows[(1, 4, 2)] == pytest.approx(27.114387, abs=1e-6)
    assert flows[(2, 3, 1)] == pytest.approx(73.105858, abs=1e-6)
    assert flows[(2, 3, 2)] == pytest.approx(26.894142, abs=1e-6)
    assert flows[(2, 5, 2)] == pytest.approx(100.0)


def test_leg_clock(net):
    assigned = A.assign_demand(net["demand"], net["shared"])
    legs = net["legs"].where((F.col("origin") == 1) & (F.col("route_rank") == 2)).orderBy("leg_no").collect()
    assert [r.offset_seconds for r in legs] == [0, 100, 1000, 1200, 2100]
    assert [r.is_transfer for r in legs] == [False, True, False, True, False]
    rides = (A.section_traversals(assigned, net["legs"])
             .where((F.col("origin") == 1) & (F.col("route_rank") == 2)).orderBy("leg_no").collect())
    assert [r.start_time.strftime("%H:%M:%S") for r in rides] == ["08:00:00", "08:16:40", "08:35:00"]
    transfers = (A.transfer_traversals(assigned, net["legs"])
                 .where((F.col("origin") == 1) & (F.col("route_rank") == 2)).orderBy("leg_no").collect())
    assert [(r.transfer_out_station_id, r.transfer_in_station_id, r.transfer_out_line, r.transfer_in_line)
            for r in transfers] == [(2, 5, "A", "B"), (6, 3, "B", "A")]
    assert [r.start_time.strftime("%H:%M:%S") for r in transfers] == ["08:01:40", "08:20:00"]
    events = {(r.kind): r for r in A.station_events(assigned, net["legs"])
              .where((F.col("origin") == 1) & (F.col("route_rank") == 2)).collect()}
    assert events["out"].event_start.strftime("%H:%M:%S") == "08:13:20"
    assert events["out"].station_id == 4 and events["in"].station_id == 1


def test_marts_equal_per_route_flows(net):
    assigned = A.assign_demand(net["demand"], net["shared"])
    per_route = A.section_flow(A.section_traversals(assigned, net["legs"]), 15)
    collapsed = A.section_flow_marts(net["demand"], A.collapsed_ride_legs(net["legs"]), (15,))
    a = {(r.start_time, r.start_station_id, r.end_station_id): r.flow for r in per_route.collect()}
    b = {(r.start_time, r.start_station_id, r.end_station_id): r.flow for r in collapsed.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key] == pytest.approx(b[key])
    st_a = A.station_flow(A.station_events(assigned, net["legs"]), 15)
    st_b = A.station_flow_marts(net["demand"], A.collapsed_route_ends(net["legs"]), (15,))
    a = {(r.start_time, r.station_id): (r.in_flow, r.out_flow) for r in st_a.collect()}
    b = {(r.start_time, r.station_id): (r.in_flow, r.out_flow) for r in st_b.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key] == pytest.approx(b[key])


def test_unroutable(net, spark):
    demand = net["demand"].unionByName(net["demand"].withColumn("destination", F.col("origin")))
    lost = {(r.origin, r.destination, r.reason) for r in A.unroutable_demand(demand, net["corrected"]).collect()}
    assert lost == {(1, 1, "same_station"), (2, 2, "same_station")}


def test_refund_of_trimmed_transfers(net):
    refunded = {(r.origin, r.destination, r.route_rank): r.cost
                for r in R.correct_routes(net["raw"], refund_trimmed=True).collect()}
    # 2-5-6-3 loses the transfers 2-5 and 6-3 (900 s each) from its cost.
    assert refunded[(2, 3, 2)] == 2000 - 1800
    assert refunded[(1, 4, 2)] == 2380 and refunded[(2, 5, 2)] == 2690


def test_exit_timed_by_route(net):
    assigned = A.assign_demand(net["demand"], net["shared"])
    events = {r.kind: r for r in A.station_events(assigned, net["legs"], exit_time="route")
              .where((F.col("origin") == 1) & (F.col("route_rank") == 2)).collect()}
    assert events["out"].event_start.strftime("%H:%M:%S") == "08:35:00"
    assert events["out"].event_end.strftime("%H:%M:%S") == "08:36:40"
    per_route = A.station_flow(A.station_events(assigned, net["legs"], exit_time="route"), 15)
    marts = A.station_flow_marts(net["demand"], A.collapsed_route_ends(net["legs"]), (15,), exit_time="route")
    a = {(r.start_time, r.station_id): (r.in_flow, r.out_flow) for r in per_route.collect()}
    b = {(r.start_time, r.station_id): (r.in_flow, r.out_flow) for r in marts.collect()}
    assert a.keys() == b.keys()
    for key in a:
        assert a[key] == pytest.approx(b[key])
