"""Closures, crowding, ridership, trains and gate counts on the hand-worked network of
``test_worked_network``, and trips and tap layers against plain Python. All rows are made up."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from passflow import schemas
from passflow.operators import assignment as A
from passflow.operators import closures as CL
from passflow.operators import crowd_response
from passflow.operators import journeys as JN
from passflow.operators import merging as M
from passflow.operators import ridership as RS
from passflow.operators import routes as R
from passflow.operators.crowd_response import FlowsNotSettled, crowded_assignment
from passflow.session import cut_lineage
from passflow.streaming import counts as SC

from .test_streaming import messages, payload
from .test_worked_network import net

UTC = dt.timezone.utc


def at(hour: int, minute: int = 0, second: int = 0, day: int = 4) -> dt.datetime:
    return dt.datetime(2026, 3, day, hour, minute, second, tzinfo=UTC)


def daily(demand, legs) -> dict:
    flow = A.section_flow_marts(demand, A.collapsed_ride_legs(legs), (15,)).groupBy("ds", "start_station_id", "end_station_id").agg(F.sum("flow").alias("f"))
    return {tuple(r)[:3]: r.f for r in flow.collect()}


@pytest.mark.parametrize("closed", [(2, 3), (5, 6), (3, 4), (1, 4)])
def test_closure_equals_a_full_search(net, closed):
    pairs, found, left = CL.rerouted(net["raw"], net["edges"], *closed)
    got = {tuple(r)[:3]: (r.flow_before, r.flow_after) for r in
           CL.closure_impact(net["demand"], A.collapsed_ride_legs(net["legs"]), pairs, found, left).collect()}
    every = R.correct_routes(R.k_shortest_routes(net["demand"].select("origin", "destination"), left))
    before, after = daily(net["demand"], net["legs"]), daily(net["demand"], R.route_legs(every, left))
    assert set(got) == set(before) | set(after)
    for key, (old, new) in got.items():
        assert old == pytest.approx(before.get(key, 0)) and new == pytest.approx(after.get(key, 0))
        if set(key[1:]) == set(closed):
            assert new == 0
    stranded = [tuple(r) for r in CL.stranded_passengers(net["demand"], pairs, found).collect()]
    # Station 4 hangs on the track 3-4 alone; 2-5 has a route along track only through 2-3 and 5-6.
    expected = {(2, 3): 100, (5, 6): 100, (3, 4): 100, (1, 4): 0}[closed]
    assert stranded == ([(dt.date(2026, 3, 4), expected)] if expected else [])


def test_criticality_equals_closing_each_stretch(net):
    demand, edges = net["demand"], net["edges"]
    first = {(r.origin, r.destination): r.raw_cost for r in R.shortest_routes(net["raw"]).collect()}
    want = {}
    for a, b in [(1, 2), (2, 3), (3, 4), (5, 6)]:
        left = edges.where(F.col("is_transfer") | ~(F.col("from_id").isin(a, b) & F.col("to_id").isin(a, b)))
        now = {(r.origin, r.destination): r.raw_cost for r in R.k_shortest_routes(demand.select("origin", "destination"), left, k=1).collect()}
        rises = [now[p] - c for p, c in first.items() if p in now and now[p] > c]
        want[a, b] = (100 * len(rises), 100 * sum(rises), 100 * sum(p not in now for p in first))
    got = {tuple(r)[:2]: tuple(r)[2:] for r in CL.track_criticality(demand, net["raw"], edges).collect()}
    assert got == want and got[2, 3] == (200, 2 * 100 * 500, 0) and got[3, 4] == (0, 0, 100)


def fleet(spark, net, seats: int, capacity: int):
    """A train each quarter hour on every section, with the given seats and capacity."""
    slots = (net["edges"].where("not is_transfer").select("section_id").withColumn("slot", F.explode(F.sequence(F.lit(0), F.lit(95))))
             .select("section_id", F.lit(15).alias("granularity"), "slot", F.lit(1).alias("train_id")))
    return slots, spark.createDataFrame([(1, capacity * 20, seats)], "id int, transport_capacity int, staffing int")


def test_crowding_moves_passengers_until_costs_and_flows_agree(spark, net):
    slots, trains = fleet(spark, net, seats=20, capacity=42)
    args = [net["demand"], net["corrected"], net["legs"], net["edges"]]
    got = {(r.start_time, r.start_station_id, r.end_station_id): (r.flow, r.crowd_degree) for r in crowded_assignment(*args, slots, trains).collect()}

    def crowding(flow):
        return 0 if flow < 20 else 1.7 * (flow - 20) / 20 + (4 * (flow - 42) / 42 if flow > 42 else 0)

    for flow, degree in got.values():
        assert degree == pytest.approx(crowding(flow))
    window = lambda offset: dt.datetime(2026, 3, 4, 8, 0) + dt.timedelta(seconds=offset // 900 * 900)
    routes = defaultdict(dict)
    for r in net["legs"].orderBy("leg_no").collect():
        routes[r.origin, r.destination].setdefault(r.route_rank, []).append(r)
    cost = {(r.origin, r.destination, r.route_rank): r.cost for r in net["corrected"].collect()}
    again = defaultdict(float)
    for pair, found in routes.items():
        priced = {k: cost[*pair, k] + sum(g.duration_seconds * got[window(g.offset_seconds), g.from_id, g.to_id][1] for g in legs if not g.is_transfer)
                  for k, legs in found.items()}
        weight = {k: math.exp(-3 * c / min(priced.values())) for k, c in priced.items()}
        for k, legs in found.items():
            for g in legs:
                if not g.is_transfer:
                    again[window(g.offset_seconds), g.from_id, g.to_id] += 100 * weight[k] / sum(weight.values())
    assert again.keys() == got.keys()
    assert sum(abs(again[k] - got[k][0]) for k in got) <= 0.001 * sum(f for f, _ in got.values())
    assert any(degree > 0 for _, degree in got.values())
    with pytest.raises(FlowsNotSettled):
        crowded_assignment(*args, slots, trains, max_rounds=1)


def test_crowded_demand_is_stored_once_per_pair_and_date(net, spark, monkeypatch):
    slots, trains = fleet(spark, net, seats=300, capacity=630)
    stored = []

    def cut(df):
        stored.append(cut_lineage(df))
        return stored[-1]

    monkeypatch.setattr(crowd_response, "cut_lineage", cut)

    def flows(hours: float) -> dict:
        start = F.timestamp_seconds(F.unix_seconds("start") + int(3600 * hours) + 60 * F.col("minute"))
        demand = net["demand"].withColumn("minute", F.explode(F.sequence(F.lit(0), F.lit(199)))).withColumn("start", start)
        rows = crowded_assignment(demand, net["corrected"], net["legs"], net["edges"], slots, trains).collect()
        return {(r.start_time - dt.timedelta(hours=hours), r.start_station_id, r.end_station_id): (r.flow, r.crowd_degree) for r in rows}

    morning = flows(0)
    rides = 200 * net["demand"].join(net["legs"].where("not is_transfer"), ["origin", "destination"]).count()
    assert max(df.count() for df in stored) < rides / 2
    assert any(degree > 0 for _, degree in morning.values())
    # Trips that ride past midnight, in many small blocks, crowd trains in the same way.
    monkeypatch.setattr(crowd_response, "BLOCK_ROWS", 50)
    monkeypatch.setattr(crowd_response, "ROWS", 7)
    late = flows(14.75)
    assert late.keys() == morning.keys() and all(late[k] == pytest.approx(morning[k]) for k in late)


def test_without_crowding_flows_are_those_of_the_plain_assignment(spark, net):
    slots, trains = fleet(spark, net, seats=10_000, capacity=10_000)
    key = lambda r: (r.start_time, r.start_station_id, r.end_station_id)
    got = {key(r): r.flow for r in crowded_assignment(net["demand"], net["corrected"], net["legs"], net["edges"], slots, trains).collect()}
    plain = {key(r): r.flow for r in A.section_flow_marts(net["demand"], A.collapsed_ride_legs(net["legs"]), (15,)).collect()}
    assert got.keys() == plain.keys() and all(got[k] == pytest.approx(plain[k]) for k in got)


def test_line_ridership(spark, net):
    sections = net["edges"].where("not is_transfer").select(F.col("section_id").alias("id"), (F.col("from_id") + F.col("to_id")).cast("double").alias("length"))
    got = {r.line_name: r for r in RS.line_ridership(net["demand"].where("origin = 1"), net["legs"], net["edges"], sections).collect()}
    direct, around = 72.885613, 27.114387   # 1-2-3-4, and 1-2, 5-6, 3-4 with two transfers
    assert (got["A"].boardings, got["A"].transfer_boardings) == pytest.approx((100 + around, around))
    assert (got["B"].boardings, got["B"].transfer_boardings) == pytest.approx((around, around))
    assert got["A"].passenger_km == pytest.approx(100 * (3 + 7) + direct * 5) and got["B"].passenger_km == pytest.approx(around * 11)
    assert got["A"].passenger_hours == pytest.approx((100 * 200 + direct * 1500) / 3600)


def test_passengers_board_the_next_train(spark, net):
    legs = spark.createDataFrame([(1, 4, 1, 2, 0, 0.5), (1, 4, 1, 2, 60, 0.5), (1, 4, 5, 6, 60, 1.0)], "origin int, destination int, from_id int, to_id int, offset_seconds int, share double")
    start = [at(8), at(23, 45)]
    demand = spark.createDataFrame([(s, 1, 4, 10) for s in start], "start timestamp, origin int, destination int, passengers bigint")
    operations = spark.createDataFrame(
        [(9, 1, 1, "08:00:00", 1), (7, 2, 1, "08:00:00", 2), (7, 3, 1, "08:00:30", 1), (8, 1, 1, "08:05:00", 1)], "run_id bigint, stop_no int, section_id int, start_time string, train_id int")
    trains = spark.createDataFrame([(1, 100, 2), (2, 100, 4)], "id int, transport_capacity int, staffing int")
    got = {(r.section_id, r.departure_time): tuple(r)[2:] for r in RS.train_loads(demand, legs, net["edges"], operations, trains).collect()}
    naive = lambda d: d.replace(tzinfo=None)
    # Both late passengers wait for the next day's first train, of which run 7 is the lower.
    assert got == {(1, naive(at(8))): (7, 2, 2, 5.0, pytest.approx(1.7 / 4 + 4 * 2 / 3)), (1, naive(at(8, 5))): (8, 1, 1, 5.0, pytest.approx(1.7 * 3 / 2 + 4 * 2 / 3)),
                   (1, naive(at(8, day=5))): (7, 2, 2, 10.0, pytest.approx(1.7 * 6 / 4 + 4 * 7 / 3)), (7, None): (None, None, None, 20.0, None)}


def test_gate_counts_beside_assigned_counts(spark):
    taps = spark.createDataFrame([(at(8, 1), "21", "01"), (at(8, 1), "21", "01"), (at(8, 59), "22", "02"), (at(9), "21", "77"), (at(9), "22", None), (at(9), "31", "01")],
                                 "trading_time timestamp, transaction_event string, station_id string")
    fare = spark.createDataFrame([(1, "Ash"), (2, "Ash")], "id int, name string")
    own = spark.createDataFrame([(11, "Ash"), (12, "Ash"), (13, "Birch")], "id int, name string")
    marts = spark.createDataFrame([(at(8), 11, 1.0, 0.0, 60), (at(8), 12, 2.0, 0.5, 60), (at(8), 12, 9.0, 9.0, 15), (at(8), 13, 0.0, 4.0, 60)],
                                  "start_time timestamp, station_id int, in_flow double, out_flow double, granularity int")
    got = {(r.start_time.hour, r.name): tuple(r)[2:] for r in RS.gate_count_verification(taps, fare, marts, own).collect()}
    assert got == {(8, "Ash"): (2, 3.0, 1.5, 1, 0.5, 0.5), (8, "Birch"): (0, 0.0, None, 0, 4.0, None), (9, None): (1, 0.0, 0.0, 1, 0.0, 0.0)}


def test_merged_taps_count_every_row_once(spark):
    sent = at(9)
    table = spark.createDataFrame([("0001", at(8), "21", "01207", sent), ("0001", at(8), "21", "01207", at(8, 30)), ("0001", at(8), "21", "1207", sent), ("2", at(8), "31", None, sent)],
                                  "ticket_id string, trading_time timestamp, transaction_event string, station_id string, sending_time timestamp")
    ms = int(at(8).timestamp() * 1000)
    stream = messages(spark, [(1, 0, payload("0001", ms)), (2, 0, payload("2", ms, "31", stationId=None)), (3, 0, payload("2", None)), (4, 0, b"heartbeat"), (5, 0, payload(None, ms))])
    got = {tuple(r)[:4]: (r.trading_date, r.first_sent, r.table_rows, r.stream_rows) for r in M.merged_taps(table, stream).collect()}
    day, t, early = dt.date(2026, 3, 4), dt.datetime(2026, 3, 4, 8), dt.datetime(2022, 4, 2, 8, 1)
    assert got == {("0001", t, "21", "01207"): (day, early, 2, 1), ("0001", t, "21", "1207"): (day, sent.replace(tzinfo=None), 1, 0), ("2", t, "31", None): (day, early, 1, 1)}
    assert sorted(r.message_id for r in M.messages_set_aside(stream).collect()) == [3, 4, 5]


def test_live_counts_survive_a_stop_after_any_batch(spark, tmp_path):
    source, out, checkpoint = (str(tmp_path / n) for n in ("in", "out", "checkpoint"))
    ms = lambda *t: int(at(*t).timestamp() * 1000)
    tap = payload("1", ms(8, 1))
    parts = [[(1, 0, tap), (2, 0, payload("2", ms(8, 14, 59), "22")), (3, 0, b"{cut")],
             [(4, 0, tap), (5, 0, payload("3", ms(8, 2))), (6, 0, payload("4", ms(9), stationId="x"))],
             [(7, 90, tap), (8, 90, payload("5", ms(8, 3))), (9, 90, payload("6", ms(8), "31")), (10, 90, payload("7", None))]]
    for i, rows in enumerate(parts):
        messages(spark, rows).coalesce(1).write.parquet(f"{source}/{i}")
        stream = spark.readStream.schema(schemas.TAP_MESSAGES).option("recursiveFileLookup", "true").parquet(source)
        SC.count_live(stream, out, checkpoint).awaitTermination()
        if i == 1:
            # A batch that had written its counts but not its end when the query stopped is run again.
            commits = tmp_path / "checkpoint" / "commits"
            (commits / "1").unlink()
            (commits / ".1.crc").unlink(missing_ok=True)
    got = {(r.start_time.hour, r.station_id): (r.entries, r.exits) for r in SC.current_counts(spark, out).collect()}
    assert got == {(8, 1207): (3, 1), (9, None): (1, 0)}


@pytest.mark.parametrize("hot_rows", [1_000_000, 5])
def test_completed_trips_equal_a_walk_through_each_ticket(spark, hot_rows):
    rng = random.Random(8)
    rows = [(f"t{rng.randrange(4)}", at(rng.randrange(5, 23), rng.choice([0, 30]), day=rng.randrange(2, 6)), rng.choice(["21", "22", "21", "22", "31"]), rng.choice(["01", "02", "3", "x", None]))
            for _ in range(300)]
    taps = spark.createDataFrame(rows + rows[:60], "ticket_id string, trading_time timestamp, transaction_event string, station_id string")
    want = []
    for ticket in {r[0] for r in rows}:
        own = sorted({(t, e == "21", int(s) if s and s.isdigit() else -1) for k, t, e, s in rows if k == ticket and e in ("21", "22")})
        for i, (t, enters, s) in enumerate(own):
            if enters:
                likely = next((x[2] for x in own[i + 1:] if x[1]), -1)
                exit_ = own[i + 1] if i + 1 < len(own) and not own[i + 1][1] else None
                out = (exit_[0].replace(tzinfo=None), exit_[2], False) if exit_ else (None, likely, True)
                want.append((ticket, t.date(), t.replace(tzinfo=None), s, *out, likely))
    got = [tuple(-1 if v is None and i in (3, 5, 7) else v for i, v in enumerate(r)) for r in JN.completed_trips(taps, hot_rows).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_inference_hits(spark):
    rows = [(dt.date(2026, 3, 4), False, 1, 1), (dt.date(2026, 3, 4), False, 1, 2), (dt.date(2026, 3, 4), True, 1, 1), (dt.date(2026, 3, 4), False, 3, None)]
    trips = spark.createDataFrame(rows, "trading_date date, inferred boolean, out_station_id int, likely_station_id int")
    assert [tuple(r) for r in JN.inference_hits(trips).collect()] == [(dt.date(2026, 3, 4), 2, 1, 0.5)]
