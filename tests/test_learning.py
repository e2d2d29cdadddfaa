"""Forecasts, route shares learnt from journey times, and late taps. All taps and journeys are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from passflow.operators import assignment as A
from passflow.operators import route_learning as RL
from passflow.operators import trips as P
from passflow.operators.forecast import demand_forecast
from passflow.plans import jobs as J
from passflow.plans import studies as S
from passflow.plans.pipeline import Pipeline
from passflow.session import lake_root


def test_forecast_is_the_mean_of_days_of_the_same_kind(spark):
    # Monday has 4 entries at 08:00, Tuesday 2, Sunday 50; an exit on the day itself is unknown yet.
    rows = [("2026-03-02 08:01:00", "21", "01")] * 4 + [("2026-03-03 08:14:59", "21", "01")] * 2 + [("2026-03-01 08:00:00", "21", "01")] * 50
    rows += [("2026-03-02 00:00:00", "22", "2"), ("2026-03-02 09:00:00", "22", "x"), ("2026-03-02 09:00:00", "31", "3"), ("2026-03-04 08:00:00", "22", "4")]
    taps = spark.createDataFrame(rows, "t string, transaction_event string, station_id string").withColumn("trading_time", F.to_timestamp("t"))
    found = demand_forecast(taps, dt.date(2026, 3, 4)).collect()
    assert len(found) == 2 * 96 and {r.start_time.date() for r in found} == {dt.date(2026, 3, 4)}
    got = {(r.station_id, r.start_time.strftime("%H:%M")): (r.entries, r.exits) for r in found if r.entries or r.exits}
    assert got == {(1, "07:45"): (0.75, 0), (1, "08:00"): (1.5, 0), (1, "08:15"): (0.75, 0), (2, "00:00"): (0, 0.375), (2, "00:15"): (0, 0.125)}
    assert demand_forecast(taps.where("t < '2026-03-04'"), dt.date(2026, 3, 4)).exceptAll(demand_forecast(taps, dt.date(2026, 3, 4))).count() == 0


def simulated(spark):
    """Two pairs with known route shares, 200 s of access time and 80 s of noise, and one without journeys."""
    rng = np.random.default_rng(4)
    routes = spark.createDataFrame([(1, 2, 1, 700), (1, 2, 2, 800), (1, 3, 1, 900), (1, 3, 3, 950), (2, 3, 1, 500)], "origin int, destination int, route_rank int, cost int")
    legs = spark.createDataFrame([(1, 2, 1, 600), (1, 2, 2, 700), (1, 2, 2, 800), (1, 3, 1, 900), (1, 3, 3, 400), (2, 3, 1, 500)],
                                 "origin int, destination int, route_rank int, duration_seconds int")
    times = [(1, 2, int(t)) for t in rng.normal(200, 80, 3000) + np.where(rng.random(3000) < 0.3, 600, 1500)]
    times += [(1, 3, int(t)) for t in rng.normal(200, 80, 1000) + np.where(rng.random(1000) < 0.9, 900, 400)]
    journeys = spark.createDataFrame(times, "origin int, destination int, seconds long").groupBy("origin", "destination", "seconds").agg(F.count(F.lit(1)).alias("n"))
    return routes, legs, journeys, times


def test_known_route_shares_are_recovered(spark):
    routes, legs, journeys, times = simulated(spark)
    got = {(r.origin, r.destination, r.route_rank): r for r in RL.learned_route_shares(routes, legs, journeys).collect()}
    assert len(got) == 5
    assert got[1, 2, 1].share == pytest.approx(0.3, abs=0.03) and got[1, 3, 3].share == pytest.approx(0.1, abs=0.03)
    assert got[2, 3, 1].share == 1 and [got[k].journeys for k in [(1, 2, 2), (1, 3, 1), (2, 3, 1)]] == [3000, 1000, 0]
    access, spread = got[2, 3, 1].access_seconds, got[2, 3, 1].spread_seconds
    assert access == pytest.approx(200, abs=6) and spread == pytest.approx(80, abs=6)

    # The result agrees with itself: everything computed anew hardly moves.
    late, weight, taken = [], [], {}
    for pair, lengths in {(1, 2): {1: 600, 2: 1500}, (1, 3): {1: 900, 3: 400}}.items():
        t = np.array([s for *p, s in times if tuple(p) == pair])[:, None] - np.array(list(lengths.values()))
        p = np.array([got[*pair, k].share for k in lengths]) * np.exp(-0.5 * ((t - access) / spread) ** 2)
        p /= p.sum(axis=1, keepdims=True)
        late.append(t.ravel())
        weight.append(p.ravel())
        for k, total in zip(lengths, p.sum(axis=0)):
            assert (10 * got[*pair, k].logit_share + total) / (10 + len(t)) == pytest.approx(got[*pair, k].share, abs=1e-4)
    late, weight = np.concatenate(late), np.concatenate(weight)
    new = np.average(late, weights=weight)
    assert new == pytest.approx(access, abs=1) and np.sqrt(np.average((late - new) ** 2, weights=weight)) == pytest.approx(spread, abs=1)


def test_shares_of_similar_routes_settle_in_few_steps(monkeypatch):
    # Made-up journeys over two routes whose times hardly differ, so single steps are tiny.
    times = np.arange(500, 900)
    pair = pd.DataFrame({"origin": [1], "destination": [2], "rank": [[1, 2]], "duration": [[600.0, 700.0]], "logit": [[0.9, 0.1]], "seconds": [times.tolist()], "n": [[5] * 400]})
    stack, steps = np.stack, []
    monkeypatch.setattr(np, "stack", lambda *a, **k: steps.append(1) or stack(*a, **k))
    share = np.array(RL.settled_shares(pair, 60.0, 300.0)[0]["share"][0])
    assert len(steps) < 40
    p = share * np.exp(-0.5 * ((times[:, None] - [660, 760]) / 300) ** 2)
    anew = (10 * np.array([0.9, 0.1]) + 5 * (p / p.sum(axis=1, keepdims=True)).sum(axis=0)) / 2010
    assert anew == pytest.approx(share, abs=1e-4)


def test_without_journeys_the_logit_shares_stand(spark):
    routes, legs, journeys, _ = simulated(spark)
    got = RL.learned_route_shares(routes, legs, journeys.limit(0)).collect()
    assert len(got) == 5 and all(r.share == r.logit_share and r.access_seconds is None and r.journeys == 0 for r in got)


def test_late_taps_give_the_flows_of_a_full_rerun(spark, small_dir):
    key = ["trading_date", "granularity", "start_time", "start_station_id", "end_station_id"]
    rows = lambda df: {tuple(r[k] for k in key): (r.flow_before, r.flow_after) for r in df.collect()}
    got = rows(S.late_tap_correction(spark, small_dir))
    p = Pipeline(spark, small_dir)
    lake = J.Lake(lake_root(spark, small_dir))

    def run(taps):
        demand = A.map_od_stations(P.od_matrix(P.pair_trips(taps, per_day=True), 15), p.crosswalk)
        return {tuple(r[k] for k in key): r.flow for r in A.section_flow_marts(demand, p.ride_legs, by=["trading_date"]).collect()}

    before, after = run(p.raw.gate_taps.where(~P.sent_late())), run(p.raw.gate_taps)
    assert set(got) == set(before) | set(after) and before != after
    for k, (old, new) in got.items():
        assert old == pytest.approx(before.get(k, 0), abs=1e-9) and new == pytest.approx(after.get(k, 0), abs=1e-9)
    again = rows(S.late_tap_correction(spark, small_dir))
    assert again.keys() == got.keys() and all(again[k] == pytest.approx(got[k], abs=1e-9) for k in got)
    total = spark.read.parquet(lake.path("ads_current", "station_flow")).where("granularity = 60").agg(F.sum("in_flow"), F.sum("out_flow")).first()
    assert total[0] == pytest.approx(total[1])
