"""Physical plans: day filters reach the Parquet scan, scans read only the
columns a query needs, and assignment runs without Python once the route
table is stored."""

from __future__ import annotations

from passflow.plans import jobs as J
from passflow.plans import queries as Q
from passflow.plans.pipeline import Pipeline
from passflow.sources.tables import read_raw


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_day_filter_is_pushed_to_the_scan(spark, small_dir):
    day = J.taps_of_day(read_raw(spark, small_dir, "gate_taps"), "2026-03-04")
    text = plan(day)
    assert "PushedFilters: [IsNotNull(trading_time), GreaterThanOrEqual(trading_time" in text


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan(Q.od_matrix(spark, small_dir))
    assert "ReadSchema: struct<ticket_id:string,trading_time:timestamp,transaction_event:string," \
           "station_id:string>" in text
    assert "PushedFilters: [In(transaction_event, [21,22])" in text


def test_assignment_has_no_python_after_routes_are_stored(spark, small_dir):
    p = Pipeline(spark, small_dir)
    p.routes.raw.count()
    for df in (p.section_flow(15), p.station_marts, p.transfer_marts):
        text = plan(df)
        assert "Python" not in text and "ArrowEval" not in text


def test_route_search_is_the_only_python_stage(spark, small_dir):
    text = plan(Q.k_shortest_routes(spark, small_dir))
    assert "Python" not in text  # materialised: the plan reads the checkpoint
    from passflow.operators import routes as R
    live = plan(R.all_pairs_routes(Pipeline(spark, small_dir).edges))
    assert live.count("FlatMapGroupsInPandas") == 1
