"""Jobs write what they return, and a rerun leaves every table as after one
run. Whole-chain laws hold on the small tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from passflow.plans import jobs as J
from passflow.plans import queries as Q
from passflow.session import lake_root


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("name", ["tap_table_import", "extract_taps_daily", "daily_trips_and_od",
                                  "station_migration", "crosswalk_migration", "run_time_refresh",
                                  "train_operation_build", "od_export_shifted"])
def test_rerun_is_idempotent(spark, small_dir, name):
    job = getattr(Q, name)
    once = rows(job(spark, small_dir))
    again = rows(job(spark, small_dir))
    assert once == again and len(once) > 0


def test_import_keeps_other_dates(spark, small_dir):
    lake = J.Lake(lake_root(spark, small_dir))
    raw = spark.read.parquet(f"{small_dir}/gate_taps.parquet")
    J.import_taps(spark, raw, lake, "2026-03-03")
    J.import_taps(spark, raw, lake, "2026-03-04")
    J.import_taps(spark, raw, lake, "2026-03-04")
    stored = spark.read.parquet(lake.raw_taps)
    counts = {r.trading_date.isoformat(): r["count"] for r in stored.groupBy("trading_date").count().collect()}
    expect = {d: raw.where(F.to_date("trading_time") == d).count() for d in ("2026-03-03", "2026-03-04")}
    assert counts == expect


def test_route_table_round_trip(spark, small_dir):
    built = Q.route_table_build(spark, small_dir)
    assert dict(built.dtypes)["nodes"] == "array<int>"
    first = built.count()
    again = Q.route_table_build(spark, small_dir)
    assert first == again.count() == Q.correct_routes(spark, small_dir).count()
    a = again.select("origin", "destination", "route_rank", "cost", F.array_join("nodes", "-").alias("n"))
    b = Q.correct_routes(spark, small_dir).select("origin", "destination", "route_rank", "cost",
                                                  F.array_join("nodes", "-").alias("n"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_conservation(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    rows_ = Q.assignment_conservation(spark, tables).collect()
    assert rows_
    for r in rows_:
        assert r.entries == pytest.approx(r.demand, rel=1e-9, abs=1e-6)
        assert r.exits == pytest.approx(r.demand, rel=1e-9, abs=1e-6)
    assigned = Q.assign_demand(spark, tables)
    per_row = assigned.groupBy("start", "trading_date", "origin", "destination", "passengers").agg(
        F.sum("flow").alias("f"))
    assert per_row.where(F.abs(F.col("f") - F.col("passengers")) > 1e-6).count() == 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_every_grain_has_the_same_total(spark, small_dir, odd_dir, which):
    tables = small_dir if which == "small" else odd_dir
    for name, measures in (("section_flow_all_grains", ["flow"]),
                           ("station_flow_all_grains", ["in_flow", "out_flow"]),
                           ("transfer_flow_all_grains", ["flow"])):
        totals = getattr(Q, name)(spark, tables).groupBy("granularity").agg(
            *[F.sum(m).alias(m) for m in measures]).collect()
        assert sorted(r.granularity for r in totals) == [15, 30, 60]
        for m in measures:
            values = [r[m] for r in totals]
            assert max(values) == pytest.approx(min(values), rel=1e-9)


def test_daily_assignment_and_batch_agree(spark, small_dir):
    daily = rows(Q.daily_flow_assignment(spark, small_dir))
    batch = rows(Q.previous_day_batch(spark, small_dir))
    assert len(daily) == len(batch) > 0
    for x, y in zip(daily, batch):
        assert x[:4] == y[:4] and x[5:] == y[5:] and x[4] == pytest.approx(y[4])


def test_publication_equals_served_rows_of_the_day(spark, small_dir):
    published = rows(Q.crowding_publication(spark, small_dir))
    served = rows(Q.served_section_flow(spark, small_dir).where(F.col("ds") == "2026-03-04"))
    assert len(published) == len(served) > 0
    for x, y in zip(published, served):
        assert x[:6] == y[:6]
        assert x[6] == pytest.approx(y[6])
    assert rows(Q.crowding_publication(spark, small_dir)) == published


def test_merge_equals_all_grains(spark, small_dir):
    merged = Q.flow_granularity_merge(spark, small_dir)
    direct = Q.section_flow_all_grains(spark, small_dir)
    key = ["granularity", "start_time", "start_station_id", "end_station_id"]
    assert merged.count() == direct.count()
    joined = merged.alias("a").join(direct.alias("b"), key)
    assert joined.count() == direct.count()
    assert joined.where(F.abs(F.col("a.flow") - F.col("b.flow")) > 1e-9).count() == 0


def test_route_shares_sum_to_one(spark, small_dir):
    shares = Q.route_shares(spark, small_dir)
    bad = shares.groupBy("origin", "destination").agg(F.sum("share").alias("s")).where(F.abs(F.col("s") - 1) > 1e-9)
    assert shares.count() > 0 and bad.count() == 0


def test_rerun_without_rows_empties_its_date_alone(spark, tmp_path):
    from passflow.plans import jobs
    from passflow.sources.lake import read_partition

    lake = jobs.Lake(str(tmp_path))
    taps = spark.sql("select 't' ticket_id, timestamp'2026-03-04 08:00:00' trading_time union all select 'u', timestamp'2026-03-05 08:00:00'")
    for day in ("2026-03-04", "2026-03-05"):
        assert jobs.import_taps(spark, taps, lake, day).count() == 1
    assert jobs.import_taps(spark, taps.limit(0), lake, "2026-03-04").count() == 0
    assert read_partition(spark, lake.raw_taps, trading_date="2026-03-05").count() == 1


def test_table_of_a_stopped_write_is_not_complete(spark, tmp_path):
    from passflow.sources.lake import is_complete, write_complete

    path = str(tmp_path / "t")
    assert not is_complete(spark, path)
    spark.range(3).write.parquet(path)
    assert not is_complete(spark, path)
    write_complete(spark.range(3), path)
    assert is_complete(spark, path)
    spark.range(1).write.mode("append").parquet(path)
    assert not is_complete(spark, path)


def test_route_tables_of_other_parameters_are_not_reused(spark, small_dir, tmp_path):
    from passflow.params import FlowParams
    from passflow.plans.pipeline import Network

    lake = J.Lake(str(tmp_path))
    most = lambda params: J.route_table(spark, Network(spark, small_dir, params), lake).agg(F.max("route_rank"), F.max(F.col("cost") - F.col("raw_cost"))).first()
    assert most(FlowParams(k=2))[0] == 2
    assert tuple(most(FlowParams(k=1, dwell_seconds=0))) == (1, 0)


def test_a_date_that_lost_its_flow_leaves_the_marts(spark, tmp_path):
    from passflow.sources.lake import replace_partitioned

    rows = spark.sql("select 1.5 flow, date'2026-03-04' ds, 15 granularity union all select 2.5, date'2026-03-05', 15")
    path = str(tmp_path / "marts")
    assert replace_partitioned(rows, path, ["ds", "granularity"]).count() == 2
    assert [str(r.ds) for r in replace_partitioned(rows.where("flow > 2"), path, ["ds", "granularity"]).collect()] == ["2026-03-05"]
    assert replace_partitioned(rows.limit(0), path, ["ds", "granularity"]).count() == 0


def test_merging_empty_flows_gives_an_empty_table(spark, tmp_path):
    parts = {g: str(tmp_path / str(g)) for g in (15, 30)}
    for path in parts.values():
        spark.createDataFrame([], J.SECTION_FLOW).write.parquet(path)
    merged = J.merge_granularities(spark, parts, str(tmp_path / "all"))
    assert merged.count() == 0 and merged.columns[-2:] == ["ds", "granularity"]
