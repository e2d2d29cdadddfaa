"""Reports over a small served section-flow table built by the test."""

from __future__ import annotations

import datetime as dt

import pytest

from passflow.operators import reports as RP

UTC = dt.timezone.utc
SERVED = "id bigint, ds date, section_id int, start_time timestamp, end_time timestamp, granularity int, " \
         "flow double, crowd_degree double"


def at(day, h, m=0):
    return dt.datetime(2026, 3, day, h, m, tzinfo=UTC)


@pytest.fixture(scope="module")
def served(spark):
    rows = []
    spec = [(2, 10, 8, 0, 15, 5.0), (2, 10, 8, 15, 15, 7.0), (2, 11, 8, 0, 15, 9.00004),
            (2, 12, 8, 0, 15, 9.00001), (2, 10, 8, 0, 60, 12.0), (2, 11, 8, 0, 60, 3.0),
            (3, 10, 9, 0, 60, 4.0), (3, 12, 9, 0, 60, 1.0), (5, 10, 9, 0, 60, 2.0), (2, 10, 9, 0, 60, None)]
    for i, (day, sec, h, m, g, flow) in enumerate(spec, start=1):
        s = at(day, h, m)
        rows.append((i, dt.date(2026, 3, day), sec, s, s + dt.timedelta(minutes=g), g, flow, 0.0))
    return spark.createDataFrame(rows, SERVED)


@pytest.fixture(scope="module")
def labelled(spark, served):
    sections = spark.createDataFrame([(10, 1, 2), (11, 2, 3), (12, 1, 2)], "id int, station_in int, station_out int")
    stations = spark.createDataFrame([(1, "Åsa Park"), (2, "Birch"), (3, "Cedar Hill")], "id int, name string")
    return RP.label_sections(served, sections, stations)


def test_labels(labelled):
    labels = {r.section_id: r.label for r in labelled.collect()}
    assert labels == {10: "Åsa Park-Birch", 11: "Birch-Cedar Hill", 12: "Åsa Park-Birch"}


def test_daily_matrix_uses_lowest_section_of_a_label(labelled):
    dates = [dt.date(2026, 3, 2) + dt.timedelta(days=i) for i in range(7)]
    m = {r.label: r for r in RP.daily_flow_matrix(labelled, dates).collect()}
    assert list(RP.daily_flow_matrix(labelled, dates).columns) == ["label"] + [
        f"d202603{d:02d}" for d in range(2, 9)]
    assert m["Åsa Park-Birch"].d20260302 == 12.0 and m["Åsa Park-Birch"].d20260303 == 4.0
    assert m["Åsa Park-Birch"].d20260305 == 2.0 and m["Åsa Park-Birch"].d20260304 is None
    assert m["Birch-Cedar Hill"].d20260302 == 3.0


def test_frames_and_busiest(labelled):
    frames = RP.flow_frames(labelled, "2026-03-02").collect()
    assert [(r.start_time.hour, r.start_time.minute, r.label, r.section_id) for r in frames] == [
        (8, 0, "Birch-Cedar Hill", 11), (8, 0, "Åsa Park-Birch", 10), (8, 15, "Åsa Park-Birch", 10)]
    top = RP.busiest_sections(RP.flow_frames(labelled, "2026-03-02"), k=1).collect()
    assert [(r.start_time.minute, r.rank, r.section_id) for r in top] == [(0, 1, 11), (15, 1, 10)]
    labels = [r.label for r in RP.frame_labels(labelled, "2026-03-02").collect()]
    assert labels == ["Birch-Cedar Hill", "Åsa Park-Birch"]


def test_busiest_ties_go_to_lower_section(spark):
    frames = spark.createDataFrame([(at(2, 8), "x", 12, 9.00001), (at(2, 8), "y", 11, 9.00004),
                                    (at(2, 8), "z", 13, 1.0)],
                                   "start_time timestamp, label string, section_id int, flow double")
    ranks = [(r.rank, r.section_id) for r in RP.busiest_sections(frames, 2).orderBy("rank").collect()]
    assert ranks == [(1, 11), (2, 12)]


def test_recent_daily_flow_and_counts(served):
    recent = [(r.section_id, r.ds.day, r.flow) for r in RP.recent_daily_flow(served, "2026-03-08", 5).collect()]
    assert recent == [(12, 3, 1.0), (10, 5, 2.0), (10, 3, 4.0)]
    counts = {r.granularity: r.all_flow for r in RP.rows_by_granularity(served, "2026-03-02").collect()}
    assert counts == {15: 4, 60: 2}
    assert sorted(r.ds.day for r in RP.available_dates(served).collect()) == [2, 3, 5]
    series = [(r.start_time.minute, r.flow) for r in RP.flow_series(served, "2026-03-02", 15, 10).collect()]
    assert series == [(0, 5.0), (15, 7.0)]
    assert RP.select_flows(served, "2026-03-02", 60).count() == 3


def test_sample_is_reproducible(spark):
    sections = spark.createDataFrame([(i,) for i in (5, 9, 11, 30)], "id int")
    a = [tuple(r) for r in RP.sample_sections(sections, 10, seed=4).orderBy("draw_no").collect()]
    b = [tuple(r) for r in RP.sample_sections(sections, 10, seed=4).orderBy("draw_no").collect()]
    assert a == b and [d for d, _ in a] == list(range(1, 11))
    assert {s for _, s in a} <= {5, 9, 11, 30}


def test_time_axis(spark):
    labels = [r.label for r in RP.time_axis(spark, 15).collect()]
    assert labels[0] == "06:00:00" and labels[-1] == "23:30:00" and len(labels) == 71
    assert RP.time_axis(spark, 30).count() == 36 and RP.time_axis(spark, 60).count() == 18
