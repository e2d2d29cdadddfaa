"""Timetable legs, durations, medians, train operations and slots."""

from __future__ import annotations


from passflow.operators import crowding as C
from passflow.operators import timetable as TT

CALLS = "lcxh bigint, xh int, cz_id int, cz_name string, arr_time string, dep_time string"
SECTIONS = "id int, station_in int, station_out int, section_direction int, line_name string, " \
           "length double, travel_time int"


def test_gap_in_stops_gives_no_leg(spark):
    calls = spark.createDataFrame(
        [(1, 1, 10, "a", "-", "6.00.00"), (1, 2, 11, "b", "6.02.00", "6.02.30"),
         (1, 4, 13, "d", "6.09.00", "-"), (1, 2, 11, "b", "6.02.00", "6.02.30")], CALLS)
    legs = TT.timetable_legs(calls).collect()
    assert [(r.stop_no, r.start_station_id, r.end_station_id) for r in legs] == [(1, 10, 11)]


def test_durations_cross_midnight_and_medians_truncate(spark):
    calls = spark.createDataFrame(
        [(1, 1, 10, "a", "-", "23.59.30"), (1, 2, 11, "b", "0.01.00", "-"),
         (2, 1, 10, "a", "-", "7.00.00"), (2, 2, 11, "b", "7.01.33", "-")], CALLS)
    d = TT.leg_durations(TT.timetable_legs(calls))
    assert sorted(r.duration for r in d.collect()) == [90, 93]
    sections = spark.createDataFrame([(5, 10, 11, 1, "L", 1.0, None), (6, 10, 11, 1, "L", 1.2, None),
                                      (7, 11, 10, 2, "L", 1.0, 40)], SECTIONS)
    rt = TT.section_run_times(d, sections)
    assert sorted((r.section_id, r.run_time) for r in rt.collect()) == [(5, 91), (6, 91)]
    applied = {r.id: r.travel_time for r in TT.apply_run_times(sections, rt).collect()}
    assert applied == {5: 91, 6: 91, 7: 40}


def test_train_operations_and_slots(spark):
    calls = spark.createDataFrame(
        [(1, 1, 10, "a", "-", "6.05.30"), (1, 2, 11, "b", "6.07.00", "8.47.00"),
         (1, 3, 12, "c", "8.49.00", "-")], CALLS)
    sections = spark.createDataFrame([(100, 10, 11, 1, "L", 1.0, None), (101, 11, 12, 1, "L", 1.0, None)],
                                      SECTIONS)
    trains = spark.createDataFrame([(7, 100, 10), (3, 200, 20), (9, 300, 30)],
                                   "id int, transport_capacity int, staffing int")
    ops = {r.section_id: r for r in TT.train_operations(TT.timetable_legs(calls), sections, trains).collect()}
    assert ops[100].start_time == "06:05:30" and ops[100].end_time == "06:07:00"
    # Fleet in id order is (3, 7, 9); position 1 + ((section + second) mod 3).
    assert ops[100].train_id == [3, 7, 9][(100 + 6 * 3600 + 5 * 60 + 30) % 3]
    assert ops[101].train_id == [3, 7, 9][(101 + 8 * 3600 + 47 * 60) % 3]
    slots = {(r.section_id, r.granularity): r.slot for r in TT.departure_slots(
        TT.train_operations(TT.timetable_legs(calls), sections, trains)).collect()}
    assert (slots[(101, 15)], slots[(101, 30)], slots[(101, 60)]) == (35, 17, 8)


def test_crowd_degree_branches(spark):
    rows = [(f, 6059, 100) for f in (50.0, 100.0, 200.0, 300.0, 450.0)] + [(10.0, 6059, 0), (500.0, 30, 100)]
    df = spark.createDataFrame(rows, "flow double, transport_capacity bigint, staffing bigint")
    got = [r.crowd_degree for r in C.crowd_degree(df).orderBy("staffing", "transport_capacity", "flow").collect()]
    assert got[0] is None
    rest = got[1:]
    assert [round(x, 6) for x in rest[1:]] == [0.0, 0.0, 1.7, 3.4, 7.95]
    assert rest[0] is None


def test_capacity_sums_departures_of_the_same_slot(spark):
    import datetime as dt

    utc = dt.timezone.utc
    start = dt.datetime(2026, 3, 4, 8, 45, tzinfo=utc)
    flows = spark.createDataFrame(
        [(100, start, start + dt.timedelta(minutes=15), 15, dt.date(2026, 3, 4), 500.0),
         (100, start.replace(hour=8, minute=0), start.replace(hour=9, minute=0), 60, dt.date(2026, 3, 4), 900.0),
         (101, start, start + dt.timedelta(minutes=15), 15, dt.date(2026, 3, 4), 20.0),
         (100, start.replace(hour=23, minute=45), start.replace(day=5, hour=0, minute=0), 15,
          dt.date(2026, 3, 4), 7.0)],
        "section_id int, start_time timestamp, end_time timestamp, granularity int, ds date, flow double")
    ops = spark.createDataFrame(
        [(1, 1, 100, "08:47:00", "08:49:00", 7), (2, 1, 100, "08:59:59", "09:01:00", 3),
         (3, 1, 100, "09:00:00", "09:02:00", 7), (4, 1, 100, "23:50:00", "23:52:00", 3)],
        "run_id bigint, stop_no int, section_id int, start_time string, end_time string, train_id int")
    trains = spark.createDataFrame([(7, 6059, 100), (3, 1200, 40)], "id int, transport_capacity int, staffing int")
    got = {(r.section_id, r.granularity, r.start_time.hour): (r.transport_capacity, r.staffing)
           for r in C.section_capacity(flows, TT.departure_slots(ops), trains).collect()}
    # 08:45-09:00 holds the 08:47 and 08:59:59 departures; the hour 08:00
    # holds the same two; section 101 has no departure; the last window of
    # the day keeps its 23:50 departure.
    assert got == {(100, 15, 8): (7259, 140), (100, 60, 8): (7259, 140), (100, 15, 23): (1200, 40)}
    kept = {(r.section_id, r.granularity, r.start_time.hour): r.transport_capacity
            for r in C.section_capacity(flows, TT.departure_slots(ops), trains, keep_unserved=True).collect()}
    assert kept[(101, 15, 8)] is None and len(kept) == 4
