"""Pairing, numbering and OD windows on rows the tests build."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from passflow.functions import numbering
from passflow.functions.numbering import ordinal
from passflow.operators import trips as P

UTC = dt.timezone.utc
SCHEMA = "ticket_id string, trading_time timestamp, transaction_event string, station_id string"


def t(h, m=0, s=0, day=4):
    return dt.datetime(2026, 3, day, h, m, s, tzinfo=UTC)


def n(x):
    """Collected timestamps are naive datetimes in the session zone, UTC."""
    return x.replace(tzinfo=None)


def taps(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_missing_exit_shifts_later_pairs(spark):
    rows = [("A", t(8), "21", "01001"), ("A", t(8, 30), "22", "01002"), ("A", t(17), "21", "01003"),
            ("B", t(8), "21", "01001"), ("B", t(17), "21", "01003"), ("B", t(17, 30), "22", "01004"),
            ("C", t(7), "22", "01009"), ("C", t(8), "21", "01001"), ("C", t(8, 30), "22", "01002"),
            ("D", t(9), "31", "01001"), ("D", t(9), None, "01001")]
    trips = {r.ticket_id: r for r in P.pair_trips(taps(spark, rows)).collect()}
    assert set(trips) == {"A", "B", "C"}
    assert (trips["A"].in_station_id, trips["A"].out_station_id) == (1001, 1002)
    assert (trips["B"].in_station_time, trips["B"].out_station_time) == (n(t(8)), n(t(17, 30)))
    assert (trips["C"].in_station_time, trips["C"].out_station_time) == (n(t(8)), n(t(7)))
    valid = {r.ticket_id for r in P.pair_trips(taps(spark, rows), valid_only=True).collect()}
    assert valid == {"A", "B"}
    unpaired = {(r.ticket_id, r.transaction_event, r.seq) for r in P.unpaired_taps(taps(spark, rows)).collect()}
    assert unpaired == {("A", "21", 2), ("B", "21", 2), ("C", "22", 2)}


def test_per_day_pairs_within_a_date(spark):
    rows = [("A", t(23, 40, day=3), "21", "01001"), ("A", t(0, 20, day=4), "22", "01002"),
            ("A", t(8, day=4), "21", "01001"), ("A", t(9, day=4), "22", "01003")]
    # The 23:40 entry has no exit on its own date; the 00:20 exit is the
    # first exit of the next date and pairs with that date's first entry.
    daily = P.pair_trips(taps(spark, rows), per_day=True).collect()
    assert [(r.trading_date, r.seq, r.in_station_time, r.out_station_id) for r in daily] == [
        (dt.date(2026, 3, 4), 1, n(t(8, day=4)), 1002)]
    whole = sorted((r.seq, r.out_station_id) for r in P.pair_trips(taps(spark, rows)).collect())
    assert whole == [(1, 1002), (2, 1003)]


def test_ties_break_by_station_nulls_first(spark):
    rows = [("A", t(8), "21", "01005"), ("A", t(8), "21", None), ("A", t(8), "21", "01002")]
    seq = sorted((r.seq, r.station_id) for r in P.sequence_taps(taps(spark, rows)).collect())
    assert seq == [(1, None), (2, 1002), (3, 1005)]


def test_window_edges(spark):
    rows = [("A", t(8, 14, 59), "21", "01001"), ("A", t(9), "22", "01002"),
            ("B", t(8, 15), "21", "01001"), ("B", t(9), "22", "01002")]
    od = P.od_matrices(P.pair_trips(taps(spark, rows)))
    counts = {(r.granularity, r.start.strftime("%H:%M")): r.passengers for r in od.collect()}
    assert counts == {(15, "08:00"): 1, (15, "08:15"): 1, (30, "08:00"): 2, (60, "08:00"): 2}
    assert all(r.end - r.start == dt.timedelta(minutes=r.granularity) for r in od.collect())


def test_ordinal_equals_row_number_with_a_hot_key(spark):
    rng = random.Random(3)
    # One made-up card holds most rows; ties on time are frequent.
    rows = [("HOT" if rng.random() < 0.6 else f"c{rng.randrange(40)}", rng.choice("xy"),
             rng.randrange(300), rng.choice([None, 1, 2])) for _ in range(6000)]
    df = spark.createDataFrame(rows, "k string, e string, ts int, st int")
    want = df.withColumn("n", F.row_number().over(
        Window.partitionBy("k", "e").orderBy(F.col("ts"), F.col("st").asc_nulls_first())))
    key = ["k", "e", "ts", "st", "n"]
    expected = sorted(map(tuple, want.select(key).collect()), key=repr)
    # A low threshold sends the hot card and a few others down the
    # range-partitioned path; the default sends every key to the window.
    for hot_rows in (50, 1_000_000):
        got = ordinal(df, ["k", "e"], [F.col("ts"), F.col("st").asc_nulls_first()], name="n",
                      hot_rows=hot_rows)
        assert sorted(map(tuple, got.select(key).collect()), key=repr) == expected


def test_hot_tickets_pair_like_ordinary_ones(spark):
    rng = random.Random(11)
    # Made-up cards; one taps far more often than the others.
    rows = []
    for i in range(3000):
        card = "HOT" if i % 3 else f"c{rng.randrange(60)}"
        rows.append((card, t(6 + rng.randrange(17), rng.randrange(60), day=2 + rng.randrange(3)),
                     rng.choice(["21", "22", "22", "31"]), rng.choice(["01001", "01002", None])))
    df = taps(spark, rows)
    for per_day in (False, True):
        key = ["ticket_id", "seq", "in_station_time", "out_station_time", "in_station_id", "out_station_id",
               "trading_date"]
        plain = sorted(map(tuple, P.pair_trips(df, per_day=per_day).select(key).collect()), key=repr)
        split = sorted(map(tuple, P.pair_trips(df, per_day=per_day, hot_rows=100).select(key).collect()),
                       key=repr)
        assert plain == split and len(plain) > 100
    cols = ["ticket_id", "transaction_event", "seq", "trading_time", "station_id"]
    plain = sorted(map(tuple, P.unpaired_taps(df).select(cols).collect()), key=repr)
    split = sorted(map(tuple, P.unpaired_taps(df, hot_rows=100).select(cols).collect()), key=repr)
    assert plain == split and len(plain) > 10


def test_hot_ticket_gives_the_same_trips_as_ordinary_ones(spark):
    # Made-up taps, 400,000 of them on one ticket, with the trading date kept.
    rows = spark.range(500_000).selectExpr(
        "if(id % 5 = 0, cast(id % 997 as string), 'hot') as ticket_id",
        "timestamp_seconds(1772409600 + pmod(xxhash64(id), 600000)) as trading_time",
        "if(pmod(hash(id), 2) = 0, '21', '22') as transaction_event", "lpad(id % 90, 5, '0') as station_id")
    taps = P.extract_taps(rows)
    one, two = (P.pair_trips(taps, hot_rows=n) for n in (10_000, 10_000_000))
    assert one.count() == two.count() > 200_000
    assert one.exceptAll(two).isEmpty()


def test_large_tap_tables_are_dealt_over_more_tasks(spark, monkeypatch):
    # Made-up records: each of 300 stands once, each of 100 twice.
    monkeypatch.setattr(numbering, "ROWS_PER_TASK", 10)
    taps = spark.range(500).selectExpr("cast(id % 400 as string) as ticket_id", "timestamp '2026-03-04 08:00:00' as trading_time")
    assert numbering.dealt(taps, ["ticket_id"], taps).rdd.getNumPartitions() == 50
    assert [tuple(r)[1:] for r in P.duplicate_taps(taps).collect()] == [(100, 100)]
