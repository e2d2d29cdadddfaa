"""Dates, windows and slots are those of UTC whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import functions as F

from passflow.plans import queries as Q


def _epoch_rows(df):
    cols = [F.unix_micros(F.col(c)).alias(c) if t == "timestamp" else F.col(c) for c, t in df.dtypes]
    return sorted(map(tuple, df.select(*cols).collect()), key=repr)


def test_results_do_not_depend_on_session_zone(spark, small_dir):
    names = ["od_matrices", "pair_trips_per_day", "departure_slots", "decode_tap_messages",
             "section_flow_all_grains"]
    utc = {n: _epoch_rows(getattr(Q, n)(spark, small_dir)) for n in names}
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        other = {n: _epoch_rows(getattr(Q, n)(spark, small_dir)) for n in names}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for n in names:
        assert len(utc[n]) == len(other[n]) > 0
        for a, b in zip(utc[n], other[n]):
            assert all(x == y or (isinstance(x, float) and abs(x - y) < 1e-9) for x, y in zip(a, b)), (n, a, b)
