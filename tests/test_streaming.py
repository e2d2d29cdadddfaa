"""Decoding bus messages and landing them with a restartable stream."""

from __future__ import annotations

import datetime as dt
import json
import os
import tempfile

from pyspark.sql import functions as F

from passflow import schemas
from passflow.plans.jobs import landed_schema
from passflow.streaming import taps as ST

UTC = dt.timezone.utc


def payload(ticket: str, trading, event: str = "21", **extra) -> bytes:
    body = {"reserve": 0, "sendingTime": 1648886460000, "recordNumber": 1000, "recordSeq": 1,
            "ticketId": ticket, "tradingTime": trading, "cardType": "77", "transactionEvent": event,
            "stationId": "01207", "jointTransaction": 0, "equipmentNumber": "3120701"}
    body.update(extra)
    return json.dumps(body).encode()


def messages(spark, rows):
    return spark.createDataFrame(
        [(i, "gate-taps", 0, dt.datetime(2022, 4, 2, 9, 0, tzinfo=UTC) + dt.timedelta(hours=h), None, v)
         for i, h, v in rows], schemas.TAP_MESSAGES)


def test_decode_keeps_json_objects_only(spark):
    # Made-up card numbers and payloads, some deliberately broken.
    rows = [(1, 0, payload("0001", 1648886400000)), (2, 0, b"{bad"), (3, 0, b""), (4, 0, b"null"),
            (5, 0, b"[]"), (6, 0, b"heartbeat"), (7, 0, payload("0002", "2022-04-02 08:00:00", diag="é" * 50)),
            (8, 0, json.dumps({"TicketId": "x"}).encode()), (9, 0, payload("0001", 1648886400000))]
    out = {r.message_id: r for r in ST.decode_taps(messages(spark, rows)).collect()}
    assert set(out) == {1, 7, 8, 9}
    assert out[1].trading_time == dt.datetime(2022, 4, 2, 8, 0)
    assert out[7].trading_time == dt.datetime(2022, 4, 2, 8, 0)
    assert out[1].ticket_id == "0001" and out[1].station_id == "01207" and out[1].record_seq == 1
    assert out[8].ticket_id is None


def _write_part(spark, folder, name, rows):
    messages(spark, rows).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_landing_resumes_without_loss_or_repeats(spark):
    base = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    source, sink, chk = (os.path.join(base, x) for x in ("in", "out", "chk"))
    os.makedirs(source)
    first = [(1, 0, payload("0001", 1648886400000)), (2, 0, payload("0002", 1648886400000, "22"))]
    _write_part(spark, source, "part1", first)

    def run():
        stream = (spark.readStream.schema(schemas.TAP_MESSAGES).option("maxFilesPerTrigger", 1)
                  .option("recursiveFileLookup", "true").parquet(source))
        ST.land_taps(ST.decode_taps(stream), sink, chk).awaitTermination()
        return spark.read.schema(landed_schema()).parquet(sink)

    assert sorted(r.message_id for r in run().collect()) == [1, 2]
    # The producer retried message 2 as message 3 and a late tap arrived a day later.
    later = [(3, 0, payload("0002", 1648886400000, "22")), (4, 30, payload("0003", 1648972800000)),
             (5, 30, b"{cut")]
    _write_part(spark, source, "part2", later)
    landed = run()
    assert sorted(r.message_id for r in landed.collect()) == [1, 2, 3, 4]
    dates = {r.message_id: r.trading_date for r in landed.collect()}
    assert dates[4] == dt.date(2022, 4, 3)
    assert sorted(r.message_id for r in run().collect()) == [1, 2, 3, 4]


def test_message_table_may_be_a_file_or_a_folder_of_files(spark):
    # Made-up taps.
    base = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    folder, single = os.path.join(base, "folder"), os.path.join(base, "single")
    rows = [(i, 0, payload(f"000{i}", 1648886400000)) for i in range(1, 5)]
    messages(spark, rows).repartition(3).write.parquet(os.path.join(folder, "tap_messages.parquet"))
    os.makedirs(single)
    messages(spark, rows).toPandas().to_parquet(os.path.join(single, "tap_messages.parquet"), coerce_timestamps="us")
    for tables in (folder, single):
        out = os.path.join(tables, "out")
        ST.land_taps(ST.decode_taps(ST.follow_tap_messages(spark, tables)), out, os.path.join(tables, "chk")).awaitTermination()
        assert sorted(r.message_id for r in spark.read.schema(landed_schema()).parquet(out).collect()) == [1, 2, 3, 4]


def test_landing_by_arrival_date(spark):
    base = tempfile.mkdtemp(prefix="landing-", dir="/tmp")
    source, sink, chk = (os.path.join(base, x) for x in ("in", "out", "chk"))
    os.makedirs(source)
    _write_part(spark, source, "p", [(1, 0, payload("0001", 1648886400000)),
                                     (2, 40, payload("0002", 1648886400000))])
    stream = spark.readStream.schema(schemas.TAP_MESSAGES).option("recursiveFileLookup", "true").parquet(source)
    ST.land_taps(ST.decode_taps(stream), sink, chk, by="arrival").awaitTermination()
    out = spark.read.schema(landed_schema("arrival")).parquet(sink)
    got = {r.message_id: (r.trading_time.date(), r.landing_date) for r in out.collect()}
    assert got == {1: (dt.date(2022, 4, 2), dt.date(2022, 4, 2)), 2: (dt.date(2022, 4, 2), dt.date(2022, 4, 4))}
    assert "arrival_time" not in out.columns and F.col("landing_date") is not None


def test_only_whole_json_objects_are_decoded(spark):
    from passflow.streaming.taps import decode_taps

    # Made-up payloads; only those under "good" are one valid object.
    good = ['{"ticketId":"a"}', ' {"ticketId":"b"} ', '{"ticketId":"c","ticketId":"d"}', "{}"]
    bad = ["{'ticketId':'a'}", '{"ticketId":"a\tb"}', '{"ticketId":\'a\'}', '{"reserve":NaN}', '{"ticketId":"a",}', '{"ticketId":"a"},"b":{}', '{"ticketId":"a"}] , [',
           '{"ticketId":"a"} xyz', '{"ticketId":"a"}{"ticketId":"b"}', '{"ticketId":"a"},{"ticketId":"b"}', '{"ticketId":"a"}}',
           '{"ticketId":"a"}]', '{"ticketId":', "[]", "null", "", "heartbeat"]
    rows = spark.createDataFrame(list(enumerate(good + bad)), "message_id long, text string")
    got = decode_taps(rows.selectExpr("message_id", "cast(text as binary) as value")).collect()
    assert sorted(r["message_id"] for r in got) == [0, 1, 2, 3]
