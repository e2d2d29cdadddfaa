"""From raw gate taps to trips and origin-destination (OD) matrices.

A trip pairs a card's n-th entry tap with its n-th exit tap. The exit is not
required to follow the entry, so one missing tap shifts all later trips of
that card; ``valid_only`` keeps only trips whose exit does not precede the
entry, and ``per_day`` restarts the numbering on every trading date so that
one day's trips never depend on other days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passflow.functions.ids import text_id
from passflow.functions.numbering import DEFAULT_HOT_ROWS, bucketed_ordinal, dealt, ordinal, split_hot
from passflow.functions.timecols import utc_date, window_start

ENTRY = "21"
EXIT = "22"

TAP_COLUMNS = ["reserve", "sending_time", "record_number", "record_seq", "ticket_id",
               "trading_time", "card_type", "transaction_event", "station_id",
               "joint_transaction", "equipment_number"]


def extract_taps(raw: DataFrame) -> DataFrame:
    """Detail-layer taps: ticket, time, event and station, plus the UTC
    trading date. One row per raw row; nothing is filtered."""
    return raw.select("ticket_id", "trading_time", "transaction_event", "station_id",
                      utc_date("trading_time").alias("trading_date"))


def _kept_taps(taps: DataFrame) -> DataFrame:
    """Entry and exit taps with integer station ids and the UTC date."""
    if "trading_date" not in taps.columns:
        taps = taps.withColumn("trading_date", utc_date("trading_time"))
    return (taps.where(F.col("transaction_event").isin(ENTRY, EXIT))
            .select("ticket_id", "trading_time", "transaction_event",
                    text_id("station_id").alias("station_id"), "trading_date"))


# Taps of one ticket and event code are numbered in time order; equal times
# go by station id, nulls first.
def _tap_order() -> list:
    return [F.col("trading_time"), F.col("station_id").asc_nulls_first()]


def sequence_taps(taps: DataFrame, per_day: bool = False) -> DataFrame:
    """Number each ticket's entries by time, and its exits separately.

    Only event codes '21' and '22' take part. Station ids become integers.
    Equal times are ordered by station id, nulls first. With ``per_day`` the
    numbering restarts on each trading date. Repeated rows count separately.
    """
    keys = ["ticket_id", "transaction_event"] + (["trading_date"] if per_day else [])
    return ordinal(_kept_taps(taps), keys, _tap_order(), name="seq")


def _pair_by_lead(taps: DataFrame, keys: list[str]) -> DataFrame:
    """Pair ordinary tickets: one shuffle by ticket, then numbering and
    pairing are two windows over that partitioning. In (seq, event) order an
    entry is directly followed by the exit of the same number, if any."""
    clustered = taps.repartition(*keys)
    numbered = clustered.withColumn("seq", F.row_number().over(
        Window.partitionBy(*keys, "transaction_event").orderBy(*_tap_order())).cast("int"))
    w = Window.partitionBy(*keys).orderBy("seq", "transaction_event")
    nxt = [F.lead(c).over(w).alias(f"_next_{c}")
           for c in ("seq", "transaction_event", "trading_time", "station_id")]
    paired = numbered.select("*", *nxt)
    return (paired.where((F.col("transaction_event") == ENTRY) & (F.col("_next_transaction_event") == EXIT)
                         & (F.col("_next_seq") == F.col("seq")))
            .select(*keys, "seq", F.col("trading_time").alias("in_station_time"),
                    F.col("station_id").alias("in_station_id"),
                    F.col("_next_trading_time").alias("out_station_time"),
                    F.col("_next_station_id").alias("out_station_id"),
                    *([] if "trading_date" in keys else ["trading_date"])))


def _pair_by_join(taps: DataFrame, keys: list[str]) -> DataFrame:
    """Pair hot tickets: number hour by hour, then join entries to
    exits on (ticket, number), which spreads a hot ticket over many tasks."""
    seq = bucketed_ordinal(taps, keys + ["transaction_event"], _tap_order(), name="seq")
    jk = keys + ["seq"]
    entries = seq.where(F.col("transaction_event") == ENTRY).select(
        *jk, F.col("trading_time").alias("in_station_time"), F.col("station_id").alias("in_station_id"),
        *([] if "trading_date" in keys else ["trading_date"]))
    exits = seq.where(F.col("transaction_event") == EXIT).select(
        *jk, F.col("trading_time").alias("out_station_time"), F.col("station_id").alias("out_station_id"))
    return entries.join(exits, jk, "inner")


def pair_trips(taps: DataFrame, per_day: bool = False, valid_only: bool = False,
               hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Pair each ticket's n-th entry with its n-th exit.

    ``taps`` holds at least ticket_id, trading_time, transaction_event and
    station_id (raw or detail taps). Surplus entries or exits drop. The trip's
    date is the entry's UTC date (with ``per_day`` the shared date). Tickets
    with more than ``hot_rows`` taps are paired apart, so that no task holds a
    whole hot ticket; all others cost one shuffle of the taps.
    """
    keys = ["ticket_id"] + (["trading_date"] if per_day else [])
    ordinary, hot = split_hot(_kept_taps(taps), keys, hot_rows)
    trips = _pair_by_lead(ordinary, keys)
    if hot is not None:
        trips = trips.unionByName(_pair_by_join(hot, keys))
    if valid_only:
        trips = trips.where(F.col("out_station_time") >= F.col("in_station_time"))
    cols = (["ticket_id", "trading_date", "seq"] if per_day else ["ticket_id", "seq"])
    cols += ["in_station_time", "in_station_id", "out_station_time", "out_station_id"]
    if not per_day:
        cols.append("trading_date")
    return trips.select(*cols)


def _unpaired(numbered: DataFrame) -> DataFrame:
    """Taps whose number exceeds the ticket's count of the other event."""
    other = F.when(F.col("transaction_event") == ENTRY, F.col("_n_out")).otherwise(F.col("_n_in"))
    return (numbered.where(F.col("seq") > other)
            .select("ticket_id", "transaction_event", "seq", "trading_time", "station_id"))


def unpaired_taps(taps: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Entry and exit taps that pairing leaves without a partner.

    An entry is unpaired when its number exceeds the ticket's count of exits,
    and an exit when its number exceeds the count of entries. Ordinary
    tickets are shuffled once, by ticket, and numbered and counted by
    windows over that partitioning; hot tickets are numbered hour by
    hour and their counts joined back.
    """
    ordinary, hot = split_hot(_kept_taps(taps), ["ticket_id"], hot_rows)
    clustered = ordinary.repartition("ticket_id")
    per_ticket = Window.partitionBy("ticket_id")
    numbered = (clustered
                .withColumn("seq", F.row_number().over(
                    Window.partitionBy("ticket_id", "transaction_event").orderBy(*_tap_order())).cast("int"))
                .withColumn("_n_in", F.sum((F.col("transaction_event") == ENTRY).cast("int")).over(per_ticket))
                .withColumn("_n_out", F.sum((F.col("transaction_event") == EXIT).cast("int")).over(per_ticket)))
    if hot is None:
        return _unpaired(numbered)
    seq = bucketed_ordinal(hot, ["ticket_id", "transaction_event"], _tap_order(), name="seq")
    counts = (hot.groupBy("ticket_id")
              .agg(F.sum((F.col("transaction_event") == ENTRY).cast("int")).alias("_n_in"),
                   F.sum((F.col("transaction_event") == EXIT).cast("int")).alias("_n_out")))
    heavy = seq.join(counts, "ticket_id", "inner")
    return _unpaired(numbered).unionByName(_unpaired(heavy))


def od_matrix(trips: DataFrame, minutes: int = 15) -> DataFrame:
    """Trips per tumbling window of entry time, origin, destination and date.

    Windows are aligned to midnight UTC and half-open. Null station ids group
    as their own value. The exit time plays no part.
    """
    start = window_start("in_station_time", minutes)
    return (trips.groupBy(start.alias("start"), "in_station_id", "out_station_id", "trading_date")
            .agg(F.count(F.lit(1)).alias("passengers"))
            .select("start", F.timestamp_seconds(F.unix_seconds("start") + minutes * 60).alias("end"),
                    "in_station_id", "out_station_id", "passengers", "trading_date",
                    F.lit(minutes).alias("granularity")))


def od_matrices(trips: DataFrame, granularities: Sequence[int] = (15, 30, 60)) -> DataFrame:
    """OD counts at several window lengths, tagged with ``granularity``.

    The finest grain is counted once from the trips; coarser grains roll up
    its windows (each grain divides the next coarser ones and all windows are
    aligned to midnight), so the trips are scanned and shuffled only once.
    """
    grains = sorted(set(granularities))
    finest = grains[0]
    if any(g % finest for g in grains):
        return _union_all([od_matrix(trips, g) for g in grains])
    base = od_matrix(trips, finest).drop("end", "granularity")
    rolled = base.withColumn("granularity", F.explode(F.array(*[F.lit(g) for g in grains])))
    rolled = rolled.withColumn("start", F.timestamp_seconds(
        F.floor(F.unix_seconds("start") / (F.col("granularity") * 60)) * F.col("granularity") * 60))
    return (rolled.groupBy("granularity", "start", "in_station_id", "out_station_id", "trading_date")
            .agg(F.sum("passengers").alias("passengers"))
            .select("start", F.timestamp_seconds(F.unix_seconds("start") + F.col("granularity") * 60).alias("end"),
                    "in_station_id", "out_station_id", "passengers", "trading_date",
                    F.col("granularity").cast("int").alias("granularity")))


def shift_od(od: DataFrame, date: str, days: int = 1) -> DataFrame:
    """OD rows of one trading date relabelled ``days`` later; start and end
    do not move."""
    return (od.where(F.col("trading_date") == F.lit(date).cast("date"))
            .withColumn("trading_date", F.date_add("trading_date", days))
            .select(*od.columns))


def sent_late(import_hour: int = 10) -> Column:
    """Whether a tap was sent after the daily run of its trading date, which starts on
    the next day at ``import_hour`` UTC."""
    start = F.timestamp_seconds((F.unix_date(utc_date("trading_time")) + 1) * 86_400 + import_hour * 3600)
    return F.col("sending_time") >= start


def late_taps(raw: DataFrame, import_hour: int = 10) -> DataFrame:
    """Taps per trading date by how late the gate sent them.

    The daily chain imports a trading date on the next day at
    ``import_hour`` UTC; taps sent after that are not in the imported day and
    need a re-run of that date. Bands: 'on_time' (sent before the import),
    'after_import' (sent after it).
    """
    day = utc_date("trading_time")
    band = F.when(sent_late(import_hour), "after_import").otherwise("on_time")
    return (raw.select(day.alias("trading_date"), band.alias("band"),
                       (F.unix_seconds("sending_time") - F.unix_seconds("trading_time")).alias("_delay"))
            .groupBy("trading_date", "band")
            .agg(F.count(F.lit(1)).alias("taps"), F.max("_delay").cast("long").alias("max_delay_seconds")))


def duplicate_taps(raw: DataFrame) -> DataFrame:
    """Exact copies of gate records (resends) per trading date: how many
    distinct records were sent more than once and how many extra rows they
    add."""
    # Nearly all records are distinct, so counting them before they are dealt out would only fill memory.
    copies = dealt(raw, raw.columns, raw).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
    return (copies.groupBy(utc_date("trading_time").alias("trading_date"))
            .agg(F.count(F.lit(1)).alias("records"), F.sum(F.col("_n") - 1).cast("long").alias("extra_rows")))


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out
