"""Live counts of entries and exits per station and quarter hour.

The stream keeps two kinds of state: a digest of every message seen, so that a retry
counts once however late it arrives, and the counts of every window, so that a late
tap still counts where it happened. Each batch writes the windows it changed under its
own number. A batch that is run again after a stop replaces what it wrote before, and
the newest row of a window holds its counts, so nothing is lost or counted twice.

The digests grow with the messages; on a cluster set Spark's RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``), which keeps them on disk.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from passflow.functions.ids import text_id
from passflow.functions.timecols import window_start
from passflow.operators.trips import ENTRY, EXIT
from passflow.streaming.taps import decode_taps

WINDOW_KEYS = ["start_time", "station_id"]
COUNTS = "start_time timestamp, station_id int, entries bigint, exits bigint, batch bigint"


def station_counts(messages: DataFrame, minutes: int = 15) -> DataFrame:
    """Entries and exits per window of tap time and station (batch or streaming).

    Messages with equal payload are one tap. Taps without a time or with other event
    codes don't count; those whose station is missing or no number count under null.
    """
    taps = decode_taps(messages, keep=["value"]).where(
        F.col("trading_time").isNotNull() & F.col("transaction_event").isin(ENTRY, EXIT))
    event = F.col("transaction_event")
    return (taps.select(F.unhex(F.sha2("value", 256)).alias("digest"), event, window_start("trading_time", minutes).alias("start_time"),
                        text_id("station_id").alias("station_id"))
            .dropDuplicates(["digest"])
            .groupBy(*WINDOW_KEYS)
            .agg(F.count(F.when(event == ENTRY, 1)).alias("entries"), F.count(F.when(event == EXIT, 1)).alias("exits")))


def count_live(messages: DataFrame, path: str, checkpoint: str, minutes: int = 15,
               available_now: bool = True) -> StreamingQuery:
    """Start counting a message stream into ``path``; a stopped query resumes from ``checkpoint``."""
    def write(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").option("partitionOverwriteMode", "static").parquet(f"{path}/batch={batch}")

    writer = (station_counts(messages, minutes).writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_counts(spark: SparkSession, path: str, minutes: int = 15) -> DataFrame:
    """The latest counts of every window written by ``count_live``."""
    rows = spark.read.schema(COUNTS).parquet(path)
    newest = rows.groupBy(*WINDOW_KEYS).agg(F.max_by(F.struct("entries", "exits"), "batch").alias("last"))
    return newest.select("start_time", F.timestamp_seconds(F.unix_seconds("start_time") + minutes * 60).alias("end_time"),
                         "station_id", "last.entries", "last.exits")
