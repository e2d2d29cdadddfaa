"""Reports over the served section-flow table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F



def _date(value) -> F.Column:
    return F.lit(str(value)).cast("date")


def select_flows(served: DataFrame, ds=None, granularity: int | None = 15,
                 section_ids: Sequence[int] | None = None, row_id: int | None = None) -> DataFrame:
    """Served rows of one day and grain, optionally of some sections, or the
    single row (row_id, ds)."""
    out = served
    if ds is not None:
        out = out.where(F.col("ds") == _date(ds))
    if row_id is not None:
        return out.where(F.col("id") == row_id)
    if granularity is not None:
        out = out.where(F.col("granularity") == granularity)
    if section_ids is not None:
        out = out.where(F.col("section_id").isin(list(section_ids)))
    return out


def flow_series(served: DataFrame, ds, granularity: int, section_id: int) -> DataFrame:
    """(start_time, flow) of one section over one day, in time order."""
    return (served.where((F.col("ds") == _date(ds)) & (F.col("granularity") == granularity)
                         & (F.col("section_id") == section_id))
            .select("start_time", "flow").orderBy("start_time", "flow"))


def recent_daily_flow(served: DataFrame, as_of, days: int, sections: DataFrame | None = None) -> DataFrame:
    """Daily flow per section from the hourly rows of ds >= as_of - days (no
    upper bound), ascending by flow; optionally only the listed sections."""
    rows = served.where((F.col("granularity") == 60) & (F.col("ds") >= F.date_sub(_date(as_of), days)))
    if sections is not None:
        rows = rows.join(sections.select("section_id").distinct(), "section_id", "left_semi")
    return (rows.groupBy("section_id", "ds").agg(F.sum("flow").alias("flow"))
            .orderBy("flow", "section_id", "ds"))


def sample_sections(sections: DataFrame, n: int = 10, seed: int = 0) -> DataFrame:
    """``n`` draws of section ids with replacement, reproducible for a seed.

    Sections are numbered by id; draw i takes the section at position
    pmod(xxhash64(seed, i), count).
    """
    spark = sections.sparkSession
    ids = sections.select(F.col("id").alias("section_id")).where(F.col("section_id").isNotNull()).distinct()
    # Sections are master data bounded by the network: one task numbers them.
    numbered = ids.withColumn("_pos", F.row_number().over(Window.orderBy("section_id")))
    count = numbered.agg(F.count(F.lit(1)).alias("_n"))
    draws = (spark.range(1, n + 1).select(F.col("id").cast("int").alias("draw_no"))
             .withColumn("_one", F.lit(1))
             .join(F.broadcast(count.withColumn("_one", F.lit(1))), "_one")
             .withColumn("_pos", (F.pmod(F.xxhash64(F.lit(seed), F.col("draw_no")), F.col("_n")) + 1).cast("int")))
    return (draws.join(numbered.select("_pos", "section_id"), "_pos", "inner")
            .select("draw_no", "section_id"))


def label_sections(served: DataFrame, sections: DataFrame, stations: DataFrame) -> DataFrame:
    """Add label = '<from station name>-<to station name>' to every row."""
    s = sections.select(F.col("id").alias("section_id"), "station_in", "station_out")
    a = stations.select(F.col("id").alias("station_in"), F.col("name").alias("_in_name"))
    b = stations.select(F.col("id").alias("station_out"), F.col("name").alias("_out_name"))
    named = (s.join(a, "station_in", "left").join(b, "station_out", "left")
             .select("section_id", F.concat_ws("-", "_in_name", "_out_name").alias("label")))
    cols = served.columns
    return served.join(named, "section_id", "inner").select(*cols, "label")


def _date_columns(dates: Sequence) -> list[tuple[str, str]]:
    out = []
    for d in dates:
        d = dt.date.fromisoformat(str(d))
        out.append((d.isoformat(), "d" + d.strftime("%Y%m%d")))
    return out


def daily_flow_matrix(labelled: DataFrame, dates: Sequence) -> DataFrame:
    """Label-by-date matrix of daily flow from hourly rows.

    Of the sections that share a label, a day's cell shows the one with the
    lowest section_id among those with rows on that day. Cells are null for a
    day without rows. Columns are ``dYYYYMMDD`` in ascending date order.
    """
    cols = sorted(_date_columns(dates))
    hourly = labelled.where((F.col("granularity") == 60)
                            & F.col("ds").isin([F.lit(c[0]).cast("date") for c in cols]))
    daily = (hourly.groupBy("label", "section_id", F.concat(F.lit("d"), F.date_format("ds", "yyyyMMdd")).alias("_day"))
             .agg(F.sum("flow").alias("flow")))
    pivot = daily.groupBy("label").pivot("_day", [c[1] for c in cols]).agg(F.min_by("flow", "section_id"))
    return pivot.select("label", *[F.col(c[1]).cast("double").alias(c[1]) for c in cols])


def flow_frames(labelled: DataFrame, ds) -> DataFrame:
    """A day's 15-minute labelled flows, one row per (start_time, label): the
    lowest section_id wins. Sorted by start_time, then label."""
    day = labelled.where((F.col("ds") == _date(ds)) & (F.col("granularity") == 15))
    best = day.groupBy("start_time", "label").agg(F.min_by(F.struct("section_id", "flow"), "section_id").alias("b"))
    return (best.select("start_time", "label", F.col("b.section_id").alias("section_id"),
                        F.col("b.flow").alias("flow"))
            .orderBy("start_time", "label"))


def frame_labels(labelled: DataFrame, ds) -> DataFrame:
    """The distinct labels of a day's 15-minute rows, sorted."""
    day = labelled.where((F.col("ds") == _date(ds)) & (F.col("granularity") == 15))
    return day.select("label").distinct().orderBy("label")


def busiest_sections(frames: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` sections with most flow in each frame, flow rounded to four
    decimals for ranking and ties going to the lower section_id."""
    w = Window.partitionBy("start_time").orderBy(F.round("flow", 4).desc(), F.col("section_id").asc())
    return (frames.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("start_time", F.col("rank").cast("int"), "label", "section_id", "flow"))


def available_dates(served: DataFrame) -> DataFrame:
    """One row per date with served flow."""
    return served.select("ds").distinct()


def rows_by_granularity(served: DataFrame, ds) -> DataFrame:
    """Number of rows with a flow per grain on one day (a count, not a sum)."""
    return (served.where(F.col("ds") == _date(ds)).groupBy("granularity")
            .agg(F.count("flow").alias("all_flow")))


def time_axis(spark: SparkSession, minutes: int) -> DataFrame:
    """Chart axis labels 'HH:mm:ss' every ``minutes`` from 06:00 to 23:30."""
    first, last = 6 * 3600, 23 * 3600 + 30 * 60
    return (spark.range(first, last + 1, minutes * 60)
            .select(F.format_string("%02d:%02d:%02d", (F.col("id") / 3600).cast("int"),
                                    ((F.col("id") % 3600) / 60).cast("int"), (F.col("id") % 60).cast("int"))
                    .alias("label")))
