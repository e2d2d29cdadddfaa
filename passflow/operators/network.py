"""The search graph: ride edges along track sections and virtual transfer
edges between the ids of one interchange."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passflow.functions.ids import decimal_id
from passflow.functions.joins import broadcast_if_small
from passflow.params import DEFAULT, FlowParams


def normalize_sections(raw: DataFrame) -> DataFrame:
    """Working section columns; ``travel_time`` starts empty and is filled
    from measured run times."""
    return raw.select(decimal_id("qj_id").alias("id"), decimal_id("cz1_id").alias("station_in"),
                      decimal_id("cz2_id").alias("station_out"),
                      decimal_id("qj_sxx").alias("section_direction"),
                      F.col("qj_ljm").alias("line_name"),
                      F.col("qj_length").cast("double").alias("length"),
                      F.lit(None).cast("int").alias("travel_time"))


def network_pace(sections: DataFrame) -> DataFrame:
    """Seconds per km over sections with a travel time: sum(time) / sum(length).

    A null length is left out of its own sum only. One row; null when no
    section has a travel time.
    """
    timed = sections.where(F.col("travel_time").isNotNull())
    return timed.agg(F.try_divide(F.sum(F.col("travel_time").cast("double")),
                                  F.sum("length")).alias("pace"))


def ride_edges(sections: DataFrame, prefer_measured: bool = False) -> DataFrame:
    """One weighted edge per section: weight = trunc(length * pace) seconds.

    By default every section uses the pace estimate, even one with a measured
    time; ``prefer_measured`` uses the measured time where there is one.
    """
    pace = network_pace(sections).withColumn("_one", F.lit(1))
    est = F.when(F.col("length").isNotNull() & F.col("pace").isNotNull(),
                 (F.col("length") * F.col("pace")).cast("long").cast("int"))
    weight = F.coalesce(F.col("travel_time"), est) if prefer_measured else est
    # The pace is a single-row aggregate; joining it on a constant broadcasts it.
    return (sections.withColumn("_one", F.lit(1)).join(F.broadcast(pace), "_one")
            .select(F.col("id").alias("section_id"), F.col("station_in").alias("from_id"),
                    F.col("station_out").alias("to_id"), F.col("section_direction").alias("direction"),
                    "line_name", weight.cast("int").alias("weight")))


def transfer_edges(stations: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Every ordered pair of different station ids that share a name.

    Names must be exactly equal; a null name matches nothing. Both line names
    are kept whole. Section id 0 and direction 0 mark a transfer.
    """
    a = stations.where(F.col("name").isNotNull()).select(
        F.col("id").alias("from_id"), F.col("name").alias("a_name"), F.col("line_name").alias("from_line"))
    b = stations.where(F.col("name").isNotNull()).select(
        F.col("id").alias("to_id"), F.col("name").alias("b_name"), F.col("line_name").alias("to_line"))
    return (a.join(b, (a.a_name == b.b_name) & (a.from_id != b.to_id), "inner")
            .select("from_id", "to_id", "from_line", "to_line",
                    F.lit(0).alias("section_id"), F.lit(0).alias("direction"),
                    F.lit(params.transfer_penalty).cast("int").alias("weight")))


def network_edges(ride: DataFrame, transfers: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """Ride and transfer edges with a search cost and a clock duration.

    Edges with a null or non-positive cost drop. Of parallel edges between
    the same ordered node pair, the lowest (cost, section_id) stays.
    """
    r = ride.select("from_id", "to_id", "section_id", "direction",
                    F.col("line_name").alias("from_line"), F.col("line_name").alias("to_line"),
                    F.col("weight").alias("cost"), F.col("weight").alias("duration"),
                    F.lit(False).alias("is_transfer"))
    t = transfers.select("from_id", "to_id", "section_id", "direction", "from_line", "to_line",
                         F.lit(params.transfer_penalty).cast("int").alias("cost"),
                         F.lit(params.transfer_seconds).cast("int").alias("duration"),
                         F.lit(True).alias("is_transfer"))
    edges = r.unionByName(t).where(F.col("cost").isNotNull() & (F.col("cost") > 0)
                                   & F.col("from_id").isNotNull() & F.col("to_id").isNotNull())
    best = Window.partitionBy("from_id", "to_id").orderBy("cost", "section_id")
    return (edges.withColumn("_rk", F.row_number().over(best)).where(F.col("_rk") == 1).drop("_rk")
            .select("from_id", "to_id", F.col("section_id").cast("int"), F.col("direction").cast("int"),
                    "from_line", "to_line", F.col("cost").cast("int"), F.col("duration").cast("int"),
                    "is_transfer"))


def station_pairs(stations: DataFrame, params: FlowParams = DEFAULT) -> DataFrame:
    """All ordered pairs of different station ids, the input of the
    all-pairs route search: n * (n - 1) rows for n ids.

    The output is quadratic in the number of stations by definition; the
    station list, checked against the network bound, is broadcast to a
    nested-loop join over the origins.
    """
    ids = stations.select("id").where(F.col("id").isNotNull()).distinct()
    o = ids.select(F.col("id").alias("origin"))
    d = broadcast_if_small(ids.select(F.col("id").alias("destination")), params.max_network_rows)
    return o.join(d, o.origin != d.destination, "inner")
