"""Ordinal numbering within groups that stays balanced when one group is huge.

``row_number() over (partition by k order by o)`` sends every row of a key to
one task. A single card or gate can hold a large share of all taps, so that
task would sort a large share of the data alone.

``ordinal`` looks for keys with more than ``hot_rows`` rows in a sample. All other
keys are numbered by the plain window, one shuffle. Hot keys are numbered apart:
their rows are cut by the hour of the order column, each piece is numbered
alone, and the counts of earlier pieces are added. Both ways give the same
numbers, so a key that the sample misjudges costs time and nothing else.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DEFAULT_HOT_ROWS = 1_000_000
PIECE_SECONDS = 3600
ROWS_PER_TASK = 500_000
SAMPLED_ROWS = 1000  # rows by which a key at the threshold shows up in the sample


def dealt(df: DataFrame, keys: Sequence[str], source: DataFrame) -> DataFrame:
    """``df`` dealt by ``keys`` so that a task gets about ``ROWS_PER_TASK`` rows, however large the table.

    ``source`` is the table that ``df`` selects from; counting it is cheap where its files know their rows.
    """
    tasks = max(-(-source.count() // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _same_keys(keys: Sequence[str], prefix: str) -> Column:
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"{prefix}{k}"))
        cond = c if cond is None else cond & c
    return cond


def ordinal(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
            name: str = "seq", hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``keys`` group in ``order``.

    Equal to ``row_number()`` over the same window; rows that are equal on
    ``keys`` and ``order`` take their numbers in an unspecified order.
    The first order column is a time or a number, ascending with nulls first.
    """
    keys = list(keys)
    order_cols = [_as_col(o) for o in order]
    normal, heavy = split_hot(df, keys, hot_rows)
    plain = normal.withColumn(name, F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
                              .cast("int"))
    if heavy is None:
        return plain
    return plain.unionByName(bucketed_ordinal(heavy, keys, order_cols, name))


def hot_keys(df: DataFrame, keys: Sequence[str], hot_rows: int = DEFAULT_HOT_ROWS) -> DataFrame | None:
    """Keys holding more than ``hot_rows`` rows as a small broadcast table
    (columns prefixed ``_h_``), or None when there are none.

    The keys are counted in a sample in which a key at the threshold has about
    ``SAMPLED_ROWS`` rows. There are about ``rows / hot_rows`` of them. The list
    steers the plan alone, not the result.
    """
    share = min(1.0, SAMPLED_ROWS / hot_rows)
    rows = df.select(*keys)
    counts = (rows.sample(share, seed=7) if share < 1 else rows).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"))
    found = counts.where(F.col("_rows") > hot_rows * share).select(*keys).collect()
    if not found:
        return None
    schema = T.StructType([T.StructField(f"_h_{f.name}", f.dataType) for f in df.select(*keys).schema.fields])
    return F.broadcast(df.sparkSession.createDataFrame([tuple(r) for r in found], schema))


def split_hot(df: DataFrame, keys: Sequence[str],
              hot_rows: int = DEFAULT_HOT_ROWS) -> tuple[DataFrame, DataFrame | None]:
    """(rows of ordinary keys, rows of hot keys or None when no key is hot)."""
    hot = hot_keys(df, keys, hot_rows)
    if hot is None:
        return df, None
    cond = _same_keys(list(keys), "_h_")
    return df.join(hot, cond, "left_anti"), df.join(hot, cond, "left_semi")


def bucketed_ordinal(df: DataFrame, keys: Sequence[str], order_cols: Sequence[Column], name: str) -> DataFrame:
    """Number rows within ``keys`` piece by piece (for hot keys).

    A piece holds an hour of the first order column, so it depends on the row
    alone and is the same however often Spark evaluates the plan. The numbers
    of a piece start after the rows of all earlier pieces of its key.
    """
    keys, order_cols = list(keys), [_as_col(o) for o in order_cols]
    pieces = df.withColumn("_piece", F.floor(order_cols[0].cast("double") / PIECE_SECONDS))
    sizes = pieces.groupBy(*keys, "_piece").agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_offset"),
                           *[F.col(k).alias(f"_o_{k}") for k in [*keys, "_piece"]])
    local = pieces.withColumn("_local", F.row_number().over(Window.partitionBy(*keys, "_piece").orderBy(*order_cols)))
    out = local.join(offsets, _same_keys([*keys, "_piece"], "_o_"))
    return (out.withColumn(name, (F.col("_local") + F.col("_offset")).cast("int"))
            .drop("_piece", "_local", "_offset", *[f"_o_{k}" for k in [*keys, "_piece"]]))
