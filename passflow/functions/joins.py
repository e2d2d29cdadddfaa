"""Join helpers with a size check before anything is broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class TableTooLarge(ValueError):
    """A table meant to be small (network master data) is not."""


def require_small(df: DataFrame, max_rows: int, what: str) -> int:
    """Count ``df`` and raise when it is larger than ``max_rows``."""
    n = df.count()
    if n > max_rows:
        raise TableTooLarge(f"{what} has {n} rows, more than the bound {max_rows}")
    return n


def broadcast_if_small(df: DataFrame, max_rows: int) -> DataFrame:
    """``df`` with a broadcast hint when it holds at most ``max_rows`` rows,
    else unchanged so that the join shuffles both sides instead."""
    return F.broadcast(df) if df.count() <= max_rows else df


def shuffled(df: DataFrame) -> DataFrame:
    """Mark a table derived from the route set (routes, legs, route ends) to
    be joined by shuffle.

    Its size grows with the square of the number of stations, and the size
    Spark estimates before running (compressed files, exploded arrays) can
    be far below the real one, so it is never broadcast on an estimate.
    """
    return df.hint("shuffle_merge")
