"""Identifier conversions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_id(text) -> Column:
    """A fare-system id given as decimal text ('01207') read as an integer
    (1207); null, and text that is not a whole number, give null."""
    c = F.col(text) if isinstance(text, str) else text
    return F.trim(c).try_cast("int")


def decimal_id(value) -> Column:
    """A network id exported as DECIMAL(38,10) narrowed to an integer."""
    c = F.col(value) if isinstance(value, str) else value
    return c.cast("int")
