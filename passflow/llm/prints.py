"""Constant-time fingerprints of substrings, and Arrow text columns as bytes."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

U = np.uint64
_BASE = 0x9E3779B97F4A7C13
_BYTE = np.random.default_rng(20240229).integers(0, 2**64, 256, dtype=np.uint64)
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values; changes ``x`` in place."""
    x ^= x >> U(32)
    x *= U(0xD6E8FEB86659FD93)
    x ^= x >> U(32)
    return x


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_POWERS.get("up", ())) < n:
        size = max(n, 1 << 19)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


class Prints:
    """64-bit fingerprints of any substring of a byte array.

    A polynomial over a random value per byte, summed once; the same bytes give
    the same fingerprint in every worker.
    """

    def __init__(self, data: np.ndarray):
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_BYTE[data] * up[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Fingerprints of the bytes ``start[i]`` up to, not including, ``end[i]``."""
        got = (self._sums[end] - self._sums[start]) * self._down[start]
        return mix(got + (end - start).astype(np.uint64) * U(0xC2B2AE3D27D4EB4F))


def with_row(df: DataFrame, ddl: str) -> T.StructType:
    """A schema of ``df``'s column ``row`` and the columns that ``ddl`` declares."""
    return T.StructType([df.schema["row"], *T.StructType.fromDDL(ddl).fields])


def packs(column: pa.Array, size: int = 1 << 18) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``size`` bytes.

    Yields first row, row after the last, the run's UTF-8 bytes and each text's
    end in them. Nulls are empty texts. A longer text makes a run of its own.
    """
    wide = column.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    if not len(wide):
        return
    at = np.frombuffer(offsets, np.int64)[wide.offset : wide.offset + len(wide) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(wide):
        last = max(first + 1, int(np.searchsorted(at, at[first] + size, side="right")) - 1)
        yield first, last, raw[at[first] : at[last]], at[first + 1 : last + 1] - at[first]
        first = last


def in_parts(batches: Iterator[pa.RecordBatch], text: int, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``batches`` cut into runs of rows with about ``size`` bytes in column number ``text``.

    A task then holds what it makes of a few rows, not of thousands of texts at once.
    """
    for batch in batches:
        for first, last, _, _ in packs(batch.column(text), size):
            yield batch.slice(first, last - first)
