"""Removal of passages that occur more than once in a corpus.

A byte goes when a ``length``-byte string that covers it also starts anywhere
else, in the same text or another one. Suffixes are compared by a sampled
cover, in the manner of difference-cover suffix sorting:

1. *Sample.* Each start of a ``length``-byte string is assigned to the place of
   the smallest hashed 32-byte piece in that string. Equal strings choose the
   same place, so the samples cover every pair of equal strings at one shift.
   Neighbouring starts with one sample form a range.
2. *Name.* A range is named by its sample and by its union (all bytes its
   strings touch). A unique sample settles the whole range as not repeated, a
   repeated union as repeated.
3. *Merge the remaining suffixes.* Ranges left over hold an end of a repeated
   passage. Their starts are cut into blocks of 16, counted from the sample, and
   each block is sent once as a triple: left bytes, name of the core that all
   its strings share, right bytes.
4. *Compare neighbours.* Triples are ordered by core, and those with a repeated
   core by start and bytes; equal neighbours are repeats.

Only step 1 and the final cut look at text; all sorting is done by Spark on
rows of fixed size, so no group has to fit into a task's memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passflow.llm.prints import Prints, U, in_parts, mix, packs, with_row

PIECE = 32
BLOCK = 16
_SHIFT = U(24)
_PLACE = U((1 << 24) - 1)


def window_min(x: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbours, by doubling."""
    have = 1
    while have * 2 <= width:
        x = np.minimum(x[:-have], x[have:])
        have *= 2
    rest = width - have
    return np.minimum(x[: len(x) - rest], x[rest:]) if rest else x


def cover(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Ranges of starts that share a sample.

    ``data`` holds texts end to end, text ``i`` ending before ``ends[i]``. Gives
    the text's index, the first start, the last start and the sampled place
    (all in ``data``) of each range. Texts shorter than ``length`` have none.
    """
    n = len(data)
    if n < length:
        return (np.zeros(0, np.int64),) * 4
    padded = np.zeros(n + 8, np.uint8)
    padded[:n] = data
    words = np.ndarray((n,), "<u8", padded, 0, (1,)).copy()
    m = n - PIECE + 1
    piece = words[:m] * U(0x9E3779B97F4A7C15)
    piece += words[8 : 8 + m] * U(0xBF58476D1CE4E5B9)
    mix(piece)
    piece += words[16 : 16 + m] * U(0x94D049BB133111EB)
    piece += words[24 : 24 + m] * U(0xD6E8FEB86659FD93)
    mix(piece)
    placed = ((piece >> _SHIFT) << _SHIFT) | (np.arange(m, dtype=np.uint64) & _PLACE)
    least = window_min(placed, length - PIECE + 1)
    begins = np.concatenate([[0], ends[:-1]])
    last = ends - length
    fits = last >= begins
    change = np.flatnonzero(least[1:] != least[:-1]) + 1
    text = np.searchsorted(ends, change, side="right")
    change = change[(change <= last[text]) & (change > begins[text])]
    first = np.sort(np.concatenate([change, begins[fits]]))
    text = np.searchsorted(ends, first, side="right")
    final = np.minimum(np.concatenate([first[1:] - 1, [n]]), last[text])
    # The place is kept modulo 2**24; a sample lies less than ``length`` after its starts.
    sample = first + (((least[first] & _PLACE) - first.astype(np.uint64)) & _PLACE).astype(np.int64)
    return text, first, final, sample


def _longs(x: np.ndarray) -> pa.Array:
    return pa.array(x.view(np.int64) if x.dtype == np.uint64 else x.astype(np.int64))


def _ranges(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column(0).to_numpy(zero_copy_only=False)
            for top, _, data, ends in packs(batch.column(1)):
                text, first, last, sample = cover(data, ends, length)
                if not len(text):
                    continue
                prints = Prints(data)
                begins = np.concatenate([[0], ends[:-1]])[text]
                place = ((first - begins) << 20) | ((last - first) << 10) | (sample - first)
                yield pa.RecordBatch.from_arrays(
                    [_longs(keys[top + text]), _longs(place), _longs(prints.of(sample, sample + PIECE)),
                     _longs(prints.of(first, last + length))],
                    names=["key", "place", "sample", "union"])
    return run


def _triples(length: int):
    """Blocks of up to 16 starts as (left bytes, name of the core, right bytes)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            out: list[tuple] = []
            for key, text, places in zip(*(batch.column(i).to_pylist() for i in range(3))):
                raw = text.encode()
                start, core_from, core_to = [], [], []
                for place in places:
                    first, sample = place >> 20, (place >> 20) + (place & 1023)
                    last = first + ((place >> 10) & 1023)
                    # Block borders are counted from the sample, so equal strings are cut alike.
                    for block in range((sample - last) // BLOCK, (sample - first) // BLOCK + 1):
                        high = sample - block * BLOCK
                        low = high - BLOCK + 1
                        start.append((high, max(low, first), min(high, last), low))
                        core_from.append(high)
                        core_to.append(low + length)
                prints = Prints(np.frombuffer(raw, np.uint8))
                cores = prints.of(np.array(core_from), np.array(core_to)).view(np.int64).tolist()
                for core, (high, a, z, low) in zip(cores, start):
                    out.append((key, high, high - z, high - a, core, raw[a:high], raw[low + length : z + length]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64()] * 2 + [pa.int32()] * 2 + [pa.int64()] + [pa.binary()] * 2)],
                    names=["key", "high", "near", "far", "core", "left", "right"])
    return run


def _spans(settled: list | None, starts: list | None, length: int) -> list[tuple[int, int]]:
    found = [(p >> 20, (p >> 20) + ((p >> 10) & 1023) + length) for p in settled or ()]
    for high, mask in starts or ():
        found += [(high - i, high - i + length) for i in range(BLOCK) if mask >> i & 1]
    found.sort()
    spans: list[tuple[int, int]] = []
    for a, z in found:
        if spans and a <= spans[-1][1]:
            if z > spans[-1][1]:
                spans[-1] = (spans[-1][0], z)
        else:
            spans.append((a, z))
    return spans


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            texts = batch.column(1).cast(pa.binary())
            kept, spans = [], []
            for i, (settled, starts) in enumerate(zip(batch.column(3).to_pylist(), batch.column(4).to_pylist())):
                raw = texts[i].as_py() or b""
                found = _spans(settled, [(s["high"], s["mask"]) for s in starts or ()], length)
                spans.append([{"start": a, "end": z} for a, z in found])
                at = [0, *(x for span in found for x in span), len(raw)]
                kept.append(b"".join(raw[a:z] for a, z in zip(at[::2], at[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column(2), pa.array(kept, pa.binary()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))],
                names=["row", "kept", "removed"])
    return run


def repeats_in_rows(docs: DataFrame, text: Column, row: Column, length: int = 200) -> DataFrame:
    """Cut repeated passages out of every text.

    Returns ``row`` (passed on as it is), ``kept`` (the remaining UTF-8 bytes, joined)
    and ``removed`` (byte spans, end exclusive, in order), one row per input row.
    Null and short texts lose nothing; of equal rows each counts as a place of
    its own, so both lose all they share.
    """
    # Equal rows have equal keys and, having equal texts, equal results.
    base = docs.select(F.xxhash64(row, text).alias("key"), text.alias("text"), row.alias("row"))
    ranges = (base.select("key", "text").mapInArrow(_ranges(length), "key long, place long, sample long, `union` long")
              .repartition("sample"))
    count = lambda *by: F.count(F.lit(1)).over(Window.partitionBy(*by))
    by_sample, by_union = Window.partitionBy("sample"), Window.partitionBy("sample", "union")
    here = F.struct("key", "place")
    named = (ranges.withColumn("n_sample", F.count(F.lit(1)).over(by_sample))
             .withColumn("varied", F.min("union").over(by_sample) != F.max("union").over(by_sample))
             .where("n_sample > 1")
             .withColumn("n_union", F.count(F.lit(1)).over(by_union))
             # Of equal unions one goes on, as a partner for strings that share only a part of it.
             .withColumn("goes_on", F.col("varied") & (F.min(here).over(by_union) == here)))
    by_text = named.groupBy("key").agg(
        F.collect_set(F.when(F.col("n_union") > 1, F.col("place"))).alias("settled"),
        F.collect_set(F.when(F.col("goes_on"), F.col("place"))).alias("open"))
    dealt = base.repartition("key")
    triples = (dealt.join(by_text.where(F.size("open") > 0).select("key", "open").hint("shuffle_hash"), "key")
               .select("key", "text", "open")
               .mapInArrow(_triples(length), "key long, high long, near int, far int, core long, left binary, right binary")
               .repartition("core"))
    starts = (triples.withColumn("n", count("core")).where("n > 1").withColumn("i", F.explode(F.sequence("near", "far")))
              .withColumn("rest", F.expr(f"concat(substring(left, length(left) - i + 1, i), substring(right, 1, {BLOCK - 1} - i))"))
              .withColumn("n", count("core", "i", "rest")).where("n > 1")
              .groupBy("key", "high").agg(F.bit_or(F.expr("shiftleft(1, i)")).alias("mask"))
              .groupBy("key").agg(F.collect_list(F.struct("high", "mask")).alias("starts")))
    found = (dealt.join(by_text.select("key", "settled").hint("shuffle_hash"), "key", "left")
             .join(starts.hint("shuffle_hash"), "key", "left")
             .select("key", "text", "row", "settled", "starts"))
    return found.mapInArrow(_cut(length), with_row(base, "kept binary, removed array<struct<start: long, end: long>>"))


def repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Repeated passages of ``docs`` (``doc_id``, ``text``), one row per document.

    Gives ``doc_id``, ``n_bytes``, ``kept`` and ``removed`` as in ``repeats_in_rows``.
    """
    cut = repeats_in_rows(docs, docs["text"], F.struct(docs["doc_id"], F.octet_length(docs["text"]).alias("n_bytes")), length)
    return cut.select("row.doc_id", F.coalesce("row.n_bytes", F.lit(0)).cast("long").alias("n_bytes"), "kept", "removed")


def as_text(kept: Column) -> Column:
    """Remaining bytes as text. A cut may fall inside a character; what is left of it goes, as do replacement characters."""
    return F.replace(F.make_valid_utf8(kept.cast("string")), F.lit("\ufffd"), F.lit(""))
