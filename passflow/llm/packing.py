"""Best-fit packing of tokenized documents into sequences of a fixed length.

Documents of one length are alike to the packer, and so are gaps of one size.
The packer therefore works on runs: (length, how many documents) and (gap, which
sequences). A superstep takes the longest documents left, sweeps the sorted gaps
from their successor upwards, settles by rank which document goes to which
sequence, and puts the smaller gaps back. This gives exactly the packing of
best-fit decreasing over single documents, while the runs stay within the
number of lengths times the splits, however many documents there are. Spark
ranks the documents within their length and places each by its rank.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passflow.llm.prints import in_parts
from passflow.llm.tokens import id_table, read_tokenizer, runs
from passflow.session import cut_lineage

END_ID = 0
SALTS = 64
_PLAN = ("length", "first_rank", "per_sequence", "first_sequence", "offset")


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts`` (documents per length) into sequences of ``capacity`` tokens.

    Returns runs (length, first rank, documents per sequence, first sequence,
    offset): the document of rank ``first rank + k`` stands in sequence
    ``first sequence + k // per``, at ``offset + k % per * length``.
    """
    plan, sizes, gaps, opened = [], [], {}, 0

    def put_back(gap: int, first: int, n: int) -> None:
        if gap and n:
            if gap not in gaps:
                gaps[gap] = []
                insort(sizes, gap)
            gaps[gap].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                gap = sizes[at]
                first, n = gaps[gap].pop()
                if not gaps[gap]:
                    del gaps[gap], sizes[at]
            else:
                gap, first, n = capacity, opened, -(-left // (capacity // length))
                opened += n
            per = gap // length
            taken = min(left, n * per)
            plan.append((length, rank, per, first, capacity - gap))
            full, part = divmod(taken, per)
            put_back(gap - per * length, first, full)
            put_back(gap - part * length, first + full, 1 if part else 0)
            put_back(gap, first + full + (part > 0), n - full - (part > 0))
            rank, left = rank + taken, left - taken
    return plan


def _pieces(definition: str, capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = id_table(definition)
        end = np.array([END_ID], "<u4").tobytes()
        for batch in in_parts(batches, 1):
            rows, at = [], 0
            for some in runs(batch.column(1).to_pylist()):
                for values in table.values(some):
                    ids = b"".join(values) + end
                    n, start = len(ids) // 4, 0
                    piece = 0
                    while start < n:
                        stop = start + ((n - start) % capacity or capacity)
                        rows.append((at, piece, start, stop - start, zlib.crc32(ids[4 * start : 4 * stop])))
                        start, piece = stop, piece + 1
                    at += 1
            at, piece, start, length, crc = zip(*rows) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()),
                 pa.array(length, pa.int64()), pa.array(crc, pa.int64())], names=["doc_id", "piece", "start", "length", "ids_crc32"])
    return run


def _placed(plan: np.ndarray):
    keys = (plan[:, 0] << 44) + plan[:, 1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            own = plan[np.searchsorted(keys, (length << 44) + rank, side="right") - 1]
            k = rank - own[:, 1]
            kept = [c for c in batch.schema.names if c != "rank"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(own[:, 3] + k // own[:, 2]), pa.array(own[:, 4] + k % own[:, 2] * length)],
                names=[*kept, "sequence_id", "offset"])
    return run


def packed_sequences(docs: DataFrame, tokenizer_file: str, capacity: int = 2048) -> DataFrame:
    """Pack the tokens of ``docs`` (``doc_id``, ``text``) into sequences of at most ``capacity``.

    A document is its ids and an end id; only documents longer than ``capacity``
    are cut, the first piece taking the remainder. Returns one row per piece:
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` (of the little-endian
    32-bit ids), ``sequence_id`` and ``offset``. Sequences have no gaps. A null or
    empty text is a lone end id; repeated rows are packed each for itself.
    """
    definition = read_tokenizer(tokenizer_file)
    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    pieces = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(definition, capacity), schema)
                         .withColumn("salt", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(SALTS)).cast("int")))
    # At most capacity * SALTS rows: how many pieces have each length, by salt.
    sizes = pieces.groupBy("length", "salt").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("salt").rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut_lineage(sizes.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = np.array(sorted(best_fit(counts, capacity)), np.int64).reshape(-1, len(_PLAN))
    within = Window.partitionBy("length", "salt").orderBy("doc_id", "piece")
    ranked = (pieces.withColumn("nth", F.row_number().over(within)).join(F.broadcast(sizes.drop("n")), ["length", "salt"])
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("nth") - 1).alias("rank")))
    return ranked.mapInArrow(_placed(plan), schema + ", sequence_id long, offset long")
