"""Exact search for the vectors with the largest inner products.

An inner product is at most the product of both lengths, so a query needs no vector
shorter than what its best results so far require. Vectors are cut by length into
levels and dealt into blocks. Each query first meets the longest vectors of all; the
score it has then says down to which level it must search. A block is searched in the
order of falling length: the first coordinates after a rotation onto the principal
axes give most of a product, the lengths of the rest bound what is missing
(Cauchy-Schwarz), and only vectors that can still matter are multiplied in full.
The rotation and the levels only decide how fast a result is found, not which one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passflow.session import cut_lineage

LEVELS = 16
VECTOR_BLOCK = 8192
QUERY_BLOCK = 2048
LONGEST = 2048          #: vectors that every query meets first
SAMPLE = 2048           #: vectors on which the rotation is fitted
_SLAB = 1024
_EXACT = 2.0 ** 52      #: products below this are exact in double precision
VOID, NOBODY = np.iinfo(np.int64).min, np.iinfo(np.int64).max


def whole_vectors(vectors: DataFrame, scale: int = 256) -> DataFrame:
    """``vec_id`` and ``vector``: every component x of ``embedding`` as floor(scale * x), and the vector's ``length``.

    Null vectors and those with null or non-finite components are left out. Of rows that share an id, the greatest vector stays.
    """
    x = F.col("embedding").cast("array<double>")
    sound = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    whole = F.transform(x, lambda v: F.floor(v * scale))
    kept = (vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & sound)
            .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.max(whole).alias("vector")))
    square = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v.cast("double") * v.cast("double"))
    return kept.select("vec_id", "vector", F.size("vector").alias("dim"), F.sqrt(square).alias("length"))


def _exact(queries: np.ndarray, vectors: np.ndarray, bound: float) -> np.ndarray:
    """All inner products as whole numbers."""
    if bound < _EXACT:
        return (queries.astype(float) @ vectors.astype(float).T).astype(np.int64)
    return queries @ vectors.T


class Best:
    """The ``k`` best results of each query so far: falling score, then rising id.

    ``floor`` is a score that each query surely reaches ``k`` times, or ``VOID``.
    """

    def __init__(self, own: np.ndarray, k: int, floor: np.ndarray | None = None):
        self.own, self.k = own, k
        self.floor = np.full(len(own), VOID) if floor is None else floor.copy()
        self.score = np.full((len(own), k), VOID)
        self.id = np.full((len(own), k), NOBODY)

    def add(self, rows: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Take in the ``score`` of each of the queries ``rows`` with each vector of ``ids``."""
        score = np.where(ids == self.own[rows][:, None], VOID, score)
        least = self.floor[rows]
        if len(ids) > self.k:
            least = np.maximum(least, np.partition(score, -self.k, axis=1)[:, -self.k])
        i, j = np.nonzero((score >= least[:, None]) & (score > VOID))
        row = np.concatenate([np.repeat(np.arange(len(rows)), self.k), i])
        score = np.concatenate([self.score[rows].ravel(), score[i, j]])
        ids = np.concatenate([self.id[rows].ravel(), ids[j]])
        order = np.lexsort((ids, ~score, row))
        row = row[order]
        place = np.arange(len(row)) - np.searchsorted(row, row)
        kept = place < self.k
        at = rows[row[kept]], place[kept]
        self.score[at], self.id[at] = score[order][kept], ids[order][kept]
        self.floor[rows] = np.maximum(self.floor[rows], self.score[rows, -1])


def _search(best: Best, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, axes: np.ndarray) -> None:
    """Searches ``vectors`` for all of ``queries`` by falling length."""
    head = max(1, axes.shape[1] // 4)
    length = np.linalg.norm(vectors.astype(float), axis=1)
    order = np.lexsort((ids, -length))
    ids, vectors, length = ids[order], vectors[order], length[order]
    q, v = queries.astype(float) @ axes, vectors.astype(float) @ axes
    reach = np.linalg.norm(queries.astype(float), axis=1)
    q_rest, v_rest = np.linalg.norm(q[:, head:], axis=1), np.linalg.norm(v[:, head:], axis=1)
    for start in range(0, len(ids), _SLAB):
        slab = slice(start, start + _SLAB)
        slack = 1e-6 * (1 + reach * length[start])
        rows = np.flatnonzero(reach * length[start] + slack >= best.floor)
        if not len(rows):
            break
        most = q[rows, :head] @ v[slab, :head].T + np.outer(q_rest[rows], v_rest[slab])
        alive = (most + slack[rows][:, None] >= best.floor[rows][:, None]).any(axis=0)
        some = np.flatnonzero(alive)
        if len(some):
            best.add(rows, _exact(queries[rows], vectors[slab][some], reach[rows].max() * length[start]), ids[slab][some])


def _stack(column: pd.Series, dim: int) -> np.ndarray:
    return np.stack(column.to_numpy()).astype(np.int64) if dim else np.zeros((len(column), 0), np.int64)


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, apart from the query itself.

    ``vectors`` comes from ``whole_vectors``, ``queries`` holds some of its rows. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``;
    ties go to the smaller id, and a query with fewer than ``k`` partners gets them all. Vectors of different dimension don't meet.
    Scores must fit into 64 bits. Nothing is left out: every pair that could belong to the result is multiplied in whole numbers.
    """
    dims: dict[int, tuple] = {}
    for dim in [r["dim"] for r in vectors.select("dim").distinct().orderBy("dim").collect()]:
        own = vectors.where(F.col("dim") == dim)
        longest = own.orderBy(F.desc("length"), "vec_id").limit(LONGEST).select("vec_id", "vector").toPandas()
        sample = _stack(own.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("vector").toPandas()["vector"], dim).astype(float)
        axes = np.linalg.svd(sample.T @ sample)[0] if dim else np.zeros((0, 0))
        steps = sorted(own.approxQuantile("length", [i / LEVELS for i in range(1, LEVELS)], 0.01), reverse=True)
        dims[dim] = longest["vec_id"].to_numpy(), _stack(longest["vector"], dim), axes, np.array(steps)

    def first_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The score that each query surely reaches, and the last level that can hold better vectors."""
        for batch in batches:
            rows = batch.to_pandas()
            for dim, some in rows.groupby("dim"):
                ids, longest, axes, steps = dims[dim]
                x = _stack(some["vector"], dim)
                best = Best(some["vec_id"].to_numpy(), k)
                _search(best, x, ids, longest, axes)
                # Level i holds lengths from steps[i] up to steps[i - 1].
                most = some["length"].to_numpy()[:, None] * steps[None]
                last = (most * (1 + 1e-9) + 1e-6 >= best.floor[:, None]).sum(axis=1)
                yield pa.RecordBatch.from_pandas(some.assign(floor=best.floor, level=last), preserve_index=False).select(
                    ["vec_id", "vector", "dim", "level", "floor"])

    asked = cut_lineage(queries.select("vec_id", "vector", "dim", "length").mapInArrow(
        first_scores, "vec_id long, vector array<long>, dim int, level long, floor long"))
    level = F.lit(0).cast("long")
    for dim, (_, _, _, steps) in dims.items():
        # A vector as long as a step belongs above it.
        below = sum((F.when(F.col("length") < float(s), 1).otherwise(0) for s in steps), F.lit(0))
        level = F.when(F.col("dim") == dim, below.cast("long")).otherwise(level)
    placed = vectors.select("vec_id", "vector", "dim", level.alias("level"))

    def blocks(rows: DataFrame, size: int) -> dict[tuple[int, int], int]:
        """Blocks per dimension and level: a bounded list of numbers."""
        return {(r["dim"], r["level"]): -(-r["count"] // size) for r in rows.groupBy("dim", "level").count().collect()}

    homes, guests = blocks(placed, VECTOR_BLOCK), blocks(asked, QUERY_BLOCK)

    def dealt(rows: DataFrame, own: dict, other: dict, meets) -> DataFrame:
        """Each row with its own block and every block of the other side that it must meet."""
        found = None
        for (dim, lev), n in own.items():
            cells = [F.struct(F.lit(o).cast("long").alias("other_level"), F.lit(m).alias("others")) for (d, o), m in other.items() if d == dim and meets(lev, o)]
            if cells:
                case = (F.col("dim") == dim) & (F.col("level") == lev)
                value = F.struct(F.lit(n).alias("own"), F.array(*cells).alias("cells"))
                found = F.when(case, value) if found is None else found.when(case, value)
        if found is None:
            return rows.limit(0).select("*", *[F.lit(0).cast("long").alias(c) for c in ("block", "other_level", "other")])
        return (rows.withColumn("_to", found).where("_to is not null").withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("_to.own")))
                .select("*", F.inline("_to.cells")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("others") - 1)))
                .drop("_to", "others"))

    near = dealt(placed, homes, guests, lambda home, guest: home <= guest)
    far = dealt(asked, guests, homes, lambda guest, home: home <= guest)
    cells = (near.select("dim", F.col("level").alias("home_level"), F.col("block").alias("home"), F.col("other_level").alias("guest_level"),
                         F.col("other").alias("guest"), "vec_id", "vector", F.lit(None).cast("long").alias("floor"), F.lit(False).alias("asks"))
             .union(far.select("dim", "other_level", "other", "level", "block", "vec_id", "vector", "floor", F.lit(True))))

    def search(cell: pd.DataFrame) -> pd.DataFrame:
        dim, asks = int(cell["dim"].iloc[0]), cell["asks"].to_numpy(bool)
        some, rest = cell[asks], cell[~asks]
        if some.empty or rest.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}).astype("int64")
        best = Best(some["vec_id"].to_numpy(), k, some["floor"].to_numpy(np.int64))
        _search(best, _stack(some["vector"], dim), rest["vec_id"].to_numpy(), _stack(rest["vector"], dim), dims[dim][2])
        row, place = np.nonzero(best.id < NOBODY)
        return pd.DataFrame({"query_id": best.own[row], "vec_id": best.id[row, place], "score": best.score[row, place]})

    found = (cells.groupBy("dim", "home_level", "home", "guest_level", "guest")
             .applyInPandas(search, "query_id long, vec_id long, score long"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
