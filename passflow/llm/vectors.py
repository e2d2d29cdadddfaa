"""Exact range join of vectors by cosine similarity.

For unit vectors, a cosine of at least ``c`` is a distance of at most
``r = sqrt(2 - 2c)``. A few pivots cut the space into cells, each vector living in
the cell of its nearest pivot. By the triangle inequality for the plane halfway
between two pivots, a vector farther than ``r`` from that plane has no partner
beyond it; to every other cell it is sent as a visitor. Cells then join alone.
Large cells are dealt out in blocks, so a task never holds more than two blocks.
Blocks are as large as a task can hold, since each vector travels once for every block
that it meets; within a task they are compared tile by tile. Vectors travel as plain
bytes in the precision of the input. Equal vectors go through the join as one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from passflow.llm.components import components
from passflow.session import cut_lineage

PIVOTS = 16
PIVOT_SAMPLE = 2000   #: vectors among which pivots are chosen; the choice only affects speed
BLOCK = 1 << 22          #: numbers in a block: its vectors times their length
TILE = 2048              #: vectors of each side that are compared at once
_NEAR = 1e-4          #: products of single precision this close to the threshold are repeated in double


def unit(x: np.ndarray) -> np.ndarray:
    return x / np.linalg.norm(x, axis=-1, keepdims=True)


def spread(sample: np.ndarray, n: int) -> np.ndarray:
    """Up to ``n`` vectors of ``sample``, each the farthest from those before it."""
    chosen, far = [0], np.linalg.norm(sample - sample[0], axis=1)
    while len(chosen) < n and far.max() > 1e-6:
        chosen.append(int(far.argmax()))
        far = np.minimum(far, np.linalg.norm(sample - sample[chosen[-1]], axis=1))
    return sample[chosen]


def _packed(x: np.ndarray) -> pa.Array:
    """The rows of ``x`` as bytes."""
    ends = np.arange(len(x) + 1, dtype=np.int32) * (x.shape[1] * x.itemsize)
    return pa.Array.from_buffers(pa.binary(), len(x), [None, pa.py_buffer(ends), pa.py_buffer(np.ascontiguousarray(x))])


def _visits(pivots: dict[int, np.ndarray], radius: float):
    """Each vector at home (role 0) and as a visitor to its own (1) and lower cells (2)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column(2).offsets.to_numpy())
            flat, ends = batch.column(2).flatten().to_numpy(), np.cumsum(sizes)
            for dim in np.unique(sizes).tolist():
                rows = np.flatnonzero(sizes == dim)
                given = flat[(ends[rows] - dim)[:, None] + np.arange(dim)]
                x = unit(given.astype(float))
                points = pivots.get(dim, x[:1] * 0)
                square = 2 - 2 * x @ points.T
                home = square.argmin(axis=1)
                apart = np.linalg.norm(points[:, None] - points[None], axis=2)[home]
                gap = (square - square[np.arange(len(x)), home][:, None]) / (2 * np.maximum(apart, 1e-9))
                at, cell = np.nonzero((gap <= radius + 1e-9) & (np.arange(len(points)) < home[:, None]))
                every = np.arange(len(x))
                at, cell = np.concatenate([every, every, at]), np.concatenate([home, home, cell])
                role = np.repeat([0, 1, 2], [len(x), len(x), len(at) - 2 * len(x)])
                for some in np.array_split(np.arange(len(at)), len(at) * dim // BLOCK + 1):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(some), dim, np.int32)), pa.array(cell[some].astype(np.int32)), pa.array(role[some].astype(np.int32)),
                         *(batch.column(c).take(pa.array(rows[at[some]])) for c in (0, 1)), _packed(given[at[some]])],
                        names=["dim", "cell", "role", "id", "copies", "vector"])
    return run


def _forest(linked: np.ndarray, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that join what the matrix ``linked`` of ``left`` by ``right`` ids connects, one per id."""
    rows, cols = np.flatnonzero(linked.any(axis=1)), np.flatnonzero(linked.any(axis=0))
    linked, left, right = linked[np.ix_(rows, cols)], left[rows], right[cols]
    ids, place = np.unique(np.concatenate([left, right]), return_inverse=True)
    label = np.arange(len(ids), dtype=np.int32)
    a, b = place[: len(left)], place[len(left) :]
    while len(ids):
        before = label.copy()
        np.minimum.at(label, a, np.where(linked, label[b], len(ids)).min(axis=1).astype(np.int32))
        np.minimum.at(label, b, np.where(linked, label[a][:, None], len(ids)).min(axis=0).astype(np.int32))
        label = label[label]
        if (label == before).all():
            break
    return ids, ids[label]


def _roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Every id in the links ``a`` to ``b`` and one id for all that they connect."""
    ids, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = place[: len(a)], place[len(a) :]
    label = np.arange(len(ids))
    while (label[a] != label[b]).any():
        low, high = np.minimum(label[a], label[b]), np.maximum(label[a], label[b])
        np.minimum.at(label, high, low)
        while (label[label] != label).any():
            label = label[label]
    return ids, ids[label]


def _join(threshold: float, number: type):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        visits = group["role"].to_numpy() > 0

        def side(rows: pd.DataFrame) -> tuple[np.ndarray, ...]:
            x = unit(np.frombuffer(b"".join(rows["vector"]), number).reshape(len(rows), -1).astype(float))
            return x, x.astype(np.float32), rows["id"].to_numpy(), rows["copies"].to_numpy()

        if visits.all() or not visits.any():
            return pd.DataFrame({"a": [], "b": [], "n": []}).astype("int64")
        (x, x_short, guest, guest_copies), (y, y_short, home, home_copies) = side(group[visits]), side(group[~visits])
        # Pairs within a cell are seen from both sides, pairs with a visitor from another cell only here.
        foreign = guest_copies * (group["role"].to_numpy()[visits] == 2)
        n_guest, n_home = np.zeros(len(guest), np.int64), np.zeros(len(home), np.int64)
        a = b = np.zeros(0, np.int64)
        for i in range(0, len(guest), TILE):
            trees = [(a, b)]
            for j in range(0, len(home), TILE):
                product = x_short[i : i + TILE] @ y_short[j : j + TILE].T
                if product.max() < threshold - _NEAR:
                    continue
                rows = np.flatnonzero(product.max(axis=1) >= threshold - _NEAR)
                product, v, h = product[rows], i + rows, slice(j, j + TILE)
                linked = product >= threshold
                r, c = np.nonzero(np.abs(product - threshold) < _NEAR)
                for some in np.array_split(np.arange(len(r)), len(r) // 50_000 + 1):
                    linked[r[some], c[some]] = np.einsum("ij,ij->i", x[v[r[some]]], y[j + c[some]]) >= threshold
                linked &= guest[v][:, None] != home[h]
                n_guest[v] += linked @ home_copies[h]
                n_home[h] += foreign[v] @ linked
                trees.append(_forest(linked, guest[v], home[h]))
            if len(trees) > 1:
                a, b = _roots(*map(np.concatenate, zip(*trees)))
        own, n = np.concatenate([guest, home]), np.concatenate([n_guest, n_home])
        return pd.DataFrame({"a": np.concatenate([own[n > 0], a[a != b]]), "b": np.concatenate([own[n > 0], b[a != b]]),
                             "n": np.concatenate([n[n > 0], np.zeros((a != b).sum(), np.int64)])})
    return run


def near_vectors(vectors: DataFrame, threshold: float = 0.9, pivots: int = PIVOTS) -> DataFrame:
    """Groups of ``vectors`` (``vec_id``, ``embedding``) with a cosine of at least ``threshold``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (smallest
    ``vec_id`` reachable by links, itself included) and ``kept``, true for that smallest one. Null, empty and zero vectors and those
    with null or non-finite components link with nothing, nor do vectors of different length. Labels are ignored.
    """
    single = vectors.schema["embedding"].dataType.elementType == T.FloatType()
    base = vectors.select(F.col("vec_id").cast("long").alias("id"), F.col("embedding").cast("array<float>" if single else "array<double>").alias("vector"))
    sound = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))) & F.exists("vector", lambda v: v != 0)
    usable = base.where(F.col("id").isNotNull() & sound)
    distinct = cut_lineage(usable.groupBy("vector").agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies")).select("id", "copies", "vector"))
    samples: dict[int, list] = {}
    for row in distinct.orderBy(F.xxhash64("id"), "id").limit(PIVOT_SAMPLE).collect():
        samples.setdefault(len(row["vector"]), []).append(row["vector"])
    points = {dim: spread(unit(np.array(rows, float)), pivots) for dim, rows in samples.items()}

    radius = float(np.sqrt(max(0.0, 2 - 2 * threshold)))
    placed = distinct.mapInArrow(_visits(points, radius), "dim int, cell int, role int, id long, copies long, vector binary")
    # A row per cell: how many blocks its residents and its visitors take.
    blocks = cut_lineage(placed.groupBy("dim", "cell").agg(*[
        F.ceil(F.sum(F.when(F.expr(f"role {sign} 0"), 1).otherwise(0)) * F.col("dim") / BLOCK).cast("int").alias(name)
        for name, sign in (("homes", "="), ("guests", ">"))]))
    tasks = blocks.agg(F.sum(F.col("homes") * F.col("guests"))).first()[0] or 1
    resident = F.col("role") == 0
    own = F.pmod(F.xxhash64("id"), F.when(resident, F.col("homes")).otherwise(F.col("guests"))).cast("int")
    dealt = (placed.join(F.broadcast(blocks), ["dim", "cell"]).withColumn("own", own)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.when(resident, F.col("guests")).otherwise(F.col("homes")) - 1)))
             .withColumn("home", F.when(resident, F.col("own")).otherwise(F.col("other")))
             .withColumn("guest", F.when(resident, F.col("other")).otherwise(F.col("own")))
             .select("dim", "cell", "home", "guest", "role", "id", "copies", "vector"))
    place = ["dim", "cell", "home", "guest"]
    found = cut_lineage(dealt.repartition(int(tasks), *place).groupBy(*place)
                        .applyInPandas(_join(threshold, np.float32 if single else np.float64), "a long, b long, n long"))
    counts = found.where("a = b").groupBy(F.col("a").alias("first")).agg(F.sum("n").alias("n"))
    classes = components(found.where("a <> b").select("a", "b")).withColumnRenamed("id", "first")
    known = (distinct.withColumnRenamed("id", "first").join(counts, "first", "left").join(classes, "first", "left")
             .select("vector", "first", F.coalesce("component", "first").alias("component"), (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n")))
    return (base.join(known, "vector", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("n", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))
