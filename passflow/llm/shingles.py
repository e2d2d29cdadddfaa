"""Exact near-duplicate join on sets of word n-grams.

Two texts link when the Jaccard similarity of their n-gram sets reaches a
threshold. Sets are sorted in one global order, rare n-grams first, by counts
over the whole corpus; then

1. texts with equal sets are put together, and one of them goes on;
2. similar sets share an n-gram near the front, so sets meet by an equi-join on
   the first ``n - ceil(threshold * n) + 1`` n-grams of each. Long sets meet at whole
   parts instead (see ``_parts``), which texts that merely share a passage rarely do;
3. candidates whose sketches or fronts differ too much are left out, the rest are compared by walking the partner sets as a prefix tree: in
   sorted order, each set resumes from the overlap it shares with its
   predecessor, and a branch is left as soon as the remaining length cannot
   reach the threshold;
4. components of the links are found by joins.

Groups that meet at one n-gram are not expanded into all pairs. Every set carries a
sketch, the parity of its n-grams in each of 512 cells; where two sketches differ, so do
the sets, which rules out nearly all pairs that aren't similar. First every set is compared
with a few of its neighbours in its groups, which joins most similar texts. Groups that have become one component drop out. In the others all sets outside the
largest component are held against the rest, within the join, and what their sketches allow
is compared. Links inside one component may stay untested, since they change no component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from passflow.functions.joins import broadcast_if_small
from passflow.llm.components import components
from passflow.llm.prints import Prints, U, in_parts, mix, packs
from passflow.session import cut_lineage, scratch_table, stored

BUCKETS = 1 << 20
SLICES = 64
#: Ids that may be broadcast at once, 8 MB.
MOST_SENT = 1_000_000
SKETCH_BITS = 512
#: Sets beyond ``LONG`` n-grams fill that sketch; these have a wide one too, looked up for pairs only.
LONG, WIDE_BITS = 500, 4096

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def word_bounds(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for every text its number of words."""
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(ends), np.int64)
    solid = ~_SPACE[data]
    before, after = np.zeros(len(data), bool), np.zeros(len(data), bool)
    before[1:], after[:-1] = solid[:-1], solid[1:]
    begins = np.concatenate([[0], ends[:-1]])
    before[begins[begins < len(data)]] = False
    after[ends[ends > 0] - 1] = False
    start = np.flatnonzero(solid & ~before)
    end = np.flatnonzero(solid & ~after) + 1
    upto = np.searchsorted(start, ends, side="left")
    return start, end, np.diff(upto, prepend=0)


def ngrams(data: np.ndarray, ends: np.ndarray, size: int) -> Iterator[np.ndarray]:
    """For each text its word n-grams as 64-bit fingerprints, repeats included.

    ``A-Z`` count as lower case. A text with fewer words has one n-gram, all of them.
    """
    data = _LOWER[data]
    start, end, n_words = word_bounds(data, ends)
    words = Prints(data).of(start, end)
    grams = np.zeros(max(0, len(words) - size + 1), np.uint64)
    for i in range(size):
        grams = grams * U(0x9E3779B97F4A7C15) + words[i : i + len(grams)]
    mix(grams)
    at = 0
    for n in n_words.tolist():
        if n >= size:
            yield grams[at : at + n - size + 1]
        elif n:
            total = U(n)
            with np.errstate(over="ignore"):
                for w in words[at : at + n]:
                    total = total * U(0xBF58476D1CE4E5B9) + w
            yield mix(np.array([total], np.uint64))
        else:
            yield grams[:0]
        at += n


def _counts(size: int):
    """One task's n-gram counts over hashed buckets, in slices."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, _, data, ends in packs(batch.column(0)):
                found = [*ngrams(data, ends, size)]
                total += np.bincount((np.concatenate(found) >> U(44)).astype(np.int64), minlength=BUCKETS)
        if total.any():
            parts = [x.astype(np.uint32).tobytes() for x in np.split(total, SLICES)]
            yield pa.RecordBatch.from_arrays([pa.array(range(SLICES), pa.int32()), pa.array(parts, pa.binary())], names=["slice", "n"])
    return run


def _add(group: pd.DataFrame) -> pd.DataFrame:
    total = sum(np.frombuffer(x, np.uint32).astype(np.int64) for x in group["n"])
    return pd.DataFrame({"slice": group["slice"][:1], "n": [total.tobytes()]})


def commonness(docs: DataFrame, size: int) -> np.ndarray:
    """A class from 0 to 63 for each hashed bucket of n-grams, by their count in the corpus.

    The classes only order n-grams; any order gives the same links. They take
    1 MB whatever the corpus.
    """
    rows = (docs.select("text").mapInArrow(_counts(size), "slice int, n binary")
            .groupBy("slice").applyInPandas(_add, "slice int, n binary").collect())
    total = np.zeros((SLICES, BUCKETS // SLICES))
    for row in rows:
        total[row["slice"]] = np.frombuffer(row["n"], np.int64)
    total = total.ravel()
    return np.clip(4 * np.log2(np.maximum(total / max(total.mean(), 1), 1)), 0, 63).astype(np.uint8)


def _ordered(grams: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Distinct n-grams in the global order: class of commonness, then fingerprint."""
    key = (common[(grams >> U(44)).astype(np.int64)].astype(np.uint64) << U(57)) | (grams >> U(7))
    return np.unique(key)


def _sketch(own: np.ndarray, bits: int) -> np.ndarray:
    """For each of ``bits`` cells whether an odd number of n-grams falls into it."""
    cell = (mix(own * U(0x9FB21C651E98DF25)) >> U(40)).astype(np.int64) % bits
    return np.packbits((np.bincount(cell, minlength=bits) & 1).astype(np.uint8)).view(np.int64)


def _needed(n: int, percent: int) -> int:
    return -(-n * percent // 100)


def _classes(percent: int) -> np.ndarray:
    """Largest sizes of the classes of long sets, after ``LONG``: a similar larger set is in the same class or the next."""
    tops = [LONG]
    while tops[-1] < 1 << 40:
        tops.append(max(tops[-1] + 1, tops[-1] * 100 // percent))
    return np.array(tops)


def _parts(own: np.ndarray, percent: int, tops: np.ndarray) -> np.ndarray:
    """Keys at which a long set meets all similar ones.

    Hashing deals the n-grams into parts. Similar sets differ in at most ``most`` n-grams, hence
    in at most as many parts; all others are equal. The parts with the rarest n-grams are enough: leaving out the
    last ``spare`` of them in one common order leaves at least one equal part in both sets. The number of parts depends on
    the size class of a pair's smaller set, so a set has keys for its own class and for the one below.
    """
    at = int(np.searchsorted(tops, len(own)))
    mixed = mix(own * U(0xC2B2AE3D27D4EB4F))
    keys = []
    for i in range(max(at - 1, 1), at + 1):
        top = int(tops[i])
        most = (top + top * 100 // percent) * (100 - percent) // (100 + percent)
        spare = most // 8
        part = ((mixed >> U(24)) % U(most + 1 + spare)).astype(np.int64)
        order = np.argsort(part, kind="stable")
        first = np.flatnonzero(np.diff(part[order], prepend=-1))
        name = part[order[first]].astype(np.uint64)
        whole = np.add.reduceat(mix(mixed[order] + U(i)), first)
        # ``own`` is in the global order, so each part's first n-gram is its rarest.
        best = np.argsort(order[first])[: most + 1]
        keys.append(mix(whole[best] + name[best] * U(0x9E3779B97F4A7C15)))
        if len(best) <= most:
            empty = np.setdiff1d(np.arange(most + 1 + spare), part)[: most + 1 - len(best)]
            keys.append(mix(empty.astype(np.uint64) * U(0x9E3779B97F4A7C15) + U(i)))
    return np.concatenate(keys).view(np.int64)


def _sets(size: int, percent: int, common: np.ndarray):
    tops = _classes(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            n, names, fronts, parts, sketches, wide = [], [], [], [], [], []
            for _, _, data, ends in packs(batch.column(1)):
                for grams in ngrams(data, ends, size):
                    own = _ordered(grams, common)
                    n.append(len(own))
                    sketches.append(_sketch(own, SKETCH_BITS))
                    wide.append(_sketch(own, WIDE_BITS) if len(own) > LONG else None)
                    parts.append(_parts(own, percent, tops) if len(own) > LONG else [])
                    names.append(int(mix(own * U(0xD1B54A32D192ED03)).sum().view(np.int64)) if len(own) else 0)
                    fronts.append(own[: len(own) - _needed(len(own), percent) + 1].view(np.int64) if len(own) else [])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(names, pa.int64()), *(pa.array(x, pa.list_(pa.int64())) for x in (fronts, parts, sketches, wide))],
                names=["id", "n", "name", "front", "parts", "sketch", "wide"])
    return run


def _whole_sets(size: int, common: np.ndarray):
    """Whole sets, most common n-gram first, so that sets share long beginnings.

    An n-gram takes six bytes here. Two of a pair of long texts then look alike by chance once in millions of pairs.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            sets = [(_ordered(g, common)[::-1] >> U(15)).astype(">u8").view(np.uint8).reshape(-1, 8)[:, 2:].tobytes()
                    for _, _, data, ends in packs(batch.column(1)) for g in ngrams(data, ends, size)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sets, pa.binary())], names=["id", "items"])
    return run


def _walk(percent: int):
    """Compare each probe set with its partners, which follow it in sorted order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe_id, probe = None, None
        for batch in batches:
            links = []
            for a, b, items in zip(*batch.columns):
                a, b, items = a.as_py(), b.as_py(), items.as_buffer()
                wide = np.zeros((len(items) // 6, 8), np.uint8)
                wide[:, 2:] = np.frombuffer(items, np.uint8).reshape(-1, 6)
                own = wide.view(">u8").ravel().astype(np.uint64)
                if a != probe_id or b == a:
                    probe_id, probe = a, own[::-1]
                    last, hits = own[:0], np.zeros(1, np.int64)
                    continue
                need = -(-percent * (len(probe) + len(own)) // (100 + percent))
                m = min(len(last), len(own))
                differ = np.flatnonzero(last[:m] != own[:m])
                shared = min(int(differ[0]) if len(differ) else m, len(hits) - 1)
                if hits[shared] + len(own) - shared < need:
                    continue  # ``last`` stays: this set left the tree at a node that is known
                rest = own[shared:]
                at = np.minimum(np.searchsorted(probe, rest), len(probe) - 1)
                hits = np.concatenate([hits[: shared + 1], hits[shared] + np.cumsum(probe[at] == rest)])
                last = own
                if hits[-1] >= need:
                    links.append((a, b))
            if links:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*links)], names=["a", "b"])
    return run


def _differing() -> Column:
    """In how many cells the sketches of ``x`` and ``y`` differ."""
    cells = [F.bit_count(F.col("x.sketch")[i].bitwiseXOR(F.col("y.sketch")[i])) for i in range(SKETCH_BITS // 64)]
    return sum(cells[1:], cells[0])


def _may_be_alike(percent: int) -> Column:
    """Whether the sets ``x`` and ``y``, which meet at an n-gram, may be similar.

    At the first n-gram that two sets share, all those before it are differences. Sets that are similar
    pass there, whatever later n-grams say.
    """
    total = F.col("x.n") + F.col("y.n")
    allowed = total - 2 * F.ceil(percent * total / F.lit(100.0 + percent))
    return (F.col("x.at") + F.col("y.at") <= allowed) & (_differing() <= allowed)


def _ids(pairs: DataFrame) -> DataFrame:
    """Ids in ``pairs``: few are sent to the texts, many are met by shuffling both."""
    return broadcast_if_small(cut_lineage(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()), MOST_SENT)


def _with_both(pairs: DataFrame, sets: DataFrame, column: str, how: str) -> DataFrame:
    """``pairs`` with size and ``column`` of both sides."""
    of = lambda side: sets.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"), F.col(column).alias(f"{column}_{side}"))
    return pairs.join(of("a"), "a", how).join(of("b"), "b", how)


def _plausible(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs whose wide sketches and fronts don't differ in more n-grams than whole similar sets may.

    Short sets have no wide sketch and pass it. Up to the smaller of their last n-grams both
    fronts are complete, so what only one of them holds there is a difference.
    """
    allowed = f"n_a + n_b - 2 * ceil({percent} * (n_a + n_b) / {100 + percent}.0D)"
    wide = sets.where("wide is not null").join(_ids(pairs), "id", "left_semi")
    left = cut_lineage(_with_both(pairs, wide, "wide", "left").where(f"""
        wide_a is null or wide_b is null
        or aggregate(zip_with(wide_a, wide_b, (x, y) -> bit_count(x ^ y)), 0, (s, x) -> s + x) <= {allowed}""").select("a", "b"))
    fronts = sets.join(_ids(left), "id", "left_semi")
    both = _with_both(left, fronts, "front", "inner").withColumn("end", F.least(F.element_at("front_a", -1), F.element_at("front_b", -1)))
    return both.where(f"""
        size(filter(front_a, x -> x <= end)) + size(filter(front_b, x -> x <= end)) - 2 * size(array_intersect(front_a, front_b))
        <= {allowed}""").select("a", "b")


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    sets = (docs.join(_ids(pairs), "id", "left_semi").select("id", "text")
            .mapInArrow(_whole_sets(size, common), "id long, items binary"))
    wanted = pairs.union(pairs.select("a", F.col("a").alias("b")).distinct())
    return (wanted.join(sets.withColumnRenamed("id", "b"), "b").select("a", "b", "items")
            .repartition("a").sortWithinPartitions("a", F.col("a") != F.col("b"), "items")
            .mapInArrow(_walk(percent), "a long, b long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Near-duplicate groups of ``docs`` (``doc_id``, ``text``).

    Texts link when their sets of ``size``-word n-grams have a Jaccard similarity
    of at least ``percent`` / 100. Returns ``doc_id``, ``n_shingles`` (size of the
    set) and ``component_id`` (smallest ``doc_id`` reachable by links, itself
    included), one row per input row. Null, empty and blank texts have no
    n-grams and link with nothing; a null ``doc_id`` is its own component, null.
    Rows that repeat a ``doc_id`` should repeat its text.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    common = commonness(docs, size)
    sets = docs.mapInArrow(_sets(size, percent, common), "id long, n long, name long, front array<long>, parts array<long>, sketch array<long>, wide array<long>")
    with scratch_table(sets.withColumn("row", F.monotonically_increasing_id())) as sets:
        return cut_lineage(_grouped(sets, docs, size, percent, common))


def _grouped(sets: DataFrame, docs: DataFrame, size: int, percent: int, common: np.ndarray) -> DataFrame:
    """The result of ``near_duplicates`` from the ``sets`` of ``docs``; ``row`` tells apart rows that repeat an id."""
    named = sets.where("n > 0 and id is not null")
    copied = cut_lineage(named.groupBy("name", "n").agg(F.min(F.struct("id", "row")).alias("kept"), F.count(F.lit(1)).alias("copies"))
                         .where("copies > 1").select("name", "n", F.col("kept.id").alias("first"), F.col("kept.row").alias("first_row")))
    copied = broadcast_if_small(copied, MOST_SENT)
    # Sets are much larger than their names, so they stay where they are and hear which of them are copies.
    spare = cut_lineage(named.select("name", "n", "row").join(copied, ["name", "n"]).where("row <> first_row").select("row"))
    groups = named.join(broadcast_if_small(spare, MOST_SENT), "row", "left_anti").withColumnRenamed("id", "first")

    same_gram = Window.partitionBy("gram")
    # Sets up to this size may be similar to one that has no parts. Parts have no place in the order and stand at its start.
    fronts = groups.where(F.col("n") <= LONG * 100 // percent).select(F.posexplode("front").alias("at", "gram"), F.col("first").alias("id"))
    parts = groups.select(F.lit(0).alias("at"), F.explode("parts").alias("gram"), F.col("first").alias("id"))
    shared = (fronts.union(parts).repartition("gram")
              .withColumn("met", F.count(F.lit(1)).over(same_gram)).where("met > 1").drop("met"))
    meeting = stored(shared.join(groups.select(F.col("first").alias("id"), F.col("n").cast("int").alias("n"), "sketch"), "id"))
    alike = _may_be_alike(percent)
    least, greatest = F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")

    def linked(pairs: DataFrame) -> DataFrame:
        return cut_lineage(_verified(cut_lineage(_plausible(pairs, sets, percent)), docs, size, percent, common))

    # Neighbours have about the same size, and are others in each group.
    member, order = F.struct("id", "n", "at", "sketch"), same_gram.orderBy(F.floor(F.log2("n") * 8), F.xxhash64("id", "gram"))
    beside = meeting.select(member.alias("x"), F.lead(member).over(order).alias("y")).where(alike)
    # The closest neighbours alone would leave a large group in many small clusters; two picked by hash tie those together.
    ranks = [F.struct(_differing(), "y.id"), *[F.struct(F.xxhash64("x.id", "y.id", F.lit(i)), "y.id") for i in range(2)]]
    chosen = beside.groupBy("x.id").agg(F.array(*[F.min_by(F.struct(least, greatest), rank) for rank in ranks]).alias("pairs"))
    tested = cut_lineage(chosen.select(F.inline("pairs")).distinct())
    found = components(linked(tested))

    known = broadcast_if_small(found, MOST_SENT)
    placed = meeting.join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    divided = (placed.groupBy("gram", "component").count().groupBy("gram")
               .agg(F.max_by("component", F.struct("count", "component")).alias("largest"), F.count(F.lit(1)).alias("parts")).where("parts > 1").drop("parts"))
    x = placed.join(divided, "gram").where("component <> largest").alias("x")
    across = x.join(placed.alias("y").hint("shuffle_merge"), (F.col("x.gram") == F.col("y.gram")) & (F.col("x.component") != F.col("y.component")) & alike)
    links = linked(cut_lineage(across.select(least, greatest).distinct().join(tested, ["a", "b"], "left_anti")))
    if not links.isEmpty():
        # Earlier components stand for the links that made them.
        found = components(links.union(found))
    classes = found.withColumnRenamed("id", "first")
    return (sets.select("id", "n", "name").join(copied.drop("first_row"), ["name", "n"], "left").withColumn("first", F.coalesce("first", "id"))
            .join(classes, "first", "left")
            .select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"),
                    F.when((F.col("n") > 0) & F.col("id").isNotNull(), F.coalesce("component", "first")).otherwise(F.col("id")).alias("component_id")))
