"""Spelling variants of the words of a corpus, found through pivotal letter pairs.

Two words are near if one inserted, deleted or replaced letter turns one into the
other. Such an edit leaves one of two disjoint letter pairs of a word intact, and all
letters on one side of it. So each word looks for others by two disjoint rare pairs,
its pivots, each with the letters up to it or from it on, among the few rarest pairs
(the prefix) of the other words. Of two near words, the pivots of the one whose prefix
ends earlier in the order of rarity lie in the prefix of the other. What is found is
verified letter by letter inside the join, so only near words leave it.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passflow.session import cut_lineage

#: One byte a letter: Latin letters without and with accents (U+00C0 to U+00FF). The rest separates words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
_GAP = re.compile("[^A-Za-zÀ-ÿ]")
PIECE = 1 << 20       #: letters of a text that are split at once
HELD = 300_000        #: words counted in a task before it passes their counts on


def runs(text: str) -> Iterator[list[bytes]]:
    """The words of a text, lower-case (A-Z only), as Latin-1 bytes; long texts in several lists."""
    start = 0
    while start < len(text):
        gap = _GAP.search(text, start + PIECE)
        end = gap.start() if gap else len(text)
        yield text[start:end].encode("latin-1", "replace").translate(LETTERS).split()
        start = end


def word_counts(documents: DataFrame, min_letters: int = 7) -> DataFrame:
    """``word`` and its number ``n`` of occurrences in all of ``text``, for words of ``min_letters`` or more."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            words = pa.array([w.decode("latin-1") for w in found], pa.string())
            return pa.RecordBatch.from_arrays([words, pa.array(found.values(), pa.int64())], names=["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                for words in runs(text.as_py() or ""):
                    found.update([w for w in words if len(w) >= min_letters])
                if len(found) > HELD:
                    yield passed_on()
                    found.clear()
        yield passed_on()

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def pivots(word: str, number: dict[str, int]) -> tuple[int, list[int], list[int]]:
    """Rarity of the last pair of a word's prefix, where the pairs of the prefix start, and where the two pivots do.

    The prefix holds the three rarest pairs and all as rare as the third, so two of them are disjoint.
    """
    rarity = [number[word[i:i + 2]] for i in range(len(word) - 1)]
    limit = sorted(rarity)[2]
    prefix = [i for i, r in enumerate(rarity) if r <= limit]
    # Cheapest two disjoint pairs: for each second pair, the cheapest first one that ends before it.
    best, chosen, first, waiting = None, [], None, 0
    for i in prefix:
        while prefix[waiting] <= i - 2:
            if first is None or rarity[prefix[waiting]] < rarity[first]:
                first = prefix[waiting]
            waiting += 1
        if first is not None and (best is None or rarity[first] + rarity[i] < best):
            best, chosen = rarity[first] + rarity[i], [first, i]
    return limit, prefix, chosen


def letter_set(word: str) -> int:
    """A bit per letter that occurs. One edit changes two bits at most."""
    bits = 0
    for letter in set(word):
        bits |= 1 << ord(letter) % 63
    return bits


def _with_pivots(number: dict[str, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = batch.column(0).to_pylist()
            found = [pivots(word, number) for word in words]
            places = [pa.array([f[i] for f in found], pa.list_(pa.int32())) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array([f[0] for f in found], pa.int32()), *places, pa.array(map(letter_set, words), pa.int64())],
                names=["word", "n", "limit", "prefix", "pivots", "letters"])
    return run


def near_words(words: DataFrame) -> DataFrame:
    """Every ordered pair ``word``, ``other`` (with its count ``other_n``) of near words among ``words`` (``word``, ``n``).

    The words are distinct and have four letters or more.
    """
    pairs = (words.select(F.explode(F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda i: F.substring("word", i, F.lit(2)))).alias("pair"))
             .groupBy("pair").count())
    # At most 90 x 90 pairs of letters exist. Numbered by rarity, ties by letters.
    number = {r["pair"]: i for i, r in enumerate(sorted(pairs.collect(), key=lambda r: (r["count"], r["pair"])))}
    known = cut_lineage(words.mapInArrow(_with_pivots(number), "word string, n long, limit int, prefix array<int>, pivots array<int>, letters long"))

    def upto(i, end=F.lit("")):
        """A number for all letters up to the end of the pair at ``i``, with the word's last letter or without."""
        return F.xxhash64(F.lit("<"), F.substring("word", F.lit(1), i + 2), end)

    def onward(i, end=F.lit("")):
        """A number for all letters from the pair at ``i`` on, with the word's first letter or without."""
        return F.xxhash64(F.lit(">"), F.substring("word", i + 1, F.length("word")), end)

    def sides(numbers) -> DataFrame:
        return known.select("word", "n", "limit", "letters", F.length("word").alias("size"), F.explode(numbers).alias("side"))

    first, second = F.col("pivots")[0], F.col("pivots")[1]
    head, tail = F.substring("word", 1, 1), F.substring("word", -1, 1)
    # The edit is behind both pivots, before both, or neither; then the outer letters are intact too.
    a = sides(F.array(upto(second), onward(first), upto(first, F.when(second + 2 < F.length("word"), tail).otherwise("")),
                      onward(second, F.when(first > 0, head).otherwise("")))).alias("a")
    b = sides(F.flatten(F.transform("prefix", lambda i: F.array(upto(i), upto(i, tail), onward(i), onward(i, head))))).alias("b")
    found = a.join(b.hint("shuffle_merge"), (F.col("a.side") == F.col("b.side")) & (F.col("a.limit") <= F.col("b.limit"))
                   & (F.bit_count(F.col("a.letters").bitwiseXOR(F.col("b.letters"))) <= 2)
                   & (F.abs(F.col("a.size") - F.col("b.size")) <= 1)
                   & (F.levenshtein("a.word", "b.word", 1) == 1))
    both = F.array(*[F.struct(F.col(f"{x}.word").alias("word"), F.col(f"{y}.word").alias("other"), F.col(f"{y}.n").alias("other_n")) for x, y in ("ab", "ba")])
    return found.select(F.inline(both)).distinct()


def variant_groups(documents: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Groups spelling variants of the words of ``documents`` (``text``; null texts have no words).

    Words are maximal runs of Latin letters, lower-case (A-Z only), with ``min_letters`` (4 at least) or more and ``min_count`` or more
    occurrences in all texts, those in repeated rows included. A word's ``form`` is its near word with most occurrences (ties: the first
    in code-point order) if that has ``ratio`` times those of the word or more. Returns per word: ``word``, ``form`` (or null), ``root``
    (reached by following forms), ``n``, ``n_near`` (near words) and ``form_n`` (occurrences of the form, or null). Other columns of the
    input, whatever their names, are ignored; an empty table gives none.
    """
    if min_letters < 4 or ratio < 2:
        raise ValueError("min_letters must be 4 or more, and ratio 2 or more")
    words = cut_lineage(word_counts(documents, min_letters).where(F.col("n") >= min_count))
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("less"), "other")).alias("top"))
    judged = words.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(-F.col("top.less") >= ratio * F.col("n"), F.col("top")).alias("top"))
    judged = cut_lineage(judged.select("word", F.col("top.other").alias("form"), "n", "n_near", (-F.col("top.less")).alias("form_n")))

    # Every step multiplies the count, so chains are short; each pass doubles the steps taken.
    steps = judged.where("form is not null").select("word", F.col("form").alias("root"))
    most, longest = judged.agg(F.max("form_n")).first()[0] or 0, 1
    while min_count * ratio ** (longest + 1) <= most * ratio:
        onward = steps.select(F.col("word").alias("root"), F.col("root").alias("later"))
        steps = steps.join(onward, "root", "left").select("word", F.coalesce("later", "root").alias("root"))
        longest *= 2
    return judged.join(steps, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
