"""How the vocabulary of each source differs from that of every other source of its language.

The comparison of all sources of a language over all its terms is a cube: source by
source by term. It is cut into cells of two blocks of sources and one block of terms.
Each source's slice of a term block goes to the cells of its source block, each cell
sums the divergences of its pairs over its terms alone, and the sums are added along
the terms. A cell has a bounded size, however many sources and terms there are.

Shares are whole billionths, so every figure is exact. The shares of a source sum to
about 10**9, hence all sums of squares fit into 64 bits up to 10**9 terms.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from passflow.functions.joins import broadcast_if_small
from passflow.session import cut_lineage

#: One byte a byte of UTF-8: letters lower-case (A-Z only), all bytes beyond ASCII as they are. The rest separates terms.
TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0x80 else 32 for c in range(256))
PIECE = 1 << 22          #: bytes of a text that are split at once
HELD = 300_000           #: counts in a task before it passes them on
SOURCE_BLOCK = 32
TERM_BLOCK = 1 << 14
SMALL = 100_000          #: sources up to which their list is broadcast


def _pieces(text: str) -> Iterator[bytes]:
    raw = text.encode("utf-8", "replace").translate(TERM_BYTES)
    start = 0
    while start < len(raw):
        end = raw.find(b" ", start + PIECE)
        end = len(raw) if end < 0 else end
        yield raw[start:end]
        start = end


def term_counts(documents: DataFrame) -> DataFrame:
    """Occurrences ``n`` of each term per ``lang`` and ``source``, and ``docs``, the documents that have it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n: defaultdict[tuple, Counter] = defaultdict(Counter)
        docs: defaultdict[tuple, Counter] = defaultdict(Counter)

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in n.items():
                own = docs[lang, source]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(found), pa.string()), pa.array([source] * len(found), pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()),
                     pa.array(found.values(), pa.int64()), pa.array([own[t] for t in found], pa.int64())], names=["lang", "source", "term", "n", "docs"])
            n.clear()
            docs.clear()

        held = 0
        for batch in batches:
            for lang, source, text in zip(*(c.to_pylist() for c in batch.columns[:2]), batch.column(2)):
                total, seen = n[lang, source], set()
                held -= len(total)
                for piece in _pieces(text.as_py()):
                    terms = piece.split()
                    seen.update(terms)
                    total.update(terms)
                docs[lang, source].update(seen)
                held += len(total)
                if held > HELD:
                    yield from passed_on()
                    held = 0
        yield from passed_on()

    return (documents.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def _share(n, total):
    """1 + floor(10**9 * (n + 1) / total), in decimal arithmetic."""
    return F.expr(f"1 + (cast({n} + 1 as decimal(19,0)) * cast(1000000000 as decimal(10,0))) div cast({total} as decimal(19,0))")


def _compare(cell: pd.DataFrame) -> pd.DataFrame:
    """Divergences of the pairs of one cell over the terms that its sources use.

    Rows without a term stand for a source itself and carry its share of terms that it lacks.
    """
    heads, used = cell[cell["term"].isna()].reset_index(drop=True), cell[cell["term"].notna()]
    row = pd.Series(heads.index, heads["source"])
    terms, names = pd.factorize(used["term"])
    share = np.repeat(heads["share"].to_numpy()[:, None], len(names), axis=1)
    share[row[used["source"]].to_numpy(), terms] = used["share"]
    block, lacking = heads["block"].to_numpy(), heads["share"].to_numpy()
    out = []
    for i in range(len(heads)):
        # Sources of one block meet in its cell with itself, others where their blocks meet.
        others = np.flatnonzero((block != block[i]) | (cell["low"].iloc[0] == cell["high"].iloc[0]))
        others = others[others != i]
        q = share[others]
        value = ((share[i] - q) ** 2 // q).sum(axis=1)
        rest = (lacking[i] - lacking[others]) ** 2 // lacking[others]
        out.append(pd.DataFrame({"lang": cell["lang"].iloc[0], "source": heads["source"][i], "item": heads["source"].to_numpy()[others],
                                 "value": value, "rest": rest, "used": len(names), "terms": heads["terms"][i]}))
    return pd.concat(out)


def source_divergence(documents: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """Compares the vocabularies of the sources of each language.

    ``documents`` has ``text``, ``lang`` and ``source``; nulls are read as empty, repeated rows count each time, and other columns are
    ignored. Terms are runs of letters A-Z and of any characters beyond ASCII, lower-case (A-Z only). A language keeps the terms of
    ``min_docs`` of its documents or more. With smoothed shares p and q of a term in billionths, the term's divergence is
    ``(p - q)**2 // q``. Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``: in part ``pair`` every other source of the language
    with the divergence over all kept terms, in part ``term`` the ``top_terms`` terms that the source uses more than its language does.
    Ranks go by falling value, then by item. A source without terms takes part in all pairs; an empty table gives no rows.
    """
    texts = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    by_term = Window.partitionBy("lang", "term")
    counts = (term_counts(texts).withColumn("all_docs", F.sum("docs").over(by_term)).where(F.col("all_docs") >= min_docs)
              .select("lang", "source", "term", "n", F.sum("n").over(by_term).alias("all_n"),
                      (F.col("source") == F.min("source").over(by_term)).cast("long").alias("first")))
    counts = cut_lineage(counts)

    used = counts.groupBy("lang", "source").agg(F.sum("n").alias("source_n"), F.sum("first").alias("first"))
    sources = texts.select("lang", "source").distinct().join(used, ["lang", "source"], "left").na.fill(0)
    langs = sources.groupBy("lang").agg(F.sum("source_n").alias("lang_n"), F.sum("first").alias("terms"), F.count(F.lit(1)).alias("sources"))
    sources = cut_lineage(sources.drop("first").join(langs, "lang").withColumn("lacking", F.when(F.col("terms") > 0, _share("0L", "source_n + terms")).otherwise(1)))
    listed = broadcast_if_small(sources, SMALL)

    shares = counts.join(listed, ["lang", "source"]).withColumn("share", _share("n", "source_n + terms"))
    terms = (shares.withColumn("usual", _share("all_n", "lang_n + terms")).where("share > usual")
             .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(share - usual) * (share - usual) div usual").alias("value")))

    term_blocks, source_blocks = F.ceil(F.greatest("terms", F.lit(1)) / TERM_BLOCK), F.ceil(F.col("sources") / SOURCE_BLOCK)
    columns = ["lang", "source", "term", "share", "terms", "slice", F.pmod(F.xxhash64("source"), source_blocks).alias("block"), source_blocks.alias("blocks")]
    slices = (shares.withColumn("slice", F.pmod(F.xxhash64("term"), term_blocks)).select(*columns)
              .union(sources.withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), term_blocks - 1)))
                     .withColumn("term", F.lit(None).cast("string")).withColumn("share", F.col("lacking")).select(*columns)))
    cells = (slices.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
             .select("lang", "source", "term", "share", "terms", "slice", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")))
    partial = cells.groupBy("lang", "low", "high", "slice").applyInPandas(
        _compare, "lang string, source string, item string, value long, rest long, used long, terms long")
    pairs = (partial.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"), F.max("rest").alias("rest"), F.sum("used").alias("used"), F.max("terms").alias("terms"))
             .select("lang", "source", F.lit("pair").alias("part"), "item", (F.col("value") + (F.col("terms") - F.col("used")) * F.col("rest")).alias("value")))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    return pairs.withColumn("rank", rank).union(terms.withColumn("rank", rank).where(F.col("rank") <= top_terms))
