"""Spelling variants, vocabularies of sources and inner products against brute force. All texts and vectors are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from passflow.llm import divergence, products, spelling


def edits(a: str, b: str) -> bool:
    """Whether exactly one inserted, deleted or replaced letter turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1:] == short for i in range(len(long)))


def test_near_words_equal_all_pairs(spark):
    rng = random.Random(3)
    words = {"".join(rng.choice("abcé") for _ in range(rng.randint(4, 9))) for _ in range(700)}
    for w in list(words)[:200]:
        i = rng.randrange(len(w))
        words |= {w[:i] + "d" + w[i:], w[:i] + "e" + w[i + 1:]} | ({w[:i] + w[i + 1:]} if len(w) > 4 else set())
    rows = spark.createDataFrame([(w, 1) for w in sorted(words)], "word string, n long")
    got = [(r["word"], r["other"]) for r in spelling.near_words(rows).collect()]
    assert len(got) == len(set(got))
    assert set(got) == {(a, b) for a in words for b in words if edits(a, b)}


def test_variant_groups(spark):
    texts = (["received a message"] * 200 + ["Recieved it", "recieved", "recived x", "recived", "receivedd", "receivedd"] + ["receivad"] * 20 + ["receivat"] * 2
             + [None, "", "ÀÉÎ déjàvues déjàvues DéJàVUES!", "z" * 40, "short short"])
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n long")
    got = {r["word"]: tuple(r)[1:] for r in spelling.variant_groups(docs).collect()}
    # "recieved" without its first e after i is "recived", which is near "received" too.
    assert got == {
        "received": (None, "received", 200, 3, None), "message": (None, "message", 200, 0, None), "receivad": ("received", "received", 20, 2, 200),
        "receivat": ("receivad", "received", 2, 1, 20), "recieved": (None, "recieved", 2, 1, None), "recived": ("received", "received", 2, 2, 200),
        "receivedd": ("received", "received", 2, 1, 200), "déjàvues": (None, "déjàvues", 3, 0, None)}
    assert spelling.variant_groups(docs.limit(0)).count() == 0


def test_long_texts_are_split_between_words(monkeypatch):
    monkeypatch.setattr(spelling, "PIECE", 7)
    text = "Ein längeres Wort, 中文 und\tnoch eins: ÀB"
    assert [w.decode("latin-1") for words in spelling.runs(text) for w in words] == ["ein", "längeres", "wort", "und", "noch", "eins", "Àb"]


def expected_divergence(rows, min_docs, top):
    found = set()
    for lang in {r[0] or "" for r in rows}:
        docs = [(s or "", re.findall("[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))) for l, s, t in rows if (l or "") == lang]
        kept = [t for t, n in Counter(t for _, d in docs for t in set(d)).items() if n >= min_docs]
        n = {s: Counter(t for o, d in docs if o == s for t in d) for s, _ in docs}
        n[None] = sum(n.values(), Counter())
        p = {s: {t: 1 + 10**9 * (c[t] + 1) // (sum(c[u] for u in kept) + len(kept)) for t in kept} for s, c in n.items()}
        f = lambda a, b, t: (p[a][t] - p[b][t]) ** 2 // p[b][t]
        for s in set(n) - {None}:
            pairs = sorted((-sum(f(s, o, t) for t in kept), o.encode()) for o in set(n) - {None, s})
            terms = sorted((-f(s, None, t), t.encode()) for t in kept if n[s][t] and p[s][t] > p[None][t])[:top]
            for part, items in (("pair", pairs), ("term", terms)):
                found |= {(lang, s, part, i.decode(), -v, k) for k, (v, i) in enumerate(items, 1)}
    return found


@pytest.mark.parametrize("blocks", [(32, 1 << 14), (2, 3)])
def test_divergence_equals_brute_force(spark, monkeypatch, blocks):
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", blocks[0])
    monkeypatch.setattr(divergence, "TERM_BLOCK", blocks[1])
    rng = random.Random(5)
    vocabulary = ["Alpha", "alpha", "βήτα", "中文", "gamma", "delta", "eps", "zeta", "eta", "x"]
    rows = [(rng.choice(["en", "de", None]), rng.choice("abcdefg"), " ".join(rng.choices(vocabulary, k=rng.randint(0, 30)))) for _ in range(150)]
    rows += [("en", "empty", None), ("fr", "a", "einmal"), ("fr", None, "..."), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1, 2) for r in rows], "lang string, source string, text string, term int, n int")
    got = [tuple(r) for r in divergence.source_divergence(docs, top_terms=4).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_divergence(rows, 3, 4)


def test_divergence_of_nothing(spark):
    assert divergence.source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0


def expected_products(rows, asked, k, scale=256):
    kept = {i: [int(np.floor(scale * x)) for x in v] for i, v in rows if v is not None and all(x is not None and np.isfinite(x) for x in v)}
    out = set()
    for q in asked & set(kept):
        scores = sorted((-sum(a * b for a, b in zip(kept[q], v)), i) for i, v in kept.items() if i != q and len(v) == len(kept[q]))[:k]
        out |= {(q, r, i, -s) for r, (s, i) in enumerate(scores, 1)}
    return out


@pytest.mark.parametrize("sizes", [(8192, 2048, 2048, 1024), (40, 9, 20, 16)])
def test_top_products_equal_all_pairs(spark, monkeypatch, sizes):
    for name, size in zip(("VECTOR_BLOCK", "QUERY_BLOCK", "LONGEST", "_SLAB"), sizes):
        monkeypatch.setattr(products, name, size)
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(600, 6)) * rng.lognormal(size=(600, 1))).round(2)
    x[100:180] = x[100]
    odd = [None, [0.0] * 6, [float("nan")] + [1.0] * 5, [None] + [1.0] * 5, [1.0, 2.0], [], [float("inf")] * 6, [3e7] * 6, [-3e7] * 6]
    rows = list(enumerate(x.tolist() + odd))
    frame = spark.createDataFrame([(i, v, "label") for i, v in rows], "vec_id long, embedding array<double>, score string")
    vectors = products.whole_vectors(frame.union(frame.where("vec_id < 50")))
    asked = {i for i, _ in rows if i % 7 == 0 or i >= 600}
    got = [tuple(r) for r in products.top_products(vectors, vectors.where(vectors["vec_id"].isin(*asked)), k=5).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_products(rows, asked, 5)
    assert products.top_products(vectors.limit(0), vectors.limit(0)).count() == 0
