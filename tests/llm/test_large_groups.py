"""Near duplicates among one large group of similar texts and texts that share one passage. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pytest

from passflow.llm import shingles


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_large_groups_equal_all_pairs(spark, size, percent):
    rng = random.Random(6)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    base, passage = prose(120), prose(60)
    texts = []
    for i in range(260):
        # From nearly equal to clearly different copies, so some links fail and some chains hold.
        words = list(base)
        for _ in range(rng.randrange(0, 7)):
            words[rng.randrange(len(words))] = prose(1)[0]
        texts.append(words)
    texts += [prose(rng.randrange(5, 60)) + passage + prose(rng.randrange(5, 60)) for _ in range(200)]
    texts += [passage + prose(k) for k in (1, 2, 3, 4, 30)]
    sets = [set(zip(*[w[i:] for i in range(size)])) for w in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in shingles.near_duplicates(docs, size, percent).collect()}
    assert [got[i] for i in range(len(sets))] == group
    assert 2 < len(set(group[:260])) < 260 or percent == 80


@pytest.mark.parametrize("percent", [80, 90])
def test_long_sets_meet_similar_ones_and_few_others(percent):
    rng = np.random.default_rng(3)
    grams = lambda n: rng.integers(0, 2**63, n).astype(np.uint64)
    common, tops = np.zeros(shingles.BUCKETS, np.uint8), shingles._classes(percent)
    keys = lambda own: set(shingles._parts(shingles._ordered(own, common), percent, tops).tolist())
    for n in (700, 701, 1500, 4000):
        own = grams(n)
        changed = own.copy()
        changed[: n * (100 - percent) // (100 + percent)] = grams(n * (100 - percent) // (100 + percent))
        assert keys(own) & keys(changed) and keys(own) & keys(own[: -(-n * percent // 100)])
    passage = grams(100)
    others = [keys(np.concatenate([passage, grams(1900)])) for _ in range(30)]
    met = sum(bool(a & b) for i, a in enumerate(others) for b in others[:i])
    assert met < 435 / 4


def test_long_texts_equal_all_pairs(spark):
    rng = random.Random(8)
    prose = lambda n: ["".join(rng.choices("abcdefgh", k=5)) for _ in range(n)]
    base, texts = prose(640), []
    for i in range(60):
        # Around the size from which sets are long, and with more or fewer changes than similar texts have.
        words = base[: rng.randrange(480, 640)]
        for _ in range(rng.randrange(0, 30)):
            words[rng.randrange(len(words))] = prose(1)[0]
        texts.append(words)
    sets = [set(zip(*[w[i:] for i in range(3)])) for w in texts]
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    docs = spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["component_id"] for r in shingles.near_duplicates(docs, 3, 90).collect()}
    assert [got[i] for i in range(len(sets))] == group
    assert 2 < len(set(group)) < 60
