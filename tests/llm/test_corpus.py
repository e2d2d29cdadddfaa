"""The corpus stages in a row. All texts are made up."""

from __future__ import annotations

import glob
import random

import corpus_pipeline
from passflow.llm import shingles
from passflow.session import checkpoint_root


def test_a_repeated_row_is_kept_once_and_whole(spark):
    rng = random.Random(4)
    prose = lambda: " ".join("".join(rng.choice("abcdefghij") for _ in range(6)) for _ in range(60)) + "."
    twice, other, unnamed = prose(), prose(), prose()
    rows = [(1, twice, "a"), (1, twice, "a"), (2, other, "b"), (None, unnamed, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, "")
    assert sorted(map(tuple, docs.collect()), key=str) == sorted([rows[0], *rows[2:]], key=str)


def test_different_texts_under_one_id_stay(spark):
    # Made-up texts. Id 1 stands for two of them, and one of those is also document 2.
    one, two = (" ".join(f"{w}{i}" for i in range(60)) for w in "ab")
    rows = [(1, one, 0), (1, two, 0), (1, two, 0), (2, one, 0), (None, one, 0), (3, None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, near_id int")
    kept = corpus_pipeline.keep_one_of_near_duplicates(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(map(str, kept.select("doc_id", "text").collect())) == sorted(
        map(str, docs.select("doc_id", "text").where("doc_id > 1 or doc_id is null or text like 'b%'").distinct().collect()))


def test_finding_near_duplicates_leaves_no_sets_behind(spark):
    # Made-up texts.
    docs = spark.createDataFrame([(i, " ".join(f"{i // 2}w{j}" for j in range(40))) for i in range(20)], "doc_id long, text string")
    tables = lambda: set(glob.glob(checkpoint_root(spark).removeprefix("file:") + "/table-*"))
    before = tables()
    found = shingles.near_duplicates(docs)
    left = [spark.read.parquet(path) for path in tables() - before]
    assert left and sum(t.count() for t in left if "front" in t.columns) == 0
    assert {r["doc_id"]: r["component_id"] for r in found.collect()} == {i: i // 2 * 2 for i in range(20)}
