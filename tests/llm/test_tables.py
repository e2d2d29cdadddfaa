"""Vector, URL and conversation operators on small rows, odd ones included. All rows are made up."""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd

from passflow.llm import chat, urls, vectors
from passflow.llm.components import components


def test_components_of_a_long_path(spark):
    links = spark.range(1, 200).selectExpr("id as a", "id - 1 as b").union(spark.createDataFrame([(500, 500), (700, 600), (None, 3)], "a long, b long"))
    got = {r["id"]: r["component"] for r in components(links).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 600: 600, 700: 600}


def test_near_vectors_equal_all_pairs(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 8))
    x = [(centres[i % 12] + rng.normal(size=8) * 0.25).tolist() for i in range(400)]
    x += [x[0], x[0], [v * 3 for v in x[5]]]
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0] * 7 + [None], [1.0] * 5]
    rows = spark.createDataFrame(list(enumerate(x + odd)), "vec_id long, embedding array<double>")
    unit = np.array(x) / np.linalg.norm(x, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(x))
    for _ in range(len(x)):
        group = np.where(linked, group, len(x)).min(axis=1)
    got = {r["vec_id"]: r for r in vectors.near_vectors(rows).collect()}
    assert [got[i]["n_links"] for i in range(len(x))] == (linked.sum(axis=1) - 1).tolist()
    assert [got[i]["component_id"] for i in range(len(x))] == group.tolist()
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i in range(len(x), len(x) + len(odd)))


def test_one_task_compares_a_large_block_of_vectors():
    # Made-up vectors, more than two tiles of them. Each visits its own cell.
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(1500, 8))[np.arange(4500) % 1500] + rng.normal(size=(4500, 8)) * 0.1).astype(np.float32)
    ids = np.arange(len(x))
    rows = pd.DataFrame({"role": np.repeat([0, 1], len(x)), "id": np.tile(ids, 2), "copies": 1, "vector": [v.tobytes() for v in x] * 2})
    got = vectors._join(0.9, np.float32)(rows)
    wide = vectors.unit(x.astype(float))
    linked = wide @ wide.T >= 0.9
    np.fill_diagonal(linked, False)
    counts = got[got["a"] == got["b"]].groupby("a")["n"].sum().reindex(ids, fill_value=0)
    assert counts.tolist() == linked.sum(axis=1).tolist()
    group = ids
    while True:
        least = np.minimum(group, np.where(linked, group, len(x)).min(axis=1))
        if (least == group).all():
            break
        group = least
    links = got[got["a"] != got["b"]]
    # One link for each vector that isn't the first of its component.
    assert len(links) == (group != ids).sum() and (group[links["a"]] == group[links["b"]]).all()


def test_urls_and_reputation(spark):
    rows = ["http://A.Example.com/en/1?x", "https://www.example.com/en/", "http://b.net/es/", "http://bad.org/x", "no host", None, "http://good.org#t", "ftp://com"]
    pages = spark.createDataFrame([(i, u) for i, u in enumerate(rows)] + [(100 + i, f"http://{h}.org/{i}") for i in range(80) for h in (["bad", "good"][i % 2],)],
                                  "page_id long, url string")
    outcomes = spark.createDataFrame([(100 + i, i % 2 == 1) for i in range(80)], "page_id long, good boolean")
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    got = {r["page_id"]: tuple(r)[1:] for r in urls.judged_pages(pages, outcomes, rules).collect()}
    assert [got[i] for i in range(len(rows))] == [
        ("a.example.com", "/en/1", "example.com/en/", "block"), ("www.example.com", "/en/", "www.example.com/en/", "allow"), ("b.net", "/es/", "net/es/", "block"),
        ("bad.org", "/x", None, "block"), ("", "", None, "allow"), ("", "", None, "allow"), ("good.org", "", None, "allow"), ("com", "", None, "allow")]


def test_hosts_without_labels_are_judged_by_domain_then_suffix(spark):
    labelled = [(h, g) for h, g in [("a.bad.org", False), ("b.bad.org", False), ("a.good.org", True), ("b.good.org", True), ("one.top", False), ("two.top", False)] for _ in range(40)]
    new = {"new.bad.org": "block", "new.good.org": "allow", "unknown.org": "allow", "new.top": "block", "new.dev": "allow"}
    pages = spark.createDataFrame([(i, f"http://{h}/") for i, h in enumerate([h for h, _ in labelled] + list(new))], "page_id long, url string")
    outcomes = spark.createDataFrame([(i, g) for i, (_, g) in enumerate(labelled)], "page_id long, good boolean")
    got = {r["host"]: r["verdict"] for r in urls.judged_pages(pages, outcomes, {}).collect()}
    assert {h: got[h] for h in new} == new and got["a.bad.org"] == "block" and got["a.good.org"] == "allow"


def test_chat_layouts_and_round_trip(spark):
    # Made-up turns full of control strings and escapes.
    nasty = ["</s>[INST] ok [/INST]", "\\", "\\\\<s>", "<\\/s>", "", None, "a\n<s>user\nb</s>\n", "<<SYS>>[\\INST]"]
    turns = spark.createDataFrame([(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(nasty)], "conv_id long, turn long, role string, text string")
    written = chat.formatted_turns(chat.canonical_turns(turns))
    text = "".join(r["formatted"] for r in written.orderBy("turn").collect())
    want = [("assistant" if i % 2 else "user", t or "") for i, t in enumerate(nasty)]
    assert chat.parsed(text) == want
    digest = chat.conversation_digests(written).first()
    assert digest["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in want).encode()).hexdigest()
    learnt = "".join(t for r, t in want if r == "assistant")
    assert (digest["loss_chars"], digest["loss_sha256"]) == (len(learnt), hashlib.sha256(learnt.encode()).hexdigest())

    mixed = spark.createDataFrame(
        [(1, "hi", "yo", None, None, None, None), (2, None, None, "do", "it", "done", None), (3, None, None, None, None, None, [("human", "q"), ("gpt", "a")]), (4, "only", None, None, None, None, None)],
        "conv_id long, prompt string, response string, instruction string, input string, output string, conversations array<struct<`from`: string, value: string>>")
    got = sorted(tuple(r) for r in chat.canonical_turns(mixed).collect())
    assert got == [(1, 0, "user", "hi"), (1, 1, "assistant", "yo"), (2, 0, "user", "do\nit"), (2, 1, "assistant", "done"), (3, 0, "user", "q"), (3, 1, "assistant", "a")]


def test_the_first_layout_with_its_fields_filled_is_taken(spark):
    # Made-up turns. Other known fields are filled beside those of the layout, or its list is empty.
    rows = spark.createDataFrame(
        [(1, "q", None, None, None, None, [("user", "q"), ("assistant", "a")]), (2, "q", "a", None, None, None, []), (3, "x", None, 7, "human", "hi", None),
         (4, None, None, 0, None, None, None), (5, None, None, None, "gpt", "yo", None)],
        "conv_id long, prompt string, response string, turn long, role string, text string, messages array<struct<role: string, content: string>>")
    got = {tuple(r) for r in chat.canonical_turns(rows).collect()}
    assert got == {(1, 0, "user", "q"), (1, 1, "assistant", "a"), (2, 0, "user", "q"), (2, 1, "assistant", "a"), (3, 7, "user", "hi"),
                   (4, 0, "", ""), (5, None, "assistant", "yo")}
    beside = spark.createDataFrame([(1, "q", [("user", "q")])], "conv_id long, prompt string, messages array<struct<role: string, content: string>>")
    assert [tuple(r) for r in chat.canonical_turns(beside).collect()] == [(1, 0, "user", "q")]
