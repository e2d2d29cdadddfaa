"""Text operators against plain Python on small rows, odd ones included. All texts are made up."""

from __future__ import annotations

import collections
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from passflow.llm import packing, personal, pieces, quality, queries, repeats, shingles, tokens

SCHEMA = "doc_id long, text string, kept int, row string"
WORD = "[^\x20\x09-\x0D]+"


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def texts() -> list[str | None]:
    rng = random.Random(5)
    words = ["sun", "Moon", "river", "café", "stone", "light", "über", "a", "12", "it's", "blue,", "night."]
    prose = lambda n: " ".join(rng.choice(words) + str(rng.randrange(50)) for _ in range(n))
    base, passage = prose(300), prose(60)
    near = base.split(" ")
    near[150] = "changed"
    return [None, "", " \n\t ", "one", "two words", base, base, " ".join(near), prose(40) + passage + prose(50), passage, prose(20) + "\n" + passage,
            "ab" * 400, "x" * 199, "x" * 200, "日本語のテキスト " * 30, "end <|endoftext|> here", prose(3000), "I don't know…  \n\n 'tis"]


@pytest.fixture(scope="module")
def docs(spark):
    # Columns named like those of the operators must not disturb them.
    return spark.createDataFrame([(i, t, 1, "r") for i, t in enumerate(texts())], SCHEMA).repartition(3).cache()


def by_id(df) -> dict:
    return {r["doc_id"]: r for r in df.collect()}


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    for df in (repeats.repeated_passages(none), shingles.near_duplicates(none), quality.judged_documents(none), personal.personal_spans(none),
               tokens.token_counts(none, vocabulary("byte_bpe_50k.json")), packing.packed_sequences(none, vocabulary("byte_bpe_50k.json"))):
        assert df.count() == 0


def test_repeated_passages_equal_a_count_of_all_strings(docs):
    raw = [(t or "").encode() for t in texts()]
    seen = collections.Counter(b[s : s + 200] for b in raw for s in range(len(b) - 199))
    got = by_id(repeats.repeated_passages(docs))
    for i, b in enumerate(raw):
        gone = {p for s in range(len(b) - 199) if seen[b[s : s + 200]] > 1 for p in range(s, s + 200)}
        assert bytes(got[i]["kept"]) == bytes(c for p, c in enumerate(b) if p not in gone), i


@pytest.mark.parametrize("size, percent", [(3, 90), (5, 80)])
def test_near_duplicates_equal_all_pairs(docs, size, percent):
    sets = []
    for t in texts():
        w = re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
        sets.append(set(zip(*[w[i:] for i in range(size)])) if len(w) >= size else {tuple(w)} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    got = by_id(shingles.near_duplicates(docs, size, percent))
    assert [(got[i]["n_shingles"], got[i]["component_id"]) for i in range(len(sets))] == [(len(s), g) for s, g in zip(sets, group)]


def test_token_counts_and_packing_equal_the_library(docs):
    library = tokens.load(tokens.read_tokenizer(vocabulary("byte_bpe_50k.json")))
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in texts()]
    counts = by_id(tokens.token_counts(docs, vocabulary("byte_bpe_50k.json")))
    assert [counts[i]["n_tokens"] for i in range(len(ids))] == [len(x) for x in ids]
    rows = packing.packed_sequences(docs, vocabulary("byte_bpe_50k.json"), capacity=256).collect()
    full = collections.defaultdict(list)
    for r in rows:
        part = (ids[r["doc_id"]] + [0])[r["start"] : r["start"] + r["length"]]
        assert zlib.crc32(np.array(part, "<u4").tobytes()) == r["ids_crc32"]
        full[r["sequence_id"]].append((r["offset"], r["length"]))
    assert sum(r["length"] for r in rows) == sum(len(x) + 1 for x in ids)
    for places in full.values():
        places.sort()
        assert [a for a, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))] and sum(n for _, n in places) <= 256


def test_best_fit_equals_best_fit_decreasing_by_document():
    rng = random.Random(1)
    for _ in range(20):
        lengths = [rng.randint(1, 60) for _ in range(rng.randint(1, 300))]
        gaps: list[int] = []
        for n in sorted(lengths, reverse=True):
            fits = [g for g in gaps if g >= n]
            if fits:
                gaps.remove(min(fits))
            gaps.append((min(fits) if fits else 60) - n)
        plan = packing.best_fit(collections.Counter(lengths), 60)
        ends = {}
        for i, (length, first, per, sequence, offset) in enumerate(plan):
            upto = plan[i + 1][1] if i + 1 < len(plan) and plan[i + 1][0] == length else lengths.count(length)
            for k in range(upto - first):
                ends[sequence + k // per] = ends.get(sequence + k // per, 0) + length
        assert sorted(60 - e for e in ends.values()) == sorted(gaps)


def test_quality_rules(spark):
    clean = "The river runs past the old mill and the children watch it from the bridge every day."
    rows = [clean, clean + "\nAll rights reserved.", "HOME | NEWS | SPORT | ABOUT | CONTACT\n" * 3 + clean[:30], "Buy!! now!! cheap!! best!! offer!! ever!! seen!! here!! today!! only!!",
            "same five words again here " * 10, None, ""]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    got = {r["row"]["doc_id"]: r for r in quality.judged_documents(docs).collect()}
    assert [got[i]["kept"] for i in range(len(rows))] == [True, True, False, False, False, False, False]
    assert got[0]["cleaned"] == got[1]["cleaned"] == clean and got[4]["n_repeat_words"] == 50


def test_notices_count_as_lost_text(spark):
    # Made up: two words of its own and a licence line.
    text = "Was here.\nThis work is licensed under the GNU General Public License, version 3."
    judged = quality.judged_documents(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert not judged["base_failed"] and not judged["kept"] and judged["cleaned"] == "Was here."


def test_navigation_and_notice_lines_are_removed(spark):
    # Made up, in wordings of many kinds of pages.
    clean = "The river runs past the old mill and the children watch it from the bridge every day, whatever the weather may be like in these hills."
    junk = ["Home > News > Sport > Tennis", "Home | About", "Start » Shop » Boots", "Contact\nOur team\nCareers\nPress room", "Released under the MIT License.",
            "Distributed under the terms of the Mozilla Public License.", "© 2021 Example Press", "Tous droits réservés.", "We use cookies."]
    prose = ["The film was released under a new title.", "• first item of the list", "a > b", "> as they said", "It rained.\nWe stayed.\nNobody came.\nNight fell.", "Anna\nBen\n12 eggs"]
    docs = spark.createDataFrame([(i, f"{clean}\n{line}") for i, line in enumerate(junk + prose)], "doc_id long, text string")
    got = {r["row"]["doc_id"]: r["cleaned"] for r in quality.judged_documents(docs).collect()}
    assert [got[i] for i in range(len(got))] == [clean] * len(junk) + [f"{clean}\n{line}" for line in prose]


def test_personal_data(spark):
    # Made-up addresses and numbers.
    rows = ["mail a.b@mail.example.com or call +1 (438) 555-5817 now", "card 4111 1111 1111 1111, host 10.0.0.256 and 10.0.0.25", "x@y @z.com a@@b.c", None, "", "a" * 50_000 + "@", "7" * 200_000 + "x"]
    got = {r["row"]["doc_id"]: r["found"] for r in personal.personal_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    said = [[(personal.KINDS[s["kind"]], rows[i][s["start"] : s["end"]]) for s in got[i]] for i in range(len(rows))]
    assert said == [[("email", "a.b@mail.example.com"), ("phone", "+1 (438) 555-5817")], [("card", "4111 1111 1111 1111"), ("ip", "10.0.0.25")], [], [], [], [], []]
    masked = {r["doc_id"]: r["text"] for r in personal.masked_documents(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).collect()}
    assert masked[0] == "mail <email> or call <phone> now" and masked[3] is None


def test_a_token_around_card_digits_is_masked_whole(spark):
    # Made-up tokens; the last two hold 16 digits that pass for a card, inside and at the start.
    rng = random.Random(2)
    tokens = ["c" + "".join(rng.choice("0123456789abcdef") for _ in range(38)) + "d" for _ in range(40)]
    tokens += ["9fbc02ad7e4111111111111111e5d0a6c38b7f1a", "4111111111111111e5d0a6c38b7f1a9fbc02ad7e"]
    docs = spark.createDataFrame([(i, f"the secret token {t} is here") for i, t in enumerate(tokens)], "doc_id long, text string")
    masked = {r["doc_id"]: r["text"] for r in personal.masked_documents(docs).collect()}
    assert masked[40] == "the secret token <secret> is here" and masked[41] == "the secret token <card> is here"
    found = {r["row"]["doc_id"]: [(personal.KINDS[s["kind"]], s["end"] - s["start"]) for s in r["found"]] for r in personal.personal_spans(docs).collect()}
    assert found[40] == [("secret", 40), ("card", 16)] and found[41] == [("card", 16), ("secret", 40)]


def test_labeler_reliabilities_are_recovered():
    # Simulated labelers with known accuracy vote on 20,000 spans.
    rng = np.random.default_rng(3)
    truth, right = rng.random(20_000) < 0.6, [0.95, 0.8, 0.7]
    votes = np.stack([np.where(rng.random(20_000) < p, truth, ~truth) * 2 for p in right], axis=1)
    outcome, back, n = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    chance, told = personal.reliabilities(outcome, n.astype(float))
    assert np.allclose(chance[:, 1, 2], right, atol=0.05) and ((told[back.ravel()] > 0.5) == truth).mean() > 0.93


def test_sentencepiece_round_trip(spark, docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    encoded = pieces.encoded_texts(docs, vocabulary("piece_bpe_32k.model"))
    for r in encoded.withColumn("back", pieces.decoded(encoded["ids"], vocabulary("piece_bpe_32k.model"))).collect():
        assert r["ids"] == library.encode(r["text"] or "") and r["back"] == (r["text"] or "")


@pytest.mark.parametrize("sent", [0, 3, 200_000])
def test_pieces_of_texts_without_blanks(spark, monkeypatch, sent):
    import sentencepiece

    monkeypatch.setattr(pieces, "MOST_SENT", sent)
    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    told = ["今日は天気がいいですね。" * 30, "在没有空格的文字中也要切分" * 20, "-" * 150, "a=" + "the" * 90 + "\n\n#!", "  two  blanks ", " ", "▁", "\n", None, "", "x\0y"]
    rows = spark.createDataFrame([(i, t, "other") for i, t in enumerate(told * 2)], "key long, text string, ids string")
    got = {r["key"]: r["ids"] for r in pieces.encoded_texts(rows, vocabulary("piece_bpe_32k.model")).collect()}
    assert [got[i] for i in range(len(got))] == [library.encode(t or "") for t in told * 2]
    assert pieces.encoded_texts(rows.limit(0), vocabulary("piece_bpe_32k.model")).count() == 0


def test_a_task_makes_few_sets_at_once():
    # Made-up words, 4 MB of them.
    told = [" ".join(f"w{i * j}" for j in range(500)) for i in range(1000)]
    batch = pa.RecordBatch.from_arrays([pa.array(range(1000), pa.int64()), pa.array(told)], names=["id", "text"])
    common = np.zeros(shingles.BUCKETS, np.uint8)
    for step in (shingles._sets(5, 80, common), shingles._whole_sets(5, common)):
        made = [*step(iter([batch]))]
        assert max(x.num_rows for x in made) < 500
        assert [i for x in made for i in x.column(0).to_pylist()] == [*range(1000)]


def test_texts_are_encoded_where_they_are(spark):
    import sentencepiece

    model = vocabulary("piece_bpe_32k.model")
    # Made-up texts: drawn lines and words of all lengths around the limit for long ones.
    told = [f"{'=' * n} {'weather' * n}{'né😀' * (n % 5)}\n#{'-' * n}" for n in range(1, 80)]
    encoded = pieces.encoded_texts(spark.createDataFrame([(t,) for t in told], "text string"), model)
    assert "Exchange" not in encoded._jdf.queryExecution().toString()
    library = sentencepiece.SentencePieceProcessor(model_file=model)
    assert all(r["ids"] == library.encode(r["text"]) for r in encoded.collect())


def test_every_whole_document_is_encoded(spark, docs, tmp_path):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=vocabulary("piece_bpe_32k.model"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = by_id(queries.document_pieces(spark, str(tmp_path)))
    assert [got[i]["ids"] for i in range(len(texts()))] == [library.encode(t or "") for t in texts()]
    assert all(r["round_trip"] and r["n_pieces"] == len(r["ids"]) for r in got.values())
