"""Personal data in texts: exact patterns, and weakly supervised spans beside them.

Four kinds follow fixed patterns. Further candidates (access tokens, national
phone numbers) have no sure pattern, so three labelers vote on every candidate:
a pattern, a gazetteer and the words before it. Expectation-maximisation over
the corpus's vote counts estimates how reliable each labeler is, and its
verdicts train the logistic classifier that decides which candidates stay.
Votes have few different outcomes, so both fits read one small table of counts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.llm.prints import in_parts, with_row
from passflow.session import cut_lineage

KINDS = ["email", "ip", "card", "phone", "secret", "local_phone"]
N_BASE = 4
LABELERS = 3

_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
_SECRET = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{16,}")
_LOCAL_PHONE = re.compile(r"(?<![0-9+(])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])")

#: First digits of card networks, top-level domains of mail and prefixes of access tokens.
CARD_STARTS = ("34", "37", "4", "51", "52", "53", "54", "55", "60", "62", "65")
MAIL_ENDINGS = (".com", ".net", ".org", ".edu", ".gov", ".io", ".de", ".fr", ".es")
SECRET_STARTS = ("AKIA", "ghp_", "xox", "sk-", "eyJ")
#: Words before a span that speak for and against personal data.
FOR = re.compile(r"(?i)\b(?:token|key|secret|password|passwd|auth|mail|tel|phone|call|fax|card|contact|host|address|user)\b")
AGAINST = re.compile(r"(?i)\b(?:version|release|isbn|issn|figure|table|page|sha|commit|checksum|hash|section)\b")


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Mail addresses, leftmost first; each ``@`` is looked at once."""
    at, free = text.find("@"), 0
    while at >= 0:
        start, domain = at, _DOMAIN.match(text, at)
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if domain and start < at:
            yield start, domain.end()
            free = domain.end()
        at = text.find("@", max(at + 1, free))


def _small(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 4 and int(part or 0) <= 255


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans (start, kind, end) of the four exact kinds."""
    found = [(a, 0, z) for a, z in emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(map(_small, m[0].split(".")))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found)


def further_spans(text: str, base: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """Candidates without a sure pattern that reach beyond every exact span they touch.

    A token may hold digits that pass for a card; the token around them is a candidate all the same.
    """
    if not _DIGIT.search(text):
        return []
    found = [(m.start(), 4, m.end()) for m in _SECRET.finditer(text) if _DIGIT.search(m[0]) and not m[0].isdigit()]
    found += [(m.start(), 5, m.end()) for m in _LOCAL_PHONE.finditer(text)]
    return [x for x in found if not any(a <= x[0] and x[2] <= z for a, _, z in base)]


def votes(text: str, start: int, kind: int, end: int) -> int:
    """The labelers' votes as digits to base 3: 0 against, 1 none, 2 for."""
    span = text[start:end]
    if kind == 4:
        mixed = len(Counter(span)) >= 10 and sum(c.isdigit() for c in span) * 5 >= len(span)
        pattern, listed = 2 if mixed else 0, 2 if span.startswith(SECRET_STARTS) else 1
    elif kind == 0:
        pattern, listed = 2, 2 if span.lower().endswith(MAIL_ENDINGS) else 1
    elif kind == 2:
        pattern, listed = 2, 2 if span.startswith(CARD_STARTS) else 0
    elif kind == 1:
        pattern, listed = 2, 0 if span.startswith(("0.", "127.", "255.")) else 1
    else:
        pattern, listed = 2 if kind == 3 or "(" in span else 1, 1
    before = text[max(0, start - 40) : start]
    context = 0 if AGAINST.search(before) else 2 if FOR.search(before) else 1
    return pattern + 3 * listed + 9 * context


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.int32()), ("end", pa.int64()), ("votes", pa.int32())]))
    for batch in in_parts(batches, 1):
        rows = []
        for text in batch.column(1).to_pylist():
            base = base_spans(text or "")
            rows.append([{"start": a, "kind": k, "end": z, "votes": votes(text, a, k, z)}
                         for a, k, z in sorted(base + further_spans(text or "", base))])
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], names=["row", "found"])


def _digits(outcome: np.ndarray) -> np.ndarray:
    return np.stack([outcome // 3**i % 3 for i in range(LABELERS)], axis=1)


def reliabilities(vote: np.ndarray, n: np.ndarray, rounds: int = 50) -> tuple[np.ndarray, np.ndarray]:
    """Expectation-maximisation over vote outcomes.

    ``vote`` has a row of votes (0, 1, 2) per outcome, ``n`` its count. Returns
    P(vote | class) as (labeler, class, vote), and P(personal) per outcome. It
    starts from the majority, with one invented vote per cell against certainty.
    """
    personal = 1 / (1 + np.exp(-1.5 * (vote - 1).sum(axis=1)))
    for _ in range(rounds):
        weight = np.stack([(1 - personal) * n, personal * n])
        chance = np.array([[[1 + w[vote[:, i] == v].sum() for v in range(3)] for w in weight] for i in range(LABELERS)])
        chance = chance / chance.sum(axis=2, keepdims=True)
        prior = (weight.sum(axis=1) + 1) / (n.sum() + 2)
        log = np.log(prior)[:, None] + sum(np.log(chance[i][:, vote[:, i]]) for i in range(LABELERS))
        personal = 1 / (1 + np.exp(np.clip(log[0] - log[1], -50, 50)))
    return chance, personal


def span_classifier(counts: dict[tuple[int, int], int]) -> np.ndarray:
    """Which (kind, votes) stay, as a table of len(KINDS) x 27, from their counts in the corpus."""
    everything = np.array([(k, v) for k in range(len(KINDS)) for v in range(3**LABELERS)])
    def features(rows: np.ndarray) -> np.ndarray:
        vote = _digits(rows[:, 1])
        return np.hstack([np.ones((len(rows), 1)), vote == 0, vote == 2, np.eye(len(KINDS))[rows[:, 0]]]).astype(float)
    if not counts:
        return np.zeros((len(KINDS), 3**LABELERS), bool)
    seen = np.array(sorted(counts))
    n = np.array([counts[tuple(r)] for r in seen.tolist()], float)
    _, personal = reliabilities(_digits(seen[:, 1]), n)
    x, weight = features(seen), np.zeros(features(seen[:1]).shape[1])
    for _ in range(30):  # Newton steps with a ridge penalty of 1
        p = 1 / (1 + np.exp(-np.clip(x @ weight, -30, 30)))
        slope = x.T @ (n * (personal - p)) - weight
        weight = weight + np.linalg.solve((x * (n * p * (1 - p) + 1e-9)[:, None]).T @ x + np.eye(len(weight)), slope)
    return (features(everything) @ weight > 0).reshape(len(KINDS), -1)


_FOUND = "found array<struct<start: long, kind: int, end: long, votes: int>>"


def _trained(found: DataFrame) -> np.ndarray:
    """The classifier for the candidates in ``found``, whose outcomes number at most 27 a kind."""
    counts = found.select(F.explode("found").alias("s")).groupBy("s.kind", "s.votes").count().collect()
    return span_classifier({(r["kind"], r["votes"]): r["count"] for r in counts})


def personal_spans(docs: DataFrame) -> DataFrame:
    """Personal data of every text of ``docs``.

    Returns ``row`` (all input columns but ``text``) and ``found``: ``start``, ``kind`` (index in ``KINDS``)
    and ``end`` in code points, end exclusive, sorted by start, then kind. The first four kinds are exact and
    always stay; others stay if the classifier says so. Null and empty texts have none.
    """
    row = F.struct(*[docs[c] for c in docs.columns if c != "text"])
    source = docs.select(row.alias("row"), "text")
    found = cut_lineage(source.mapInArrow(_find, with_row(source, _FOUND)))
    stays = _trained(found)
    good = F.array(*[F.lit(i) for i, s in enumerate(stays.ravel()) if s], F.lit(-1))
    return found.select("row", F.filter("found", lambda s: (s["kind"] < N_BASE) | F.array_contains(good, s["kind"] * 3**LABELERS + s["votes"])).alias("found"))


def masked(text: str | None, spans: list[dict]) -> str | None:
    """``text`` with every span replaced by its kind in angle brackets; of overlapping spans the first names it."""
    if not spans:
        return text
    out, at = [], 0
    for span in spans:
        if span["start"] >= at:
            out += [text[at : span["start"]], f"<{KINDS[span['kind']]}>"]
        at = max(at, span["end"])
    return "".join([*out, text[at:]])


def masked_documents(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in ``text`` masked by its kind; other columns and null texts stay.

    Texts are searched twice, once to train the classifier and once to mask, and are never shuffled.
    """
    source = docs.select(F.struct(F.lit(0).alias("none")).alias("row"), "text")
    stays = _trained(source.mapInArrow(_find, with_row(source, _FOUND)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_parts(batches, 1):
            texts = []
            for text in batch.column(1).to_pylist():
                base = base_spans(text or "")
                more = [s for s in further_spans(text or "", base) if stays[s[1], votes(text, *s)]]
                texts.append(masked(text, [{"start": a, "kind": k, "end": z} for a, k, z in sorted(base + more)]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["row", "text"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"), "text")
    done = rows.mapInArrow(run, with_row(rows, "text string"))
    return done.select(*[F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns])
