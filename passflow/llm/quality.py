"""Line-first cleaning and whole-document quality rules.

Every line is judged alone: lines whose words mostly end in stray marks, lists
of links, menus, shouted lines, known notices and lines said before in the same text
fail. Failed lines are removed, and a text that loses too much of itself is
rejected, whatever its lines failed for. Texts that are very short or repeat
their own phrases are rejected beforehand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from passflow.llm.prints import Prints, U, mix, packs, with_row
from passflow.llm.shingles import word_bounds

#: Notices that pages repeat and readers skip, in lower case. A short line that holds one is boilerplate.
NOTICE = re.compile("|".join([
    # Rights and licences, the latter where they open the line: prose says that something *was* released under a name.
    "all rights reserved", "alle rechte vorbehalten", "tous droits réservés", "(?:todos los )?derechos reservados",
    r"(?:copyright|\(c\)|©) *(?:\(c\)|©)? *[12][0-9]{3}\b", r"licen[cs]ed under", "lizenziert unter",
    r"^\W*(?:(?:this|the|all)(?: [\w'-]+){1,4} (?:is|are) )?(?:released|distributed|published|provided|shared|(?:made )?available)"
    r"(?: [\w'-]+){0,3} under .*\b(?:licen[cs]es?|[al]?gpl|mit|bsd|apache|cc|creative commons|public domain)\b",
    r"^\W*(?:spdx-)?licen[cs]e(?:-identifier)?: ",
    # Policies, consent and calls to act.
    r"\bterms (?:of|and) (?:service|use|conditions)\b", r"\b(?:privacy|cookies?) (?:policy|notice|settings)\b", r"\b(?:uses?|accept)(?: all)? cookies\b",
    r"\b(?:subscribe|sign up)\b.* newsletter\b", r"\bclick here\b"]))
#: Marks between the entries of a navigation line, each a word of its own.
SEPARATORS = [int.from_bytes(mark.encode(), "big") for mark in ("|", ">", "/", "»", "›", "·", "•", "→", "::", ">>")]


@dataclass(frozen=True)
class LineRules:
    """Limits of the line rules, in percent unless named otherwise."""

    stray_marks: int = 30      #: words that end in marks such as ``***`` or ``!!``
    links: int = 20            #: words that are marks between entries
    shouted: int = 70          #: capital letters among ASCII letters
    least_words: int = 4       #: shorter lines are not judged by shares
    menu_lines: int = 4        #: lines in a row that are a menu if each is an entry
    menu_words: int = 3        #: longest entry
    menu_bytes: int = 24       #: longest entry; keeps lines of scripts without blanks
    notice_words: int = 20     #: longest line that a notice condemns
    lost: int = 40             #: word characters a text may lose to failed lines


def _table(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


_SYMBOL, _STRAY = _table(b"#*$%&|<>"), _table(b"#*$%&<>!")
_UPPER, _LETTER = _table(bytes(range(65, 91))), _table(bytes([*range(65, 91), *range(97, 123)]))


def _sums(flags: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(flags)])


def _seen_before(owner: np.ndarray, name: np.ndarray) -> np.ndarray:
    """Whether an equal name of the same owner stands earlier."""
    _, first, back = np.unique(mix(name + owner.astype(np.uint64) * U(0xD1B54A32D192ED03)), return_index=True, return_inverse=True)
    return first[back] != np.arange(len(name))


def _separators(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Which words are marks between entries."""
    found, size = np.zeros(len(start), bool), end - start
    at = np.flatnonzero(size <= 3)
    value = data[start[at]].astype(np.int64)
    for i in (1, 2):
        more = size[at] > i
        value[more] = value[more] << 8 | data[start[at[more]] + i]
    found[at] = np.isin(value, SEPARATORS)
    return found


def _menus(entry: np.ndarray, owner: np.ndarray, least: int) -> np.ndarray:
    """Which lines are among ``least`` or more entries in a row of the same text."""
    if not len(entry):
        return entry
    run = np.cumsum(np.concatenate([[0], (entry[1:] != entry[:-1]) | (owner[1:] != owner[:-1])]))
    return entry & (np.bincount(run)[run] >= least)


def repeated_words(words: np.ndarray, n_words: np.ndarray, size: int = 5) -> np.ndarray:
    """For each text, how many words lie in windows of ``size`` words found twice or more in it."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(len(n_words), np.int64)
    text = np.repeat(np.arange(len(n_words)), n_words)
    window = np.zeros(n, np.uint64)
    for i in range(size):
        window = window * U(0x9E3779B97F4A7C15) + words[i : i + n]
    at = np.flatnonzero(text[:n] == text[size - 1 :])
    _, back, count = np.unique(mix(window[at] + text[at].astype(np.uint64) * U(0xD1B54A32D192ED03)), return_inverse=True, return_counts=True)
    twice = at[count[back] > 1]
    edge = np.bincount(twice, minlength=len(words) + 1) - np.bincount(twice + size, minlength=len(words) + 1)
    return np.bincount(text, weights=np.cumsum(edge)[: len(words)] > 0, minlength=len(n_words)).astype(np.int64)


def _judge(data: np.ndarray, ends: np.ndarray, rules: LineRules) -> tuple[dict[str, np.ndarray], list[bytes]]:
    start, end, n_words = word_bounds(data, ends)
    begins = np.concatenate([[0], ends[:-1]])
    chars = _sums((data & 0xC0) != 0x80)
    word_text = np.repeat(np.arange(len(ends)), n_words)
    word_chars = chars[end] - chars[start]
    prints = Prints(data)

    # Lines end at each line feed and at each text's end.
    feeds = np.flatnonzero(data == 10)
    line_end = np.sort(np.concatenate([feeds, ends]))
    line_text = np.concatenate([np.searchsorted(ends, feeds, side="right"), np.arange(len(ends))])
    line_text.sort()
    opens = np.ones(len(line_end), bool)
    opens[1:] = line_text[1:] != line_text[:-1]
    line_start = np.where(opens, begins[line_text], np.concatenate([[0], line_end[:-1] + 1]))
    first, last = np.searchsorted(start, line_start), np.searchsorted(start, line_end)
    words = last - first
    full = words > 0
    again = np.zeros(len(line_end), bool)
    again[full] = _seen_before(line_text[full], prints.of(line_start[full], line_end[full]))

    share = lambda flags: np.diff(_sums(flags)[np.stack([first, last])], axis=0)[0] * 100
    marked = _STRAY[data[end - 1]] & (end - start > 1) if len(end) else np.zeros(0, bool)
    bars = _separators(data, start, end)
    opening = first[full]
    bars[opening] &= data[start[opening]] == 124  # others that open a line are bullets and quotes
    upper, letters = (_sums(t[data])[np.stack([line_start, line_end])] for t in (_UPPER, _LETTER))
    # Two entries and a mark make three words; without a capital they may be a formula.
    titled = np.zeros(len(line_end), bool)
    titled[full] = _UPPER[data[start[opening]]] | (data[start[opening]] >= 128)
    linked = (share(bars) > rules.links * words) & ((words >= rules.least_words) | (words == 3) & titled)
    entry = words[full] <= rules.menu_words
    closing = end[last[full] - 1]
    for edge in (data[start[opening]], data[closing - 1]):
        entry &= _LETTER[edge] | (edge >= 128)
    menu = np.zeros(len(line_end), bool)
    menu[full] = _menus(entry & (closing - start[opening] <= rules.menu_bytes), line_text[full], rules.menu_lines)
    fails = linked | menu | (words >= rules.least_words) & (
        (share(marked) > rules.stray_marks * words)
        | ((upper[1] - upper[0]) * 100 > rules.shouted * np.maximum(letters[1] - letters[0], 1)))
    raw = data.tobytes()
    notice = np.zeros(len(fails), bool)
    for i in np.flatnonzero(full & ~fails & ~again & (words <= rules.notice_words)).tolist():
        notice[i] = NOTICE.search(raw[line_start[i] : line_end[i]].decode().lower()) is not None
    fails |= again | notice

    word_sums = _sums(word_chars)
    lost = np.bincount(line_text, weights=np.where(fails, word_sums[last] - word_sums[first], 0), minlength=len(ends)).astype(np.int64)
    total = np.bincount(word_text, weights=word_chars, minlength=len(ends)).astype(np.int64)
    symbols = _sums(_SYMBOL[data])
    found = {
        "n_words": n_words, "word_chars": total, "n_symbols": symbols[ends] - symbols[begins],
        "n_dup_lines": np.bincount(line_text[again], minlength=len(ends)),
        "n_repeat_words": repeated_words(prints.of(start, end), n_words),
        "lost_chars": lost,
    }
    cleaned, upto = [], np.searchsorted(line_text, np.arange(len(ends) + 1))
    touched = np.bincount(line_text[fails], minlength=len(ends)) > 0
    for i, (a, z) in enumerate(zip(upto, upto[1:])):
        cleaned.append(b"\n".join(raw[line_start[j] : line_end[j]] for j in range(a, z) if not fails[j]) if touched[i] else raw[begins[i] : ends[i]])
    return found, cleaned


_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "lost_chars"]


def judged_documents(docs: DataFrame, rules: LineRules = LineRules()) -> DataFrame:
    """Quality figures and verdict of every text of ``docs`` (``doc_id``, ``text``, others passed on in ``row``).

    Returns ``row`` (all input columns but ``text``), the counts, ``base_failed`` (fewer than 10 words, or over
    20 % of the words in phrases found twice), ``kept`` and ``cleaned``, the text without its failed lines.
    A null or empty text has no words and is rejected.
    """
    source = docs.select("text", F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for top, bottom, data, ends in packs(batch.column(0)):
                found, cleaned = _judge(data, ends, rules)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(1)[top:bottom], *(pa.array(found[c].astype(np.int64)) for c in _COUNTS), pa.array(cleaned, pa.binary()).cast(pa.string())],
                    names=["row", *_COUNTS, "cleaned"])

    schema = with_row(source, ", ".join(f"{c} long" for c in _COUNTS) + ", cleaned string")
    return (source.mapInArrow(run, schema)
            .withColumn("base_failed", F.expr("n_words < 10 or 100 * n_repeat_words > 20 * n_words"))
            .withColumn("kept", ~F.col("base_failed") & F.expr(f"100 * lost_chars <= {rules.lost} * word_chars")))
