"""SentencePiece encoding and decoding: pieces are looked up and merged by a fold.

Byte-pair models define the pieces of a text by merges: of all neighbours that together
are a piece, the best-scored pair first, the leftmost of equals. The sum of scores that a
Viterbi path would maximise is defined for unigram models only and gives other
pieces here, so the fold merges.

No piece reaches from a word's end into the next blank, so words are encoded each for
itself. The piece table is small and goes to all tasks. There the neighbours in all new words are
looked up in it together, and the words are merged side by side. A task remembers a bounded number
of words. Texts and words stay where they are: nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from passflow.llm.prints import Prints, with_row

BLANK = "▁"
#: Words whose ids are sent to all tasks: the first pieces of the model, which are frequent words.
MOST_SENT = 200_000
#: Words that a task remembers at once.
MOST_KEPT = 400_000
#: Texts encoded at once.
ROWS = 256
#: Longer words, such as drawn lines or texts without blanks, are merged one by one, which takes fewer steps for them.
LONG = 64
#: The rank of neighbours that are no piece together.
NEVER = 1 << 30


def _load(model_file: str):
    import sentencepiece

    return sentencepiece.SentencePieceProcessor(model_file=model_file)


def piece_table(model_file: str) -> pd.DataFrame:
    """``piece``, ``id`` and ``rank`` (0 is merged first) of every piece that text can hold, by rank."""
    model = _load(model_file)
    size = range(model.get_piece_size())
    plain = [i for i in size if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    ranks = {s: r for r, s in enumerate(sorted({model.get_score(i) for i in plain}, reverse=True))}
    rows = [(model.id_to_piece(i), i, ranks[model.get_score(i)]) for i in plain]
    return pd.DataFrame(rows, columns=["piece", "id", "rank"]).sort_values("rank", kind="stable")


_WORD = re.compile(" *[^ ]+| +")


def _words(text: str | None) -> list[str]:
    """Words with the blanks before them."""
    return _WORD.findall(" " + text.replace(BLANK, " ")) if text else []


def _long_word(word: str, ranks: dict[str, int]) -> list[int]:
    """Where the pieces of ``word`` begin.

    A merge is due when its span holds exactly two pieces; spans that earlier merges broke are passed over.
    """
    n = len(word)
    after, before = [*range(1, n + 1), n + 1], [*range(-1, n)]
    due = [(ranks[pair], i, i + 2) for i in range(n - 1) if (pair := word[i : i + 2]) in ranks]
    heapify(due)
    while due:
        _, start, end = heappop(due)
        middle = after[start]
        if middle >= end or after[middle] != end:
            continue
        after[start], after[middle], before[end] = end, n + 1, start
        if start and (wider := word[before[start] : end]) in ranks:
            heappush(due, (ranks[wider], before[start], end))
        if end < n and (wider := word[start : after[end]]) in ranks:
            heappush(due, (ranks[wider], start, after[end]))
    borders = [0]
    while after[borders[-1]] < n:
        borders.append(after[borders[-1]])
    return borders


class _Pieces:
    """The piece table, looked up by fingerprints of UTF-8 bytes."""

    def __init__(self, table: pd.DataFrame, first_byte: int):
        octets = [p.encode() for p in table["piece"]]
        ends = np.cumsum([len(x) for x in octets])
        keys = Prints(np.frombuffer(b"".join(octets), np.uint8)).of(np.concatenate([[0], ends[:-1]]), ends)
        order = np.argsort(keys)
        self._keys, self._id, self._rank = keys[order], table["id"].to_numpy()[order], table["rank"].to_numpy()[order]
        self._ranks, self._first_byte = dict(zip(table["piece"], table["rank"].tolist())), first_byte

    def _found(self, prints: Prints, start: np.ndarray, end: np.ndarray, value: np.ndarray, other: int) -> np.ndarray:
        """``value`` of the pieces that stand from ``start`` to ``end``, ``other`` where there is none."""
        keys = prints.of(start, end)
        at = np.minimum(np.searchsorted(self._keys, keys), len(self._keys) - 1)
        return np.where(self._keys[at] == keys, value[at], other)

    def _merge(self, prints: Prints, start: np.ndarray, end: np.ndarray, word: np.ndarray, begins: np.ndarray) -> None:
        """Merge the characters of all words at once, one merge a word and step; clears ``begins`` inside pieces."""
        def ranked(i: np.ndarray) -> np.ndarray:
            """Ranks of the pieces that symbols ``i`` make with the next ones."""
            rank = np.full(len(i), NEVER)
            same = np.flatnonzero(word[i] == word[np.minimum(i + 1, len(word) - 1)])
            same = same[i[same] + 1 < len(word)]
            rank[same] = self._found(prints, start[i[same]], end[i[same] + 1], self._rank, NEVER)
            return rank

        due = ranked(np.arange(len(start)))
        while len(start):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            best = np.minimum.reduceat(due << 32 | np.arange(len(due)), first)
            merges = best >> 32 < NEVER
            at = best[merges] & 0xFFFFFFFF
            begins[start[at + 1]] = False
            end[at] = end[at + 1]
            left = np.repeat(merges, np.diff(first, append=len(word)))
            left[at + 1] = False
            at = (np.cumsum(left) - 1)[at]
            start, end, word, due = start[left], end[left], word[left], due[left]
            at = np.concatenate([at, at[at > 0] - 1])
            due[at] = ranked(at)

    def ids(self, words: list[str]) -> list[bytes]:
        """Ids of each word, as the bytes of 32-bit numbers."""
        if not words:
            return []
        words = [w.replace(" ", BLANK) for w in words]
        data = np.frombuffer("".join(words).encode(), np.uint8)
        chars = np.flatnonzero((data & 0xC0) != 0x80)
        sizes = np.array([*map(len, words)])
        upto = np.cumsum(sizes)
        prints, begins = Prints(data), np.zeros(len(data), bool)
        begins[chars] = True
        for i in np.flatnonzero(sizes > LONG).tolist():
            own = chars[upto[i] - sizes[i] : upto[i]]
            begins[own] = False
            begins[own[_long_word(words[i], self._ranks)]] = True
        short = np.repeat(sizes <= LONG, sizes)
        word = np.repeat(np.arange(len(words)), sizes)
        self._merge(prints, chars[short], np.append(chars[1:], len(data))[short], word[short], begins)

        start = np.flatnonzero(begins)
        end = np.append(start[1:], len(data))
        found = self._found(prints, start, end, self._id, -1)
        # A character without a piece of its own becomes its bytes.
        times = np.where(found < 0, end - start, 1)
        ids = np.repeat(found, times).astype(np.int32)
        ids[ids < 0] = data[np.repeat(found < 0, end - start)].astype(np.int32) + self._first_byte
        ends = 4 * np.concatenate([[0], np.cumsum(times)])[np.searchsorted(start, np.append(chars, len(data))[upto])]
        raw = ids.tobytes()
        return [raw[i:j] for i, j in pairwise([0, *ends.tolist()])]


def encoded_texts(rows: DataFrame, model_file: str, text: str = "text") -> DataFrame:
    """Encode column ``text`` of ``rows`` with a byte-pair SentencePiece model.

    Returns all columns and ``ids``, as the library gives them without begin and end marks. Null and empty texts
    have no ids. Repeated rows stay, and columns of any name may come along; one named ``ids`` is replaced.
    """
    table = piece_table(model_file)
    pieces = _Pieces(table, _load(model_file).piece_to_id("<0x00>"))
    frequent = [p.replace(BLANK, " ") for p in table["piece"][:MOST_SENT]]
    sent = dict(zip(frequent, pieces.ids(frequent)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = dict(sent)
        for batch in batches:
            for at in range(0, len(batch), ROWS):
                texts = [_words(t) for t in batch.column(1)[at : at + ROWS].to_pylist()]
                if len(known) > MOST_KEPT:
                    known = dict(sent)
                new = list(set().union(*texts) - known.keys())
                known.update(zip(new, pieces.ids(new)))
                done = [b"".join(map(known.__getitem__, words)) for words in texts]
                ends = np.cumsum([0, *(len(x) // 4 for x in done)])
                values = pa.array(np.frombuffer(b"".join(done), np.int32))
                yield pa.RecordBatch.from_arrays([batch.column(0)[at : at + ROWS], pa.ListArray.from_arrays(pa.array(ends, pa.int32()), values)],
                                                 names=["row", "ids"])

    source = rows.select(F.struct(*[rows[c] for c in rows.columns]).alias("row"), rows[text].alias("text"))
    return (source.mapInArrow(run, with_row(source, "ids array<int>"))
            .select(*[F.col("row")[c].alias(c) for c in rows.columns if c != "ids"], "ids"))


def decoded(ids: Column, model_file: str) -> Column:
    """The text that an array of ids stands for; null for null.

    Each id is looked up in an array of all pieces' bytes, as hexadecimal digits.
    """
    model = _load(model_file)
    octets = [model.id_to_piece(i)[3:5] if model.is_byte(i) else "" if model.is_control(i) or model.is_unknown(i)
              else model.id_to_piece(i).replace(BLANK, " ").encode().hex() for i in range(model.get_piece_size())]
    table = F.split(F.lit(",".join(octets)), ",")
    text = F.decode(F.unhex(F.array_join(F.transform(ids, lambda i: F.element_at(table, i + 1)), "")), "UTF-8")
    return F.regexp_replace(text, "^ ", "")
