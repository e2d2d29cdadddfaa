"""Token counts and ids of a byte-level BPE vocabulary, piece by piece.

Byte-level BPE first splits a text into pieces (words with their leading blank,
numbers, runs of marks, white space) and merges inside each piece alone. Most
pieces return again and again, so a piece is merged once and looked up after.
Counting needs less still: a vocabulary string that encodes alone as one token
counts one, with no merge at all. Those strings are proved beforehand by
encoding each.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Code points below U+0250 by class, and the general punctuation that counts as marks.
_LETTER = "A-Za-zªµºÀ-ÖØ-öø-ɏ"
_NUMBER = "0-9²³¹¼½¾"
_BLANK = r"\t-\r \x85\xa0"
_PIECE = re.compile(rf" ?[{_LETTER}]+|'(?:[stmd]|re|ve|ll)| ?[{_NUMBER}]+| ?[^{_BLANK}{_LETTER}{_NUMBER}]+"
                    rf"|[{_BLANK}]+(?![^{_BLANK}])|[{_BLANK}]")
#: Texts with other characters are left to the tokenizer library as a whole.
_OTHER = re.compile("[^\x00-ɏ‐-‧‰-⁞]")
#: Pieces that a worker remembers before it forgets all but those of its latest texts.
MEMORY = 200_000


def read_tokenizer(path: str) -> str:
    """A tokenizer file's text, read where the job is planned and sent to the tasks."""
    with open(path, encoding="utf-8") as file:
        return file.read()


@lru_cache(maxsize=2)
def load(definition: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return Tokenizer.from_str(definition)


def _splits_alike(definition: str) -> bool:
    """Whether the tokenizer splits texts as ``_PIECE`` does: byte level, nothing before or after."""
    import json

    parts = json.loads(definition)
    first = parts.get("pre_tokenizer") or {}
    return (first.get("type") == "ByteLevel" and not first.get("add_prefix_space") and first.get("use_regex", True)
            and not parts.get("normalizer") and parts["model"]["type"] == "BPE")


def whole_tokens(definition: str) -> frozenset[str]:
    """Vocabulary strings that encode alone as exactly one token."""
    tokenizer = load(definition)
    own = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
    words = [tokenizer.decode([i]) for i in range(tokenizer.get_vocab_size())]
    words = [w for w in dict.fromkeys(words) if w and "�" not in w and w not in own]
    return frozenset(w for w, e in zip(words, tokenizer.encode_batch(words, add_special_tokens=False)) if len(e.ids) == 1)


class PieceTable:
    """What each piece comes to (``value`` of its ids), merged once and remembered."""

    def __init__(self, definition: str, value: Callable[[list[int]], object], known: dict[str, object] | None = None):
        self._tokenizer = load(definition)
        self._value = value
        self._fixed = known or {}
        self._table = dict(self._fixed)
        self._special = [t.content for t in self._tokenizer.get_added_tokens_decoder().values()]
        self._alike = _splits_alike(definition)

    def values(self, texts: list[str]) -> Iterator[list]:
        """For each text the values of its pieces, in order."""
        whole = [not self._alike or _OTHER.search(t) is not None or any(s in t for s in self._special) for t in texts]
        pieces = [[] if w else _PIECE.findall(t) for t, w in zip(texts, whole)]
        seen = set().union(*pieces)
        if len(self._table) > MEMORY + len(self._fixed):
            self._table = self._fixed | {p: self._table[p] for p in seen if p in self._table}
        new = list(seen.difference(self._table))
        for piece, got in zip(new, self._tokenizer.encode_batch(new, add_special_tokens=False)):
            self._table[piece] = self._value(got.ids)
        look = self._table.__getitem__
        for text, own, left in zip(texts, pieces, whole):
            yield [self._value(self._tokenizer.encode(text, add_special_tokens=False).ids)] if left else list(map(look, own))


def runs(texts: list[str | None], size: int = 1 << 20) -> Iterator[list[str]]:
    """Texts in runs of about ``size`` characters; nulls are empty."""
    run, n = [], 0
    for text in texts:
        run.append(text or "")
        n += len(run[-1])
        if n >= size:
            yield run
            run, n = [], 0
    if run:
        yield run


_TABLES: dict[tuple, PieceTable] = {}


def _table(kind: str, definition: str, value, known=None) -> PieceTable:
    """One table per worker process, kept between tasks."""
    key = (kind, hash(definition))
    if key not in _TABLES:
        _TABLES[key] = PieceTable(definition, value, known)
    return _TABLES[key]


def ids_as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def id_table(definition: str) -> PieceTable:
    """Pieces as little-endian 32-bit ids."""
    return _table("ids", definition, ids_as_bytes)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Tokens of every whole text of ``docs`` (``doc_id``, ``text``).

    Returns ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit``, one
    row per input row. A null text counts as empty: no bytes, no tokens. Special
    strings inside a text count as the tokenizer library counts them by default.
    """
    definition = read_tokenizer(tokenizer_file)
    whole = whole_tokens(definition)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = _table("counts", definition, len, dict.fromkeys(whole, 1))
        for batch in batches:
            counts = [sum(v) for some in runs(batch.column(1).to_pylist()) for v in table.values(some)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                             names=["doc_id", "n_bytes", "n_tokens"])

    sized = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    return (sized.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
