"""Conversations of any common layout as one training format.

Datasets name the same things differently. Each row is fingerprinted by the
nested field paths it fills, and the fingerprints select a declared mapping to
canonical turns (``conv_id``, ``turn``, ``role``, ``text``). Turns are then written
between control strings. Control strings inside texts are escaped, so the
written text can be read back without loss.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Layouts in order of precedence: fields that must be filled, fields that may be, and the turns they make as
#: (role, fields whose texts are joined), as (list, role field, text field) or as (number, role, text) of the row's own turn.
#: A field with ``?`` must exist but may be null: a turn without text or number is still a turn.
LAYOUTS = {
    "row per turn": (["turn", "role?", "text?"], [], ("turn", "role", "text")),
    "messages": (["messages[].role", "messages[].content"], [], ("messages", "role", "content")),
    "conversations": (["conversations[].from", "conversations[].value"], [], ("conversations", "from", "value")),
    "prompt and response": (["prompt", "response"], ["system"], [("system", ["system"]), ("user", ["prompt"]), ("assistant", ["response"])]),
    "prompt and completion": (["prompt", "completion"], ["system"], [("system", ["system"]), ("user", ["prompt"]), ("assistant", ["completion"])]),
    "instruction": (["instruction", "output"], ["input", "system"],
                    [("system", ["system"]), ("user", ["instruction", "input"]), ("assistant", ["output"])]),
    "row per unnumbered turn": (["turn?", "role?", "text?"], [], ("turn", "role", "text")),
}
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

#: Control strings of this and other chat formats. All begin with ``<`` or ``[``.
OPEN, CLOSE = "<s>", "</s>"
CONTROLS = [OPEN, CLOSE, "[INST]", "[/INST]", "<<SYS>>", "<</SYS>>", "<|im_start|>", "<|im_end|>"]
_CONTROL = "(" + "|".join(re.escape(c[0]) + "(?=" + re.escape(c[1:]) + ")" for c in CONTROLS) + ")"
_TURN = re.compile(f"{OPEN}(.*?)\n(.*?){CLOSE}\n", re.DOTALL)


def field_paths(kind: T.DataType, at: str = "") -> Iterator[str]:
    """Paths of all leaves of a type; ``[]`` stands for a list's elements."""
    if isinstance(kind, T.StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{at}.{field.name}" if at else field.name)
    elif isinstance(kind, T.ArrayType):
        yield from field_paths(kind.elementType, at + "[]")
    else:
        yield at


def fingerprint(paths: list[str]) -> str:
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def _filled(paths: list[str]) -> Column:
    """Fingerprint of those of ``paths`` that a row fills; null fields and empty lists don't count."""
    holds = lambda p: F.size(p.split("[]")[0]) > 0 if "[]" in p else F.col(p).isNotNull()
    return F.sha2(F.array_join(F.array_compact(F.array(*[F.when(holds(p), F.lit(p)) for p in sorted(paths)])), "\n"), 256)


def canonical_turns(rows: DataFrame, id_column: str = "conv_id") -> DataFrame:
    """Turns of ``rows`` in any of the ``LAYOUTS``, which may be mixed.

    Returns ``conv_id``, ``turn``, ``role`` and ``text``. A row has the first layout whose required fields it fills,
    whatever else it fills; one that fits no layout has no turns. Null texts are empty, null roles too.
    """
    paths = set(field_paths(rows.schema))
    turns = F.lit(None).cast("array<struct<turn: bigint, role: string, text: string>>")
    for need, more, mapping in reversed(LAYOUTS.values()):
        if {p.rstrip("?") for p in need} <= paths:
            must = [p for p in need if not p.endswith("?")]
            made = _mapped(mapping, [p for p in need + more if p in paths])
            turns = F.when(_filled(must) == fingerprint(must), made).otherwise(turns) if must else made
    listed = rows.select(F.col(id_column).alias("conv_id"), F.explode(turns).alias("t"))
    return listed.select("conv_id", "t.turn", _role("t.role"), F.coalesce("t.text", F.lit("")).alias("text"))


def _role(name: str) -> Column:
    role = F.lower(F.coalesce(F.col(name), F.lit("")))
    for theirs, ours in ROLES.items():
        role = F.when(role == theirs, ours).otherwise(role)
    return role.alias("role")


def _mapped(mapping, present: list[str]) -> Column:
    turn = lambda i, role, text: F.struct(i.cast("long").alias("turn"), role.cast("string").alias("role"), text.cast("string").alias("text"))
    if mapping == ("turn", "role", "text"):
        return F.array(turn(*map(F.col, mapping)))
    if isinstance(mapping, tuple):
        items, role, text = mapping
        return F.transform(items, lambda m, i: turn(i, m[role], m[text]))
    turns = [F.when(F.coalesce(*fields).isNotNull(), F.struct(F.lit(role).alias("role"), F.concat_ws("\n", *fields).alias("text")))
             for role, fields in ((r, [F.col(f).cast("string") for f in fs if f in present]) for r, fs in mapping) if fields]
    return F.transform(F.array_compact(F.array(*turns)), lambda t, i: turn(i, t["role"], t["text"]))


def escaped(text: Column) -> Column:
    """Double every backslash and part every control string after its first character by a single one."""
    return F.regexp_replace(F.regexp_replace(text, r"\\", r"\\\\"), _CONTROL, r"$1\\")


def unescaped(text: str) -> str:
    return re.sub(r"\\(\\?)", r"\1", text)


def formatted_turns(turns: DataFrame) -> DataFrame:
    """Write canonical turns in the training format.

    Adds ``formatted``, whose texts joined by ``turn`` are the conversation, and ``loss_start`` and ``loss_chars``,
    the part of it that is trained on: what the assistant says, without its marks.
    """
    head = F.concat(F.lit(OPEN), escaped(F.regexp_replace("role", "\n", " ")), F.lit("\n"))
    body = escaped(F.col("text"))
    learnt = F.when(F.col("role") == "assistant", F.char_length(body)).otherwise(0)
    return turns.select("conv_id", "turn", "role", "text", F.concat(head, body, F.lit(CLOSE + "\n")).alias("formatted"),
                        F.char_length(head).alias("loss_start"), learnt.alias("loss_chars"))


def parsed(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a written conversation."""
    return [(unescaped(role), unescaped(text)) for role, text in _TURN.findall(formatted)]


class _Digest:
    """Running figures of one conversation; holds no text."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss = conv_id, hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0

    def add(self, formatted: str, start: int, length: int) -> None:
        for role, text in parsed(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        learnt = unescaped(formatted[start : start + length])
        self.loss.update(learnt.encode())
        self.loss_chars += len(learnt)
        self.formatted_chars += len(formatted)

    def row(self) -> tuple:
        return (self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.formatted_chars)


_DIGESTS = "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    names = [c.split()[0] for c in _DIGESTS.split(", ")]
    batch_of = lambda rows: pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names=names)
    now = None
    for batch in batches:
        done = []
        for conv_id, *turn in zip(*(batch.column(i).to_pylist() for i in range(4))):
            if now is None or now.conv_id != conv_id:
                done += [now.row()] if now else []
                now = _Digest(conv_id)
            now.add(*turn)
        if done:
            yield batch_of(done)
    if now:
        yield batch_of([now.row()])


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Read written conversations back and sum each up.

    Returns ``conv_id``, ``n_turns``, ``turns_sha256`` (of role, line feed, text, line feed per turn), ``loss_chars`` and ``loss_sha256``
    (of the text trained on) and ``formatted_chars``. Turns are taken by ``turn``, ties by role and text, and pass
    one at a time, so a conversation may be longer than a task's memory.
    """
    return (formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select(F.col("conv_id").cast("long"), "formatted", "loss_start", "loss_chars").mapInArrow(_digests, _DIGESTS))
