"""Conversations as training texts from which every turn can be read back.

A turn is written as ``### role: text</turn>`` and a line end. If a text has one of these
marks itself, or a backslash that would hide one, a parser reads something else than was
written. So each turn is parsed as soon as it is written, and escaped a little more until the
parser gives back what went in. Most texts need no escapes at all.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookfin.llm.frames import map_texts

OPEN, SAYS, CLOSE = "### ", ": ", "</turn>"
#: Role whose texts a model learns to write.
LEARNED = "assistant"
_ESCAPED = re.compile(r"\\([\\#<:])")
_PLAIN = r"\\[\\#<:]|\\(?![\\#<:])|#(?!## )|<(?!/turn>)"
TURN = re.compile(rf"### ((?:[^\\#<:]|{_PLAIN}|:(?! ))*+): ((?:[^\\#<]++|{_PLAIN})*+)</turn>\n")
_MARKS, _ROLE_MARKS = re.compile("(?=### |</turn>)"), re.compile("(?=### |</turn>|: )")


def unescaped(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def parsed(text: str) -> list[tuple[str, str]] | None:
    """Role and text of each turn of a written conversation, or None if it isn't one."""
    turns, at = [], 0
    while at < len(text):
        m = TURN.match(text, at)
        if m is None:
            return None
        turns.append((unescaped(m[1]), unescaped(m[2])))
        at = m.end()
    return turns


def _attempts(role: str, text: str) -> Iterator[tuple[str, str]]:
    """``role`` and ``text`` as they are, with escaped marks, and with escaped backslashes too."""
    yield role, text
    yield _ROLE_MARKS.sub(r"\\", role), _MARKS.sub(r"\\", text)
    yield _ROLE_MARKS.sub(r"\\", role.replace("\\", "\\\\")), _MARKS.sub(r"\\", text.replace("\\", "\\\\"))


def written(role: str, text: str) -> tuple[str, int, int]:
    """A turn as written, and where its text starts and ends in that."""
    for own_role, own_text in _attempts(role, text):
        head = f"{OPEN}{own_role}{SAYS}"
        turn = f"{head}{own_text}{CLOSE}\n"
        if parsed(turn) == [(role, text)]:
            return turn, len(head), len(head) + len(own_text)
    raise ValueError(f"the turn {role!r}, {text!r} can't be read back")


def _write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, places, roles, texts = (c.to_pylist() for c in batch.columns)
        turns = [written(*x) for x in zip(roles, texts)]
        loss = [({"start": a, "end": b} if role == LEARNED else None) for role, (_, a, b) in zip(roles, turns)]
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.int64()), pa.array([t for t, *_ in turns], pa.string()), pa.array(loss, pa.struct([("start", pa.int64()), ("end", pa.int64())]))], ["conv_id", "place", "formatted", "loss"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for key, place, text, loss in zip(*(c.to_pylist() for c in batch.columns)):
            learned = None if loss is None else unescaped(text[loss["start"] : loss["end"]])
            rows += [(key, place, role, said, learned) for role, said in parsed(text)]
        names, kinds = ["conv_id", "place", "role", "text", "learned"], [pa.int64(), pa.int64(), *[pa.string()] * 3]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names)


def formatted_turns(turns: DataFrame) -> DataFrame:
    """Training texts of the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), one row for each turn.

    The ``formatted`` of a conversation's rows, joined in order of ``place``, are its text.
    ``loss`` has ``start`` and ``end`` (characters, end exclusive) of what a model learns to
    write, which are the assistant's texts; it is missing elsewhere.

    Turns are in order of ``turn``, missing numbers first, then by role and text. Missing roles
    and texts are written as empty ones. Repeated rows are written each time. Turns without
    ``conv_id`` make up one conversation. An empty table gives no rows; other columns are ignored.
    """
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    place = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text")).cast("long")
    return map_texts(rows.select("conv_id", place.alias("place"), "role", "text"), _write, "conv_id long, place long, formatted string, loss struct<start: long, end: long>")


def turns_read_back(formatted: DataFrame) -> DataFrame:
    """``conv_id``, ``place``, ``role``, ``text`` and ``learned`` (the text under ``loss``) of formatted turns."""
    return map_texts(formatted.select("conv_id", "place", "formatted", "loss"), _read, "conv_id long, place long, role string, text string, learned string")
