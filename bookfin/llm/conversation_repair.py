"""Conversations with blank, repeated, cut-off, missing and misattributed turns, put right by as few edits as possible."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfin.llm.alignment import DELETE, GONE, INSERT, OTHER, align, new_roles
from bookfin.llm.frames import map_texts
from bookfin.llm.ordered import by_key, in_batches, in_order

WHITE = " \t\n\v\f\r"
FAULTS = ("blank", "duplicate", "truncated")
_AUDIT = pa.schema([("conv_id", pa.int64()), ("cost", pa.int64()), ("audit", pa.string())])
_EDIT = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("place", pa.int64()), ("edit", pa.string()), ("new_role", pa.string())])


def placed_turns(turns: DataFrame) -> DataFrame:
    """``turns`` with their ``place`` in the conversation, their ``fault``, if any, and the ``initials`` of their speaker and the one before."""
    texts = turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    initial = F.substring("role", 1, 1)
    placed = texts.withColumns({
        "place": F.row_number().over(order).cast("long"),
        "before": F.lag(initial).over(order),
        "opens_turn": F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(order)),
    })
    copy = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("place"))
    bare = F.rtrim("text", F.lit(WHITE))
    fault = F.when(bare == "", "blank").when(copy > 1, "duplicate").when(~F.right(bare, F.lit(1)).isin(".", "!", "?"), "truncated")
    return placed.withColumns({"fault": fault, "initial": initial})


def _code() -> Column:
    """A turn as the aligner sees it."""
    speaker = F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise(OTHER)
    return F.when(F.col("fault").isin("blank", "duplicate"), GONE).when(F.col("fault") == "truncated", F.upper(speaker)).otherwise(speaker)


def _align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return in_batches(((key, *align("".join(code for _, code in own))) for key, own in by_key(batches)), _AUDIT)


def _steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for key, own in by_key(batches):
            for (edits,) in own:
                place = 0
                for step, (edit, role) in enumerate(zip(edits, new_roles(edits))):
                    place += edit != INSERT
                    yield key, step, None if edit == INSERT else place, edit, role

    return in_batches(rows(), _EDIT)


def conversation_audits(turns: DataFrame) -> DataFrame:
    """What is wrong with each conversation of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``), and the edits that mend it.

    Turns are read in order of ``turn``, missing numbers first, then by role and text. The
    first fault of a turn counts: ``blank``, ``duplicate`` (role and text were there before) or
    ``truncated`` (the last character isn't one of ``.!?``). ``gaps`` are missing turn numbers,
    ``illegal`` the pairs of neighbours whose roles don't follow each other. ``audit`` has one
    letter for each edit: Keep, Rerole (3), Delete (4), which blank and duplicate turns need, and
    Insert (3). Truncated turns that stay add 3 to the ``cost``. What is left has a user's and
    an assistant's turns by turns, maybe after one of the system. Of equally cheap edits,
    those that come first in the alphabet are taken.

    Roles are told apart by their first letter. Missing roles and texts count as empty ones.
    Repeated rows are duplicates. An empty table gives no rows; other columns are ignored.
    """
    placed = placed_turns(turns)

    def number(condition: Column) -> Column:
        return F.count_if(condition)

    illegal = F.col("before").isNotNull() & ~F.concat("before", "initial").isin("su", "ua", "au")
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - number(F.col("opens_turn")), F.lit(0))
    counts = placed.groupBy("conv_id").agg(gaps.alias("gaps"), *(number(F.col("fault").eqNullSafe(x)).alias(x) for x in FAULTS), number(illegal).alias("illegal"))
    audits = map_texts(in_order(placed.select("conv_id", "place", _code().alias("code")), "conv_id", "place"), _align, "conv_id long, cost long, audit string")
    return counts.join(audits, "conv_id")


def repaired_turns(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns of each conversation after the edits of its ``audits``: ``conv_id``, ``step`` (their order), ``edit``, ``turn``, ``role`` and ``text``.

    Inserted turns have an empty text and no turn number. ``turns`` are read as in ``conversation_audits``.
    """
    steps = map_texts(audits.select("conv_id", "audit"), _steps, "conv_id long, step long, place long, edit string, new_role string").where(F.col("edit") != DELETE)
    placed = placed_turns(turns).select("conv_id", "place", "turn", "role", "text")
    found = steps.join(placed, ["conv_id", "place"], "left")
    return found.select("conv_id", "step", "edit", "turn", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))
