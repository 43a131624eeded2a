"""Benchmark questions in documents, also with other numbers and names in them.

Numbers (with their units) and names become typed placeholders, in questions and
documents alike. Windows of eight such tokens are hashed, and those of documents join
those of questions. A bitmap of fixed size, which all tasks have, keeps back windows that
no question can have. A question counts as found if enough of its windows stand in one
stretch of the document, also with words added or left out between them, and if each
value in the question stands for the same value throughout that stretch. Questions of
four to seven tokens are found where a text has them word for word.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfin.llm.frames import map_texts
from bookfin.llm.letters import CAPITAL, SMALL
from bookfin.runtime import shared_root

WINDOW, LITERALS, SHORTEST = 8, 4, 4
#: Share of a question's windows, or number of them, that make a leak.
SHARE, ENOUGH = 0.5, 16
#: The bitmap has two to this power of bits.
BITS = 26
TEXT_KEY, BROADCAST = "_text_key", 1_000_000
UNITS = "km|cm|mm|kg|mg|ml|km/h|mph|miles?|met(?:er|re)s?|feet|inch(?:es)?|pounds?|hours?|minutes?|seconds?|days?|weeks?|years?|dollars?|euros?|percent"
TOKEN = re.compile(rf"[$€£]?\d+(?:[.,:/]\d+)*(?:\s?(?:{UNITS})\b|\s?%)?|[{CAPITAL}][{SMALL}]+(?:[ -][{CAPITAL}][{SMALL}]+)+(?![^\W\d_])|[^\W\d_]+")
SENTENCE_START = re.compile(r"(?:^|[.!?:]\s+|\n\s*)[^\W\d_]")
QUANTITY, NAME = (np.uint64(xxhash.xxh3_64_intdigest(x)) for x in ("quantity", "name"))
_PLACES = [np.uint64(x) for x in np.random.default_rng(8).integers(0, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)]


class _Codes(dict):
    """Hash of each token; quantities and names share one each. Capitalised words in a row are one name."""

    def __missing__(self, token: str) -> int:
        if len(self) > 300_000:
            self.clear()
        is_name = len(token) > 1 and token[0].isupper() and (token[1:].islower() or not token.isalpha())
        self[token] = code = int(QUANTITY if not token[0].isalpha() else NAME if is_name else xxhash.xxh3_64_intdigest(token.lower()))
        return code


def templates(text: str, codes: _Codes) -> tuple[list[str], np.ndarray, np.ndarray]:
    """A text's tokens, their codes and the hash of each window."""
    tokens = TOKEN.findall(SENTENCE_START.sub(lambda m: m[0].lower(), text))
    kinds = np.fromiter(map(codes.__getitem__, tokens), np.uint64, len(tokens))
    n = max(0, len(tokens) - WINDOW + 1)
    windows = np.zeros(n, np.uint64)
    for k, place in enumerate(_PLACES):
        windows += kinds[k : k + n] * place
    return tokens, kinds, windows


def _is_slot(kinds: np.ndarray) -> np.ndarray:
    return (kinds == QUANTITY) | (kinds == NAME)


def _short_windows(tokens: list[str], size: int) -> np.ndarray:
    """Hash of each run of ``size`` tokens, word for word."""
    words = np.array([xxhash.xxh3_64_intdigest(t.lower()) for t in tokens], np.uint64)
    n = max(0, len(words) - size + 1)
    return sum((words[k : k + n] * _PLACES[k] for k in range(size)), np.full(n, size, np.uint64))


def _values(tokens: list[str], slots: np.ndarray, place: int) -> list[str]:
    return [tokens[k] for k in range(place, place + WINDOW) if slots[k]]


def _asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of questions, with the values that stand in them."""
    codes = _Codes()
    for batch in batches:
        rows = []
        for item, text in zip(batch.column("item_id").to_pylist(), batch.column("text").to_pylist()):
            tokens, kinds, windows = templates(text, codes)
            if SHORTEST <= len(tokens) < WINDOW:
                rows.append((int(_short_windows(tokens, len(tokens)).view(np.int64)[0]), item, 0, 1, len(tokens), []))
            slots = _is_slot(kinds)
            usable = np.flatnonzero(WINDOW - np.convolve(slots, np.ones(WINDOW, int), "valid") >= LITERALS) if len(windows) else ()
            rows += [(int(windows.view(np.int64)[k]), item, int(k), len(usable), WINDOW, _values(tokens, slots, k)) for k in usable]
        yield _batch(rows, [("window", pa.int64()), ("item_id", pa.int64()), ("place", pa.int64()), ("n_windows", pa.int64()), ("size", pa.int64()), ("asked", pa.list_(pa.string()))])


def _batch(rows: list[tuple], columns: list[tuple[str, pa.DataType]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], kind) for k, (_, kind) in enumerate(columns)], [name for name, _ in columns])


def _bitmap(asked: DataFrame) -> np.ndarray:
    """A bit for the first ``BITS`` bits of each window, in an array of fixed size."""
    place = F.shiftrightunsigned("window", 64 - BITS)
    words = asked.groupBy(F.shiftright(place, 6).alias("word")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")).toArrow()
    found = np.zeros(1 << (BITS - 6), np.int64)
    found[words["word"].to_numpy()] = words["bits"].to_numpy()
    return found.view(np.uint64)


def _may_be_asked(windows: np.ndarray, bitmap: np.ndarray) -> np.ndarray:
    place = windows >> np.uint64(64 - BITS)
    return np.flatnonzero(bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63)) & np.uint64(1))


def _found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The share of a question that a text has; rows are the windows that both have, in order of text and question."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    found = []
    for (text, item), own in groupby(rows, itemgetter(0, 1)):
        shifts: dict[int, list[int]] = defaultdict(list)
        values, n_windows, most = {}, 1, 0
        for _, _, place, at, n_windows, asked, told in own:
            shifts[at - place].append(place)
            values[place, at - place] = list(zip(asked, told))
        for places in _stretches(shifts):
            pairs = {pair for x in places.items() for pair in values[x]}
            if len(places) >= min(ENOUGH, SHARE * n_windows) and len({a for a, _ in pairs}) == len(pairs):
                most = max(most, len(places))
        if most:
            found.append((text, item, most / n_windows))
    yield _batch(found, [(TEXT_KEY, pa.int64()), ("item_id", pa.int64()), ("share", pa.float64())])


def _stretches(shifts: dict[int, list[int]]) -> Iterator[dict[int, int]]:
    """Question windows that stand together in a document, each with its shift.

    ``shifts`` has the windows found at each distance between document and question. Words
    added or left out change the distance a little, so neighbouring ones are also taken
    together. A window found at several of them counts once, where most others are.
    """
    near: list[int] = []
    for shift in sorted(shifts):
        yield dict.fromkeys(shifts[shift], shift)
        if near and shift - near[-1] > WINDOW:
            yield from _together(shifts, near)
            near = []
        near.append(shift)
    yield from _together(shifts, near)


def _together(shifts: dict[int, list[int]], near: list[int]) -> Iterator[dict[int, int]]:
    if len(near) > 1:
        most = max(near, key=lambda x: len(shifts[x]))
        yield {p: x for x in sorted(near, key=lambda x: -abs(x - most)) for p in shifts[x]}


def leaked_texts(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """``item_id`` and ``share`` of the questions found in each text of ``docs``, by the text's hash."""
    shared_root(docs.sparkSession)
    rows = questions.where("text is not null and item_id is not null").select(F.col("item_id").cast("long").alias("item_id"), "text").distinct()
    asked = map_texts(rows, _asked, "window long, item_id long, place long, n_windows long, size long, asked array<string>").checkpoint()
    sizes = [r["size"] for r in asked.select("size").distinct().collect() if r["size"] < WINDOW]
    shared = docs.sparkSession.sparkContext.broadcast(_bitmap(asked))

    def told(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, bitmap = _Codes(), shared.value
        for batch in batches:
            rows = []
            for key, text in zip(batch.column(TEXT_KEY).to_pylist(), batch.column("text").to_pylist()):
                tokens, kinds, windows = templates(text, codes)
                slots = _is_slot(kinds)
                rows += [(key, int(windows.view(np.int64)[k]), int(k), _values(tokens, slots, k)) for k in _may_be_asked(windows, bitmap)]
                for size in sizes:
                    windows = _short_windows(tokens, size)
                    rows += [(key, int(windows.view(np.int64)[k]), int(k), []) for k in _may_be_asked(windows, bitmap)]
            yield _batch(rows, [(TEXT_KEY, pa.int64()), ("window", pa.int64()), ("at", pa.int64()), ("told", pa.list_(pa.string()))])

    texts = docs.where("text <> ''").select(F.xxhash64("text").alias(TEXT_KEY), "text")
    held = map_texts(texts, told, f"{TEXT_KEY} long, window long, at long, told array<string>")
    # Copies of a text have the same windows; one of each is enough.
    met = held.dropDuplicates([TEXT_KEY, "at", "window"]).join(asked.drop("size"), "window").select(TEXT_KEY, "item_id", "place", "at", "n_windows", "asked", "told")
    return map_texts(met.repartition(TEXT_KEY, "item_id").sortWithinPartitions(TEXT_KEY, "item_id"), _found, f"{TEXT_KEY} long, item_id long, share double")


def benchmark_leaks(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """``doc_id``, ``item_id`` and ``share`` of each question (``item_id``, ``text``) found in a text of ``docs``.

    ``share`` is the part of the question's windows that the document holds. Questions
    under four tokens, and longer ones of hardly more than numbers and names, can't be told
    from chance and are never found, nor are missing and empty texts. Repeated rows are
    reported once each. Empty tables give no rows; other columns are ignored.
    """
    leaks = leaked_texts(docs, questions).checkpoint()
    small = leaks.limit(BROADCAST + 1).count() <= BROADCAST
    return docs.select("doc_id", F.xxhash64("text").alias(TEXT_KEY)).join(F.broadcast(leaks) if small else leaks, TEXT_KEY).select("doc_id", "item_id", "share")


def without_leaks(docs: DataFrame, questions: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text holds a question of ``questions`` (``item_id``, ``text``).

    Texts decide, whatever their ids: copies go together, and other texts under the same or
    no id stay. Missing and empty texts stay, as does everything if there are no questions.
    Up to ``BROADCAST`` different texts to drop are sent to where the documents are.
    """
    leaks = leaked_texts(docs, questions).select(TEXT_KEY).distinct().checkpoint()
    small = leaks.limit(BROADCAST + 1).count() <= BROADCAST
    return docs.withColumn(TEXT_KEY, F.xxhash64("text")).join(F.broadcast(leaks) if small else leaks, TEXT_KEY, "left_anti").select(docs.columns)
