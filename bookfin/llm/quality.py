"""Quality scores without labelled documents.

Several rough rules vote on each text: good, poor or no opinion. How often each
combination of votes occurs in the corpus is enough for expectation-maximisation to
estimate how reliable each rule is, and with that how likely a text is poor. A linear
model over hashed character triples and repeated words learns these probabilities and scores all texts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from bookfin.llm.frames import map_texts, replaced
from bookfin.llm.linear_text import WIDTH, LinearText, sampled_features

#: Rows that the linear model is fitted on.
FITTED_ROWS = 6000
GOOD, POOR = 1, 2  # 0: no opinion
RULES = 6
#: The rules only call a text poor when it is far from ordinary prose, so they are taken to be wrong on no more good texts than this. Without that, a rule that no other agrees with would count as noise.
FALSE_ALARMS = 0.001
_MARKS = re.compile(rb"[#$%&*<>{}|\\~^=_]")
#: Bytes within a character, and first bytes of characters of three or four bytes, as those of Chinese, Japanese and Thai.
_CONTINUED, _WIDE = re.compile(rb"[\x80-\xbf]"), re.compile(rb"[\xe0-\xf4]")
_UPPER, _LOWER = re.compile(rb"[A-Z]"), re.compile(rb"[a-z]")


def _vote(value: float, good: float, poor: float) -> int:
    return GOOD if value <= good else POOR if value >= poor else 0


def votes(text: bytes | None) -> list[int]:
    """One vote of each rule; a text without words gets no votes but the last.

    Texts in scripts without spaces are judged by their letters alone.
    """
    words = (text or b"").split()
    if not words:
        return [0] * (RULES - 1) + [POOR]
    n, letters = len(words), len(_LOWER.findall(text)) + 1
    upper = len(_UPPER.findall(text))
    lines = [x for x in text.split(b"\n") if x.strip()]
    n_letters = len(text) - len(_CONTINUED.findall(text))
    found = [
        _vote(upper / (upper + letters), 0.15, 0.4),  # capitals
        _vote(1 - len(set(lines)) / len(lines), 0.1, 0.4) if len(lines) >= 5 else 0,  # repeated lines
    ]
    marks = len(_MARKS.findall(text))
    if 4 * len(_WIDE.findall(text)) >= n_letters:  # a script without spaces has no words to judge
        return [*found, _vote(6 * marks / n_letters, 0.02, 0.2), 0, 0, 0]
    return [
        *found,
        _vote(marks / n, 0.02, 0.2),  # symbols
        _vote(sum(x[-1] in b"!?#$%&*|" for x in words) / n, 0.05, 0.25),  # words that end in a mark
        _vote(sum(map(bytes.__eq__, words, words[1:])) / n, 0.05, 0.2),  # words like the one before
        _vote(abs(n_letters / n - 7), 4, 12),  # length of words
    ]


def estimate(patterns: np.ndarray, counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Probability that a text with each pattern of votes is poor."""
    poor = np.where((patterns == POOR).any(1), 0.8, 0.1)  # where to begin
    for _ in range(rounds):
        likely = []
        for weight, most in ((counts * (1 - poor), FALSE_ALARMS), (counts * poor, 1.0)):
            share = np.stack([(weight[:, None] * (patterns == v)).sum(0) for v in range(3)]) + 0.01
            share /= share.sum(0)
            share[POOR] = np.minimum(share[POOR], most)
            likely.append(np.log(weight.sum() + 1) + np.log(np.take_along_axis(share, patterns, 0)).sum(1))
        poor = 1 / (1 + np.exp(np.clip(likely[0] - likely[1], -50, 50)))
    return poor


def _pattern(text: bytes | None) -> int:
    """The votes on a text as one number."""
    return sum(v * 3**k for k, v in enumerate(votes(text)))


def _patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [_pattern(x) for x in batch.column("text").cast(pa.large_binary()).to_pylist()]
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32())], ["pattern"])


def fit_quality(docs: DataFrame) -> LinearText:
    found = map_texts(docs.select("text"), _patterns, "pattern int").groupBy("pattern").count().collect()
    if not found:
        return LinearText(np.zeros((WIDTH + 1, 2), np.float32))
    patterns = np.array([[r.pattern // 3**k % 3 for k in range(RULES)] for r in found])
    counts = np.array([r["count"] for r in found], float)
    poor = dict(zip((r.pattern for r in found), estimate(patterns, counts)))

    def labels_of(texts: list[bytes | None]) -> list[float]:
        return [float(poor.get(_pattern(x), 0.5)) for x in texts]

    share = min(1.0, FITTED_ROWS / counts.sum())
    rows, labels = sampled_features(docs.select("text").sample(share, seed=7), labels_of)
    return LinearText.fit(rows, np.column_stack([1 - np.array(labels), labels])) if len(rows) else LinearText(np.zeros((WIDTH + 1, 2), np.float32))


def quality_scores(docs: DataFrame) -> DataFrame:
    """``docs`` with ``quality``, the probability that a row's ``text`` is good.

    It replaces a column of that name; all others stay. Missing and empty texts are poor
    (0). Repeated rows get equal scores, and an empty table stays empty.
    """
    model = docs.sparkSession.sparkContext.broadcast(fit_quality(docs))
    docs = docs.drop("quality")
    schema = StructType([*docs.schema.fields, StructField("quality", DoubleType())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            good = [float(s) if x and x.strip() else 0.0 for x, s in zip(texts, model.value.shares(texts)[:, 0])]
            yield replaced(batch, {"quality": pa.array(good, pa.float64())}, schema.names)

    return map_texts(docs, each, schema)


def good_documents(docs: DataFrame, least: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose text is good with a probability of ``least``; missing and empty texts go, repeated rows stay or go together."""
    return quality_scores(docs).where(F.col("quality") >= least).drop("quality")
