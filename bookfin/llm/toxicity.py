"""Toxic texts told by how well two compression dictionaries fit their words.

One zstandard dictionary is trained on toxic texts and one on ordinary texts. Each
word of a text is a window that is compressed with both; a long run without white space
is several. How often windows with such
a pair of lengths occur in toxic and in ordinary texts, in documents that neither
dictionary has seen, gives the window's weight; the heaviest two make the score.
"""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfin.llm.frames import map_texts

#: The model is fitted on at most so many labelled rows of each kind.
TOXIC_ROWS, ORDINARY_ROWS = 2500, 6000
DICTIONARY, REMEMBERED, LONGEST = 16_384, 300_000, 60
MARKS = ".,;:!?%$*&#|\"'()"


def _words(text: str | None) -> list[str]:
    """Words of a text; longer runs without white space in pieces of LONGEST characters that overlap by half."""
    half = LONGEST // 2
    return [w[k : k + LONGEST] for x in (text or "").lower().split() if (w := x.strip(MARKS)) for k in range(0, max(1, len(w) - half), half)]


def _dictionary(samples: list[bytes]) -> bytes:
    random.Random(5).shuffle(samples)  # zstandard takes a part of the dictionary from each stretch of the samples
    samples = samples[:300_000]
    try:
        return zstandard.train_dictionary(DICTIONARY, samples).as_bytes()
    except zstandard.ZstdError:  # too few samples to choose from
        return b"".join(dict.fromkeys(samples))[-DICTIONARY:].ljust(8, b"\0")


@dataclass
class ToxicityModel:
    toxic: bytes
    ordinary: bytes
    weights: dict[tuple[int, int, int], float] = field(default_factory=dict)
    slope: float = 0.0
    shift: float = -5.0

    def __post_init__(self) -> None:
        self.codes: dict[str, bytes] = {}
        self.windows: dict[str, tuple[int, int, int]] = {}
        self.compressors = []
        for content in (self.ordinary, self.toxic):
            known = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            known.precompute_compress(level=3)
            self.compressors.append(zstandard.ZstdCompressor(level=3, dict_data=known, write_content_size=False, write_dict_id=False, write_checksum=False))

    def __reduce__(self):
        return ToxicityModel, (self.toxic, self.ordinary, self.weights, self.slope, self.shift)

    def window(self, word: str) -> tuple[int, int, int]:
        """The word's length, and its length when compressed with either dictionary."""
        found = self.windows.get(word)
        if found is None:
            if len(self.windows) >= REMEMBERED:
                self.windows.clear()
                self.codes.clear()
            text = widened(word, self.codes)
            found = self.windows[word] = (len(word), *(len(c.compress(text)) for c in self.compressors))
        return found

    def evidence(self, text: str | None) -> float:
        weights = sorted((self.weights.get(self.window(w), 0.0) for w in _words(text)), reverse=True)
        return sum(weights[:2])

    def score(self, text: str | None) -> float:
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, self.slope * self.evidence(text) + self.shift))))


def widened(word: str, codes: dict[str, bytes]) -> bytes:
    """A word between spaces, each character as four bytes: so short words weigh enough against zstandard's fixed cost."""
    return b"".join([codes.get(c) or codes.setdefault(c, hashlib.blake2b(c.encode("utf-8", "replace"), digest_size=4).digest()) for c in f" {word} "])


def fit_toxicity(toxic: list[str], ordinary: list[str]) -> ToxicityModel:
    """Dictionaries from three quarters of the toxic and half of the ordinary texts, weights from the rest."""
    codes: dict[str, bytes] = {}
    learn, check = [x for k, x in enumerate(toxic) if k % 4], toxic[::4]
    usual, others = ordinary[::2], ordinary[1::2]
    ordinary_words = {w for x in ordinary for w in _words(x)}
    seen = Counter(w for x in learn for w in set(_words(x)))
    repeated = [widened(w, codes) for x in learn for w in sorted(set(_words(x))) if w not in ordinary_words and seen[w] >= min(3, len(learn))]
    model = ToxicityModel(_dictionary(repeated), _dictionary([widened(w, codes) for x in usual for w in sorted(set(_words(x)))]))
    if not check or not others:
        return model
    in_toxic, in_ordinary = (Counter(c for x in texts for c in {model.window(w) for w in _words(x)}) for texts in (check, others))
    ratio = len(others) / len(check)
    model.weights = {c: math.log((in_toxic[c] + 0.2) / (len(check) + 1)) - math.log((in_ordinary[c] + 0.2 * ratio) / (len(others) + 1)) for c in in_toxic | in_ordinary}
    values = np.array([model.evidence(x) for x in (*check, *others)])
    labels = np.array([1.0] * len(check) + [0.0] * len(others))
    model.slope, model.shift = _logistic(values, labels)
    return model


def _logistic(values: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    rows, found = np.column_stack([values, np.ones(len(values))]), np.zeros(2)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(rows @ found, -30, 30)))
        found += np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-2 * np.eye(2), rows.T @ (labels - p) - 1e-2 * found)
    return float(found[0]), float(found[1])


def held_out(doc_id) -> F.Column:
    """A fifth of the documents, whose labels are never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score each text of ``docs`` (``doc_id``, ``text``) by what ``labels`` (``doc_id``, ``toxic``) calls toxic.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score
    of 0.5). The model learns from up to TOXIC_ROWS and ORDINARY_ROWS labelled rows that
    aren't held out; without any, all scores are near 0. A missing or empty text has no
    windows and gets the score of a text without evidence. Repeated rows and missing ids
    are scored like others; an empty table gives no rows; other columns are ignored.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id"))).select("doc_id", "toxic").distinct()
    by_hash = F.xxhash64("doc_id")
    chosen = usable.where("toxic = 1").orderBy(by_hash).limit(TOXIC_ROWS).union(usable.where("toxic = 0").orderBy(by_hash).limit(ORDINARY_ROWS))
    rows = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id").collect()
    rows.sort(key=lambda r: hashlib.md5(str(r.doc_id).encode()).digest())
    model = docs.sparkSession.sparkContext.broadcast(fit_toxicity([r.text for r in rows if r.toxic == 1], [r.text for r in rows if r.toxic == 0]))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([model.value.score(x) for x in batch.column("text").to_pylist()], pa.float64())], ["doc_id", "score"])

    scored = map_texts(docs.select("doc_id", "text"), each, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
