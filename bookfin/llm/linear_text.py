"""A linear model over hashed character triples, for any number of classes."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from bookfin.llm.frames import map_texts

BUCKETS = 2048
WIDTH = BUCKETS + 1
PIECE = 1 << 20


def features(text: bytes | None) -> np.ndarray:
    """Square roots of the shares that each bucket has of the text's byte triples, and that of words like the one before."""
    data, counts = np.frombuffer(text or b"", np.uint8), np.zeros(BUCKETS)
    for k in range(0, max(0, len(data) - 2), PIECE):
        x = data[k : k + PIECE + 2].astype(np.uint32)
        counts += np.bincount(((x[:-2] * 961 + x[1:-1] * 31 + x[2:]) * np.uint32(2654435761)) >> np.uint32(21), minlength=BUCKETS)
    words = (text or b"").split()
    repeated = sum(map(bytes.__eq__, words, words[1:])) / max(1, len(words))
    return np.sqrt(np.append(counts / max(1, len(data) - 2), repeated)).astype(np.float32)


class LinearText:
    """Softmax regression; ``weights`` has a row for each bucket and one for the constant."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights

    @classmethod
    def fit(cls, rows: np.ndarray, shares: np.ndarray, steps: int = 300, decay: float = 1e-5) -> LinearText:
        """``shares``: for each row, the probability of each class."""
        rows = np.column_stack([rows, np.ones(len(rows), np.float32)])
        weights, speed = np.zeros((rows.shape[1], shares.shape[1]), np.float32), np.zeros((rows.shape[1], shares.shape[1]), np.float32)
        for _ in range(steps):
            speed = 0.9 * speed - 2.0 * (rows.T @ (_softmax(rows @ weights) - shares).astype(np.float32) / len(rows) + decay * weights)
            weights = weights + speed
        return cls(weights)

    def shares(self, texts: list[bytes | None]) -> np.ndarray:
        found = np.empty((len(texts), self.weights.shape[1]))
        for k, text in enumerate(texts):
            found[k] = features(text) @ self.weights[:-1] + self.weights[-1]
        return _softmax(found)


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def sampled_features(rows: DataFrame, label: str | Callable[[list[bytes | None]], list[float]]) -> tuple[np.ndarray, list]:
    """Features and labels of ``rows`` (with ``text``), a table that is bounded by the caller.

    ``label`` is a column, or a function that gives the labels of some texts.
    """
    kind = "double" if callable(label) else rows.schema[label].dataType.simpleString()

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            labels = pa.array(label(texts), pa.float64()) if callable(label) else batch.column(label)
            yield pa.RecordBatch.from_arrays([pa.array([features(x).tobytes() for x in texts], pa.binary()), labels], ["x", "y"])

    found = map_texts(rows.select("text", *([] if callable(label) else [label])), each, f"x binary, y {kind}").collect()
    return np.array([np.frombuffer(r.x, np.float32) for r in found]).reshape(-1, WIDTH), [r.y for r in found]
