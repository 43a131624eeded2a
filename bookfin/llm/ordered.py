"""Rows of one key read in order, one after the other, however many there are."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame

from bookfin.llm.frames import map_texts


def in_order(rows: DataFrame, key: str, *order: str) -> DataFrame:
    """``rows`` with those of one ``key`` in one partition, sorted by ``order``."""
    return rows.repartition(key).sortWithinPartitions(key, *order)


def by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """The rows of each key, which is the first column, as tuples of the others; none is held longer than its batch."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for key, own in groupby(rows, itemgetter(0)):
        yield key, (row[1:] for row in own)


def in_batches(rows: Iterator[tuple], schema: pa.Schema, size: int = 5000) -> Iterator[pa.RecordBatch]:
    """``rows`` as Arrow batches."""
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == size:
            yield _batch(held, schema)
            held = []
    if held:
        yield _batch(held, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


def digests(rows: DataFrame, key: str, order: str, texts: list[str], between: str = "") -> DataFrame:
    """For each ``key`` (a long), ``n_rows`` and, of each column of ``texts`` read in ``order``, the length and SHA-256 of the whole as ``<column>_chars`` and ``<column>_sha256``.

    ``between`` stands between the texts. Missing ones are skipped. Texts are read one by one
    and never held together.
    """
    schema = pa.schema([(key, pa.int64()), ("n_rows", pa.int64()), *(x for t in texts for x in ((f"{t}_chars", pa.int64()), (f"{t}_sha256", pa.string())))])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> Iterator[tuple]:
            for k, own in by_key(batches):
                n, hashes, sizes = 0, [hashlib.sha256() for _ in texts], [None] * len(texts)
                for row in own:
                    n += 1
                    for i, text in enumerate(row):
                        if text is not None:
                            text = text if sizes[i] is None else between + text
                            hashes[i].update(text.encode())
                            sizes[i] = (sizes[i] or 0) + len(text)
                yield (k, n, *(x for size, h in zip(sizes, hashes) for x in (size or 0, h.hexdigest())))

        return in_batches(found(), schema)

    kinds = ", ".join(f"{t}_chars long, {t}_sha256 string" for t in texts)
    return map_texts(in_order(rows.select(key, order, *texts), key, order).select(key, *texts), each, f"{key} long, n_rows long, {kinds}")
