"""Lines that many documents share, dropped from every document.

A first pass counts in how many documents each line occurs; only digests are
shuffled. The digests of the frequent lines go into sharded minimal perfect hashes
(``line_index``). A second pass looks every line up in them, so that no line is
ever joined with its documents. As many shards as fit a fixed size are broadcast at
once; if there are more, the documents pass them group after group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from bookfin.llm.frames import map_texts, replaced
from bookfin.llm.line_index import LineIndex
from bookfin.runtime import shared_root

WHITE_SPACE = b" \t\n\v\f\r"
KEYS_PER_SHARD = 500_000
#: Shards that are broadcast together; about 13 bytes a line.
SHARDS_AT_ONCE = 8


def _digests(lines: list[bytes]) -> np.ndarray:
    """Two 64-bit halves for each line's key: trimmed, A-Z in lower case."""
    return np.frombuffer(b"".join([xxhash.xxh3_128_digest(x) for x in lines]), ">u8").reshape(-1, 2).astype(np.uint64)


def _keys(text: bytes | None) -> list[bytes]:
    return [x.strip(WHITE_SPACE).lower() for x in (text or b"").split(b"\n")]


def frequent_lines(docs: DataFrame, min_docs: int, min_chars: int = 1, copies_count: bool = True) -> DataFrame:
    """``key``, ``fingerprint`` and ``n_docs`` of the lines found in at least ``min_docs`` rows, or distinct texts."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines: list[bytes] = []
            texts: list[int] = []
            for text in batch.column(0).cast(pa.large_binary()).to_pylist():
                keys = _keys(text)
                own = {x for x in keys if len(x) >= min_chars and len(x.decode()) >= min_chars}
                lines += own
                if not copies_count:
                    texts += [xxhash.xxh3_64_intdigest(b"\n".join(keys)) - 2**63] * len(own)
            both = _digests(lines).view(np.int64)
            columns = [pa.array(both[:, 0]), pa.array(both[:, 1])]
            yield pa.RecordBatch.from_arrays(columns if copies_count else [*columns, pa.array(texts, pa.int64())], names)

    names = ["key", "fingerprint"] if copies_count else ["key", "fingerprint", "of_text"]
    found = map_texts(docs.select("text"), each, ", ".join(f"{x} long" for x in names))
    if not copies_count:
        found = found.distinct()
    return found.groupBy("key", "fingerprint").agg(F.count("*").alias("n_docs")).where(F.col("n_docs") >= min_docs)


def _build(lines: pd.DataFrame) -> pd.DataFrame:
    # Two lines that share the first half of their digest: practically never, and then the more frequent one is indexed.
    lines = lines.sort_values("n_docs").drop_duplicates("key", keep="last")
    index = LineIndex.build(lines.key.to_numpy().view(np.uint64), lines.fingerprint.to_numpy().view(np.uint64), lines.n_docs.to_numpy())
    return pd.DataFrame({"shard": [lines.shard.iloc[0]], "sizes": [index.sizes], "bits": [index.bits.tobytes()], "fingerprints": [index.fingerprints.tobytes()], "counts": [index.counts.tobytes()]})


def drop_frequent_lines(docs: DataFrame, min_docs: int = 10, min_chars: int = 1, shards_at_once: int = SHARDS_AT_ONCE, keys_per_shard: int = KEYS_PER_SHARD, copies_count: bool = True) -> DataFrame:
    """``docs`` with every line dropped that occurs in at least ``min_docs`` of its rows.

    Lines end at ``\\n``; they are the same if equal without white space at their
    ends and with A-Z in lower case. Lines under ``min_chars`` characters stay. Adds
    ``n_lines`` (before dropping) and ``n_dropped``, in place of columns of these
    names; all other columns stay. A missing or empty text is one empty line and comes
    out empty. Repeated rows count as documents of their own. An empty table stays
    empty. Without ``copies_count``, rows whose lines are all the same count as one, so
    that a text isn't lost only because it has many copies.
    """
    spark = docs.sparkSession
    shared_root(spark)
    lines = frequent_lines(docs, min_docs, min_chars, copies_count).checkpoint()
    n_shards = max(1, -(-lines.count() // keys_per_shard))
    lines = lines.withColumn("shard", F.pmod(F.shiftrightunsigned("key", 17), F.lit(n_shards)).cast("int"))
    shards = lines.groupBy("shard").applyInPandas(_build, "shard int, sizes array<long>, bits binary, fingerprints binary, counts binary")
    shards = shards.checkpoint() if n_shards > shards_at_once else shards
    for start in range(0, n_shards, shards_at_once):
        some = shards.where(F.col("shard").between(start, start + shards_at_once - 1)).collect()
        indexes = {r.shard: LineIndex(list(r.sizes), np.frombuffer(r.bits, np.uint64), np.frombuffer(r.fingerprints, np.uint64), np.frombuffer(r.counts, np.uint32)) for r in some}
        docs = _without(docs, spark.sparkContext.broadcast(indexes), n_shards, min_docs, first=not start)
        if start + shards_at_once < n_shards:
            docs = docs.checkpoint()
    return docs


def _without(docs: DataFrame, indexes, n_shards: int, min_docs: int, first: bool) -> DataFrame:
    added = [StructField("n_lines", LongType()), StructField("n_dropped", LongType())]
    kept = docs.drop("n_lines", "n_dropped") if first else docs
    schema = StructType([*(f for f in kept.schema.fields if f.name not in ("n_lines", "n_dropped")), *added])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lines = [(text or b"").split(b"\n") for text in batch.column("text").cast(pa.large_binary()).to_pylist()]
            both = _digests([x.strip(WHITE_SPACE).lower() for own in lines for x in own])
            shard, drop = (both[:, 0] >> np.uint64(17)) % np.uint64(n_shards), np.zeros(len(both), bool)
            for k, index in indexes.value.items():
                own = np.flatnonzero(shard == k)
                drop[own] = index.documents(both[own, 0], both[own, 1]) >= min_docs
            texts, dropped, at = [], [], 0
            for own in lines:
                gone = drop[at : at + len(own)]
                texts.append(b"\n".join([x for x, g in zip(own, gone) if not g]) if gone.any() else b"\n".join(own))
                dropped.append(int(gone.sum()))
                at += len(own)
            n_lines, before = ([len(x) for x in lines], 0) if first else (batch.column("n_lines").to_pylist(), np.array(batch.column("n_dropped").to_pylist()))
            yield replaced(batch, {"text": pa.array(texts, pa.binary()).cast(pa.string()), "n_lines": pa.array(n_lines, pa.int64()), "n_dropped": pa.array(np.array(dropped, np.int64) + before)}, schema.names)

    return map_texts(kept, each, schema)
