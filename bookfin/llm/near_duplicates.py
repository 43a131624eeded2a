"""Documents that share at least 75 % of their five-word shingles.

1. One pass over the texts gives each document's number of shingles, a hash of its
   whole set and 48 band keys of a min-hash signature. Equal sets are one node.
2. Two sets that are alike share a band key but for a chance below 1 in 10^10, and
   fewer than three of them below 1 in 10^8. Sets with three shared keys are joined
   to cells over these keys; all others have no partner.
3. Pages of one template can fill a cell though no two of them are linked. In large
   cells, sets leave that hold too many shingles which no other set of the cell has.
4. A cell's texts are compared exactly by a token-group matrix (``token_groups``).
   Small cells share a task. A large cell is dealt over blocks that all hold a few
   common texts, which ties the blocks' groups together. Sets that are still apart
   from the cell's largest group then visit its other blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookfin.llm.components import components
from bookfin.llm.frames import map_texts
from bookfin.llm.token_groups import spanning_links
from bookfin.runtime import shared_root

WORDS, PERCENT = 5, 75
BANDS, ROWS, SHARED_BANDS = 48, 3, 3
#: Shingles that a task compares at once, about 50 bytes each.
BLOCK = 1_000_000
ANCHORS = 8
PLACE = ("doc_id", "set", "cell")

_random = np.random.default_rng(20)
_FACTORS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFTS = _random.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)
_MIX = _random.integers(0, 2**63, (BANDS, ROWS), dtype=np.uint64) | np.uint64(1)
_PLACES = [np.uint64(x) for x in (_random.integers(0, 2**63, WORDS, dtype=np.uint64) | np.uint64(1))]


def shingles(text: bytes | None) -> np.ndarray:
    """Sorted hashes of a text's distinct runs of five words, or of all its words if there are fewer."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    n = max(1, len(words) - WORDS + 1)
    total = np.full(n, len(words) if len(words) < WORDS else 0, np.uint64)
    for k, place in enumerate(_PLACES[: len(words)]):
        total += hashes[k : k + n] * place
    return np.unique((total ^ (total >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15))


def _bands(tokens: np.ndarray) -> np.ndarray:
    short, least = (tokens >> np.uint64(32)).astype(np.uint32), np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for k in range(0, len(short), 2048):
        np.minimum(least, (_FACTORS[:, None] * short[None, k : k + 2048] + _SHIFTS[:, None]).min(axis=1), out=least)
    keys = ((least.reshape(BANDS, ROWS).astype(np.uint64) + np.uint64(1)) * _MIX).sum(axis=1)
    return ((keys ^ (keys >> np.uint64(32))) * np.uint64(0xBF58476D1CE4E5B9)).view(np.int64)


def _name(tokens: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(tokens.tobytes()) - 2**63


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets, bands = [], [], []
        for text in batch.column("text").cast(pa.large_binary()).to_pylist():
            tokens = shingles(text)
            sizes.append(len(tokens))
            sets.append(_name(tokens))
            bands.append(_bands(tokens) if len(tokens) else np.zeros(0, np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id").cast(pa.int64()), pa.array(sizes, pa.int64()), pa.array(sets, pa.int64()), pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "set", "bands"])


def _compare(unit: pd.DataFrame) -> pd.DataFrame:
    links = []
    for _, cell in unit.groupby("cell", sort=False):
        ids, sets = dict(zip(cell["set"], cell.doc_id)), {}
        for name, text in zip(cell["set"], cell.text):
            # An id with several texts brings all of them along; each set takes its own.
            if name not in sets and _name(tokens := shingles(text.encode())) == name:
                sets[name] = tokens
        found = spanning_links(sets, PERCENT, frozenset(cell["set"][cell.visits]))
        links += [(ids[a], ids[b]) for a, b in found]
    return pd.DataFrame(links, columns=["a", "b"], dtype="int64")


def _links(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Links found in each unit of ``places`` (``doc_id``, ``set``, ``cell``, ``unit``, ``visits``)."""
    return texts.where("text is not null").join(places, "doc_id").groupBy("unit").applyInPandas(_compare, "a long, b long")


def _shingles_by_cell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = batch.column("set").to_pylist()
        found = [shingles(t) for t in batch.column("text").cast(pa.large_binary()).to_pylist()]
        tokens = [t.view(np.int64) if _name(t) == name else None for t, name in zip(found, names)]
        yield pa.RecordBatch.from_arrays([batch.column("set"), batch.column("cell"), pa.array(tokens, pa.list_(pa.int64()))], ["set", "cell", "tokens"])


def _without_loners(texts: DataFrame, cells: DataFrame) -> DataFrame:
    """``cells`` without the sets that share too few shingles with all others of their cell to be linked with any."""
    rows = texts.join(cells.select("doc_id", "set", "cell"), "doc_id").select("set", "cell", "text")
    tokens = map_texts(rows, _shingles_by_cell, "set long, cell long, tokens array<long>").select("set", "cell", F.explode("tokens").alias("token"))
    single = tokens.groupBy("cell", "token").agg(F.count("*").alias("n"), F.min("set").alias("set")).where("n = 1")
    own = single.groupBy("set").agg(F.count("*").alias("n_own"))
    shared = F.col("n_shingles") - F.coalesce("n_own", F.lit(0))
    return cells.join(own, "set", "left").where(100 * shared >= PERCENT * F.col("n_shingles")).select(cells.columns)


def _with_blocks(cells: DataFrame, block: int) -> DataFrame:
    """``cells`` (``doc_id``, ``set``, ``cell``, ``n_shingles``) of two sets or more, with the blocks that each cell needs."""
    sizes = cells.groupBy("cell").agg(F.count("*").alias("n_sets"), F.sum("n_shingles").alias("size")).where("n_sets > 1")
    return cells.join(sizes.select("cell", F.ceil(F.col("size") / block).alias("n_blocks")), "cell")


def _cells(signatures: DataFrame) -> DataFrame:
    """``set`` and ``cell`` of the sets that may have a partner."""
    keys = signatures.select("set", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set").alias("first"), F.max("set").alias("last")).where("first <> last").drop("last")
    found = keys.join(shared, "key").groupBy("set", "first").agg(F.count_distinct("key").alias("n")).checkpoint()
    enough = found.groupBy("set").agg(F.sum("n").alias("n")).where(F.col("n") >= SHARED_BANDS).select("set")
    edges = found.join(enough, "set").select(F.col("set").alias("a"), F.col("first").alias("b"))
    return enough.join(components(edges).select(F.col("node").alias("set"), F.col("component").alias("cell")), "set")


def near_duplicates(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` for each row of ``docs`` (``doc_id`` integer, ``text``).

    Words end at white space, with A-Z in lower case. Two documents are linked if they
    share at least 75 % of the distinct shingles they hold together; ``component_id`` is
    the smallest id that links lead to. Documents without words are linked with nothing.
    A missing text has no words. Repeated rows are in one component, and so are different
    texts under one id. Rows without an id get the component of their copies, or none. An
    empty table gives no rows; other columns are ignored.
    """
    shared_root(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signatures = map_texts(texts, _signatures, "doc_id long, n_shingles long, set long, bands array<long>").checkpoint()
    sets = signatures.where("n_shingles > 0").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"))

    cells = sets.where("doc_id is not null").join(_cells(signatures), "set").select("doc_id", "set", "cell", "n_shingles")
    cells = _with_blocks(cells, block).checkpoint()
    large = cells.where("n_blocks > 1")
    if not large.isEmpty():
        large = _with_blocks(_without_loners(texts, large.drop("n_blocks")), block)
        cells = cells.where("n_blocks = 1").unionByName(large).checkpoint()
    total = cells.agg(F.coalesce(F.sum("n_shingles"), F.lit(0))).first()[0]
    stay = F.lit(False).alias("visits")

    small = cells.where("n_blocks = 1").select(*PLACE, F.pmod(F.xxhash64("cell"), F.lit(1 + total * 4 // block)).alias("unit"), stay)
    large = cells.where("n_blocks > 1").withColumn("block", F.pmod(F.xxhash64("set"), "n_blocks"))
    if large.isEmpty():
        links = _links(texts, small).checkpoint()
    else:
        dealt = large.select(*PLACE, "block").union(_anchors(large)).distinct()
        unit = F.xxhash64("cell", "block").alias("unit")
        links = _links(texts, small.union(dealt.select(*PLACE, unit, stay))).checkpoint()
        links = links.union(_links(texts, _visits(large, links))).checkpoint()

    joined = components(links.union(_ties(signatures, sets))).select(F.col("node").alias("doc_id"), "component")
    sets = sets.join(joined, "doc_id", "left").select("set", F.coalesce("component", "doc_id").alias("component_id"))
    found = signatures.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("set")).alias("set")).join(sets, "set", "left")
    return found.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"))


def _ties(signatures: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the ids that have several texts and the ids that stand for these texts."""
    several = signatures.where("n_shingles > 0").groupBy("doc_id").agg(F.min("set").alias("low"), F.max("set").alias("high")).where("low <> high")
    rows = signatures.join(several.select("doc_id"), "doc_id").select(F.col("doc_id").alias("a"), "set")
    return rows.join(sets.select("set", F.col("doc_id").alias("b")), "set").select("a", "b")


def _anchors(large: DataFrame) -> DataFrame:
    """A few texts of each cell, for every one of its blocks."""
    slot = F.pmod(F.xxhash64("set", F.lit(2)), F.lit(ANCHORS)).alias("slot")
    slots = large.groupBy("cell", "n_blocks", slot).agg(F.min(F.struct("doc_id", "set")).alias("anchor"))
    return slots.select("anchor.doc_id", "anchor.set", "cell", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("block"))


def _visits(large: DataFrame, links: DataFrame) -> DataFrame:
    """Places at which sets outside their cell's largest group meet the sets of all its blocks."""
    grouped = large.join(components(links).withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    counts = grouped.groupBy("cell", "component").agg(F.count("*").alias("n"))
    largest = counts.groupBy("cell").agg(F.max_by("component", "n").alias("largest"))
    apart = grouped.join(largest, "cell").where("component <> largest").select(*PLACE, "n_blocks", F.col("block").alias("from")).checkpoint()
    blocks = apart.select("cell", "n_blocks", "from").distinct().withColumn("block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).where("from <> block")
    unit = F.xxhash64("cell", "from", "block").alias("unit")
    home = large.join(blocks.select("cell", "from", "block"), ["cell", "block"]).select(*PLACE, unit, F.lit(False).alias("visits"))
    guests = apart.join(blocks.select("cell", "from", "block"), ["cell", "from"]).select(*PLACE, unit, F.lit(True).alias("visits"))
    return home.union(guests)
