"""How often to use each document so that a corpus has the wanted mix of domains.

A classifier fitted on labelled rows gives each text a share in every domain. The
rates are the nonnegative numbers closest to 1 whose expected tokens by domain match
the targets: projected gradient steps, each one a sum over all documents. A
document's rate follows from its shares and the few gradients so far, so nothing is
kept for each document but its shares and its length.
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
from bookfin.runtime import shared_root

#: Labelled rows that the classifier is fitted on.
FITTED_ROWS = 6000
STEPS, CLOSE = 30, 1e-4
#: First bytes of characters of three or four bytes.
_WIDE = re.compile(rb"[\xe0-\xf4]")


def words_in(text: bytes | None) -> float:
    """Words of a text; two characters of scripts without spaces, such as Chinese or Thai, count as one."""
    return len((text or b"").split()) + len(_WIDE.findall(text or b"")) / 2


def fit_domains(labelled: DataFrame, domain: str, domains: list[str]) -> LinearText:
    """Classifier of ``text`` by the column ``domain``."""
    known = labelled.where(F.col("text").isNotNull() & F.col(domain).isin(domains)).select("text", domain)
    share = min(1.0, FITTED_ROWS / max(1, known.count()))
    rows, labels = sampled_features(known.sample(share, seed=7), domain)
    if not labels:
        return LinearText(np.zeros((WIDTH + 1, len(domains)), np.float32))
    return LinearText.fit(rows, np.array([[x == d for d in domains] for x in labels], float))


def rates(shares: np.ndarray, steps: list[np.ndarray]) -> np.ndarray:
    """Rates after gradient ``steps``, from 1 for every document."""
    found = np.ones(len(shares))
    for step in steps:
        found = np.maximum(0.0, found - shares @ step)
    return found


def _sums(measured: DataFrame, steps: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Expected tokens by domain, and by pair of domains where rates can still move."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((k + 1, k))
        for batch in batches:
            tokens = batch.column("tokens").to_numpy(zero_copy_only=False)
            shares = np.array(batch.column("shares").to_pylist(), float).reshape(-1, k)
            rate = rates(shares, steps)
            total[0] += (tokens * rate) @ shares
            total[1:] += (shares * (tokens * (rate > 0))[:, None]).T @ shares
        yield pa.RecordBatch.from_arrays([pa.array(range(total.size), pa.int32()), pa.array(total.ravel())], ["place", "value"])

    found = map_texts(measured, each, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).collect()
    total = np.zeros((k + 1) * k)
    for r in found:
        total[r.place] = r.value
    return total[:k], total[k:].reshape(k, k)


def mixed(docs: DataFrame, targets: dict[str, float], domain: str = "lang", labelled: DataFrame | None = None) -> DataFrame:
    """``docs`` with ``rate``, the expected number of times each row's ``text`` is used, and ``copies``, a whole number next to it, 1 at least.

    ``targets`` gives each domain's part of all tokens (words here). ``labelled`` (``text``
    and the column ``domain``; ``docs`` itself by default) teaches what the domains look
    like. The corpus grows until its most common domain is used once, so that no text is
    given up for the mix. Both new columns replace others of their names. Missing and
    empty texts belong to all domains alike and weigh nothing. Repeated rows get equal
    rates; an empty table stays empty.
    """
    shared_root(docs.sparkSession)
    domains, k = list(targets), len(targets)
    wanted = np.array([targets[d] for d in domains]) / sum(targets.values())
    context = docs.sparkSession.sparkContext
    model = context.broadcast(fit_domains(docs if labelled is None else labelled, domain, domains))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_binary()).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array([words_in(x) for x in texts], pa.float64()), pa.array(model.value.shares(texts).tolist(), pa.list_(pa.float64()))], ["tokens", "shares"])

    measured = map_texts(docs.select("text"), measure, "tokens double, shares array<double>").checkpoint()
    steps: list[np.ndarray] = []
    goal = None
    for _ in range(STEPS):
        now, pairs = _sums(measured, steps, k)
        if goal is None:
            goal = wanted * (now / wanted).max()
        if np.abs(now - goal).sum() <= CLOSE * goal.sum():
            break
        steps.append(np.linalg.solve(pairs + 1e-9 * (np.trace(pairs) + 1) * np.eye(k), now - goal))

    docs = docs.drop("rate", "copies")
    schema = StructType([*docs.schema.fields, StructField("rate", DoubleType())])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = rates(model.value.shares(batch.column("text").cast(pa.large_binary()).to_pylist()), steps)
            yield replaced(batch, {"rate": pa.array(found, pa.float64())}, schema.names)

    chance = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    return map_texts(docs, each, schema).withColumn("copies", F.greatest(F.floor(F.col("rate") + chance), F.lit(1)).cast("int"))
