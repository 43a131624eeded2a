"""Token counts of whole texts without encoding every word again.

A SentencePiece BPE model with identity normalisation never merges across the start
of a white-space run, so a text's count is the sum over its pre-tokens (spaces with
the characters that follow them). Pre-tokens that are frequent in a sample of
documents are encoded once and broadcast with their lengths. All others are encoded
where they occur and remembered in the worker. No pre-token is ever shuffled.
"""

from __future__ import annotations

import os
import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfin.llm.frames import map_texts

#: Spaces, which the model writes as U+2581, and what follows up to the next ones.
PRE_TOKEN = re.compile("[ ▁]+[^ ▁]*")
#: Rows that the table of frequent pre-tokens is taken from, its size, and that of a worker's memory. They change the speed alone.
SAMPLE_ROWS, FREQUENT, REMEMBERED, LONGEST = 20_000, 50_000, 300_000, 40


class PieceCounter:
    """Counts a model's tokens by pre-token."""

    def __init__(self, model: bytes, lengths: dict[str, int] | None = None):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        #: Else pre-tokens can't be counted one by one, and whole texts are encoded.
        self.splits = self.model.encode("  a ﬁ ", out_type=str) == self.model.encode("  a", out_type=str) + ["▁", "ﬁ", "▁"] and not any(re.search("[^▁]▁", p) for p in pieces)
        self.frequent, self.seen = lengths or {}, {}

    def length(self, word: str) -> int:
        # The model itself puts one space before a text.
        n = len(self.model.encode(word[1:])) if len(word) > 1 else 1
        if len(word) <= LONGEST:
            if len(self.seen) >= REMEMBERED:
                self.seen.clear()
            self.seen[word] = n
        return n

    def count(self, text: str | None) -> int:
        if not text:
            return 0
        if not self.splits:
            return len(self.model.encode(text))
        frequent, seen, total = self.frequent.get, self.seen.get, 0
        for word in PRE_TOKEN.findall(" " + text):
            total += frequent(word) or seen(word) or self.length(word)
        return total


def frequent_lengths(docs: DataFrame, model: bytes) -> dict[str, int]:
    """Lengths of the most frequent pre-tokens in up to about SAMPLE_ROWS rows."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0).to_pylist():
                words.update(w for w in PRE_TOKEN.findall(" " + (text or "")) if len(w) <= LONGEST)
            if len(words) > 4 * FREQUENT:
                words = Counter(dict(words.most_common(FREQUENT)))
        top = words.most_common(FREQUENT // 4)
        yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])

    share = min(1.0, SAMPLE_ROWS / max(1, docs.count()))
    found: Counter[str] = Counter()
    for r in map_texts(docs.select("text").sample(share, seed=7).coalesce(16), each, "word string, n long").toLocalIterator():
        found[r.word] += r.n
    counter = PieceCounter(model)
    return {w: counter.length(w) for w, _ in found.most_common(FREQUENT)} if counter.splits else {}


def token_counts(docs: DataFrame, model_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of each text of ``docs`` (``doc_id``, ``text``) by a SentencePiece model.

    ``model_path`` is a file of the driver; by default ``piece_bpe_32k.model`` in the
    folder named by TOKENIZER_DIR. Returns ``doc_id``, ``n_bytes``, ``n_tokens``
    (without begin and end tokens) and ``over_limit``. A missing text counts as empty,
    with 0 tokens. Repeated rows and missing ids stay as they are; an empty table gives
    no rows; other columns are ignored.
    """
    with open(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        model = f.read()
    shared = docs.sparkSession.sparkContext.broadcast((model, frequent_lengths(docs, model)))

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(*shared.value)
        for batch in batches:
            counts = [counter.count(text) for text in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return map_texts(rows, each, f"doc_id {id_type}, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)
