"""Phrases whose words occur together far more often than apart.

1. Every place in a text at which a word begins is a suffix: the words from there on, as
   many as a phrase may have. A task counts equal suffixes of its own texts once and
   sends them to buckets, which follow from their leading words. One leading word decides
   if it is ordinary. If it is so common that a bucket could not hold it, the next word
   decides too, and so on.
2. Each bucket sorts pointers to its suffixes by three-way partitioning, word by word. What
   equals the pivot is one phrase, and its size is that phrase's count. A partition that
   holds fewer suffixes than a phrase needs is abandoned at once. Only phrases of nothing
   but very common words are spread over buckets; their counts are added up afterwards.
3. Counts of a phrase and of its parts meet in joins, which give the scores.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfin.llm.frames import map_texts
from bookfin.runtime import shared_root

#: Bytes of text in one language that a task cuts into suffixes at once, and bytes of suffixes that it sorts at once.
CHUNK, SORTED = 8_000_000, 8_000_000
#: Buckets at least. So many parts of a chunk go to different places.
BUCKETS = 2048
#: A word is common if more than this part of all words are that word, or if it would fill a quarter of what is sorted at once.
COMMON = 0.001
#: Part of the texts that shows which words are common. That only decides where suffixes go.
SAMPLE = 0.02
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ENDS = ".,;:!?\n\v\f\r"
_PLAIN = bytes.maketrans(f"{UPPER}\t{ENDS}".encode(), f"{LOWER} ".encode() + b"\n" * len(ENDS))
_END = b"\n"
_ODD = np.random.default_rng(12).integers(0, 2**63, 16, dtype=np.uint64) | np.uint64(1)


class _Numbers(dict):
    """A number for each word; the end of a piece is 0."""

    def __init__(self) -> None:
        super().__init__({_END: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _numbered(data: bytes) -> tuple[np.ndarray, list[bytes]]:
    """The words of plain ``data`` as numbers, and what these stand for."""
    numbers = _Numbers()
    words = [w for w in data.replace(_END, b" \n ").split(b" ") if w]
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words)), list(numbers)


def _parts(data: bytes) -> Iterator[bytes]:
    """``data`` in parts of about ``CHUNK`` bytes that end where a piece ends."""
    start = 0
    while start < len(data):
        end = data.rfind(_END, start, start + CHUNK) + 1 or data.find(_END, start + CHUNK) + 1 or len(data)
        yield data[start:end]
        start = end


def _suffixes(data: bytes, width: int, common: frozenset[bytes], n_buckets: int) -> Iterator[tuple[int, bytes, bytes]]:
    """Bucket, suffixes (one a line) and how often each occurs in ``data``."""
    numbers, words = _numbered(data)
    if not numbers.any():
        return
    columns, following = [numbers], np.append(numbers, np.zeros(width, np.int32))
    for k in range(1, width):
        columns.append(np.where(columns[-1] == 0, 0, following[k : k + len(numbers)]))
    order = np.lexsort(columns[::-1])
    columns = [c[order] for c in columns]
    first = np.flatnonzero(np.append(True, np.any([c[1:] != c[:-1] for c in columns], axis=0)))
    counts = np.diff(np.append(first, len(order)))
    first, counts = first[columns[0][first] > 0], counts[columns[0][first] > 0]
    columns = [c[first] for c in columns]

    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64)
    is_common = np.array([w in common for w in words])
    place, undecided = np.zeros(len(first), np.uint64), np.ones(len(first), bool)
    for column, odd in zip(columns, _ODD):
        place += np.where(undecided, hashes[column] * odd, np.uint64(0))
        undecided &= is_common[column]
    bucket = (place >> np.uint64(20)) % np.uint64(n_buckets)
    order = np.argsort(bucket, kind="stable")
    known = pa.array([b"", *words[1:]], pa.binary())
    lines = pc.binary_join_element_wise(*(known.take(pa.array(c[order])) for c in columns), b" ")
    starts = np.flatnonzero(np.append(True, np.diff(bucket[order]) > 0))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.append(starts, len(order)), pa.int32()), lines), b"\n")
    counts = counts[order].astype(np.int64)
    for k, (at, end) in enumerate(zip(starts, [*starts[1:], len(order)])):
        yield int(bucket[order[at]]), joined[k].as_py(), counts[at:end].tobytes()


def _end_rare(words: np.ndarray, starts: np.ndarray, weights: np.ndarray, width: int, least: int, is_common: np.ndarray) -> None:
    """End each suffix where its leading words get so rare that sorting them further is of no use.

    Counts by hash are never too low, so no phrase is lost.
    """
    code, spread = np.zeros(len(starts), np.uint64), np.ones(len(starts), bool)
    for k in range(width):
        word = words[starts + k]
        goes_on = word > 0
        starts, weights, code, spread, word = (x[goes_on] for x in (starts, weights, code, spread, word))
        code = (code + word.astype(np.uint64)) * _ODD[k]
        spread &= is_common[word]
        short = (code >> np.uint64(44)).astype(np.int64)
        rare = ~spread & (np.bincount(short, weights, 1 << 20)[short] < least)
        words[starts[rare] + k] = 0
        starts, weights, code, spread = (x[~rare] for x in (starts, weights, code, spread))


def sorted_counts(words: np.ndarray, starts: np.ndarray, weights: np.ndarray, width: int, least: int, is_common: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and count of each phrase among the suffixes of ``words`` that begin at ``starts``.

    ``weights`` says how often each suffix occurs; suffixes don't overlap. Phrases below ``least`` are left out unless
    all their words are common, since other buckets may hold more of them.
    """
    _end_rare(words, starts, weights, width, least, is_common)
    found, left = [], [(starts, weights, 0, True)]
    while left:
        at, weight, depth, spread = left.pop()
        keys = words[at + depth]
        if weight.sum() < least and not (spread and is_common[keys].any()):
            continue
        pivot = keys[len(keys) // 2]
        for part in (keys < pivot, keys > pivot):
            if part.any():
                left.append((at[part], weight[part], depth, spread))
        if pivot:
            equal = keys == pivot
            at, weight = at[equal], weight[equal]
            still = bool(spread and is_common[pivot]) and depth + 1 < width
            if still or weight.sum() >= least:
                found.append((int(at[0]), depth + 1, int(weight.sum())))
                if depth + 1 < width:
                    left.append((at, weight, depth + 1, still))
    return found


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, list[tuple[bytes, bytes]]]]:
    """Suffixes and counts by language, for some buckets at a time; rows come in order of their buckets."""
    held: dict[str, list[tuple[bytes, bytes]]] = defaultdict(list)
    size, last = 0, None
    for batch in batches:
        for bucket, lang, suffixes, counts in zip(*(batch.column(c).to_pylist() for c in ("bucket", "lang", "suffixes", "counts"))):
            if bucket != last and size >= SORTED:
                yield held
                held, size = defaultdict(list), 0
            held[lang].append((suffixes, counts))
            size, last = size + len(suffixes), bucket
    if held:
        yield held


def phrase_counts(docs: DataFrame, width: int, least: int) -> DataFrame:
    """``lang``, ``phrase`` and ``n`` of all phrases of up to ``width`` words that occur ``least`` times; the empty phrase counts all words."""
    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").where("text is not null")
    size = texts.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    n_buckets = max(BUCKETS, size // SORTED)
    some = texts.sample(SAMPLE, seed=5).select(F.explode(F.split(F.translate("text", UPPER + "\t" + ENDS, LOWER + " " * 11), " +")).alias("word")).where("word <> ''")
    n_some = some.count()
    often = max(20, n_some * min(COMMON, SORTED / (4 * size + 1)))
    common = frozenset(r.word.encode() for r in some.groupBy("word").count().where(F.col("count") > often).collect())

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, list[bytes]] = defaultdict(list)
        sizes: Counter[str] = Counter()
        for batch in chain(batches, [None]):
            if batch is not None:
                for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist()):
                    held[lang].append(text)
                    sizes[lang] += len(text)
            everything = batch is None or sizes.total() >= 4 * CHUNK
            for lang in [x for x, n in sizes.items() if everything or n >= CHUNK]:
                del sizes[lang]
                for part in _parts(b"\n".join(held.pop(lang)).translate(_PLAIN)):
                    if rows := list(_suffixes(part, width, common, n_buckets)):
                        buckets, lines, counts = zip(*rows)
                        yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int64()), pa.array([lang] * len(rows)), pa.array(lines, pa.binary()), pa.array(counts, pa.binary())], ["bucket", "lang", "suffixes", "counts"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in _whole_buckets(batches):
            for lang, own in held.items():
                numbers, words = _numbered(b"".join(x + _END for x, _ in own) + _END * width)
                weights = np.frombuffer(b"".join(x for _, x in own), np.int64)
                starts = np.append(0, np.flatnonzero(numbers == 0)[: len(weights) - 1] + 1)
                found = sorted_counts(numbers, starts, weights, width, least, np.array([w in common for w in words]))
                phrases = [b" ".join(words[x] for x in numbers[at : at + n]).decode() for at, n, _ in found]
                yield pa.RecordBatch.from_arrays([pa.array([lang] * (len(found) + 1)), pa.array(["", *phrases]), pa.array([int(weights.sum()), *(n for *_, n in found)], pa.int64())], ["lang", "phrase", "n"])

    routed = map_texts(texts, cut, "bucket long, lang string, suffixes binary, counts binary")
    counted = map_texts(routed.repartition("bucket").sortWithinPartitions("bucket"), count, "lang string, phrase string, n long")
    return counted.groupBy("lang", "phrase").agg(F.sum("n").alias("n")).where((F.col("n") >= least) | (F.col("phrase") == ""))


def _exact(c: str) -> Column:
    return F.col(c).cast("decimal(15,0)")


def collocations(docs: DataFrame, width: int = 3, least: int = 10, absorbed: int = 50, top: int = 2000) -> DataFrame:
    """The ``top`` phrases of two to ``width`` words in each language of ``docs`` (``lang``, ``text``).

    Words end at spaces and tabs, with A-Z in lower case; phrases don't go past punctuation
    or line ends. A phrase occurs ``a`` times, at least ``least``. It is cut where that
    explains it best: ``l`` and ``r`` are the counts of both parts, and ``score`` is
    1,000,000 a^2 / (l r), rounded down. Phrases are dropped that stand in a longer one in
    ``absorbed`` percent of cases or more. ``n`` is the number of words of the language.
    Ties go to the more frequent phrase, then to the first in byte order.

    A missing language is ``und``. Missing and empty texts have no words, repeated rows count
    each time, an empty table gives no rows, and other columns are ignored.
    """
    shared_root(docs.sparkSession)
    counts = phrase_counts(docs, width, least).checkpoint()
    words = F.split("phrase", " ")
    phrases = counts.where("phrase <> ''").select("lang", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size"))
    candidates = phrases.where("size > 1")

    cuts = candidates.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    cuts = cuts.select("lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"), F.array_join(F.slice("words", F.col("k") + 1, F.col("size")), " ").alias("right"))
    cuts = cuts.join(phrases.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"]).join(phrases.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"])
    score = F.expr("(1000000 * a1 * a1) div (l1 * r1)")
    cuts = cuts.withColumns({"a1": _exact("a"), "l1": _exact("l"), "r1": _exact("r")}).withColumn("score", score)
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")

    def inner(size: Column) -> Column:
        return F.transform(F.sequence(F.lit(1), F.col("size") - size + 1), lambda k: F.array_join(F.slice("words", k, size), " "))

    longer = candidates.where("size > 2").withColumn("length", F.explode(F.sequence(F.lit(2), F.col("size") - 1)))
    longer = longer.select("lang", F.explode(inner(F.col("length"))).alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("within"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("within") < absorbed * F.col("a"), F.lit(True)))

    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).withColumn("rank", F.col("rank").cast("long"))
    return ranked.join(counts.where("phrase = ''").select("lang", "n"), "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
