"""Exact duplicates found by sorting documents by their content.

Texts are equal when they are identical after every run of white space became one
space. The normalised texts are dealt out by range over sampled splitters, sorted
outside memory if need be, and each text is compared in full with its neighbour.

A text with very many copies would fill one range. Such texts show up in a sample.
Their copies are dealt over several ranges, and the results of these are brought
together by one combined row for each such text, joined by broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SAMPLE_SHARE = 0.02
#: A text's copies are dealt over SLICES ranges if the sample holds it so often and it makes up more than one row in MAX_COMMON.
COMMON_IN_SAMPLE = 8
MAX_COMMON = 2000
SLICES = 256


def normalised(text: Column) -> Column:
    """``text`` with each run of white space as one space; a missing text is empty."""
    text = F.coalesce(text, F.lit(""))
    for c in "\t\n\v\f\r":
        text = F.replace(text, F.lit(c), F.lit(" "))
    # Plain replacement is several times faster than an expression, which few texts need then.
    return F.when(F.contains(text, F.lit("  ")), F.regexp_replace(text, " {2,}", " ")).otherwise(text)


def common_texts(docs: DataFrame) -> list[int]:
    """Hashes of the texts with very many copies; never more than MAX_COMMON."""
    counts = docs.sample(SAMPLE_SHARE, seed=7).groupBy(F.xxhash64(normalised(F.col("text"))).alias("hash")).agg(F.count("*").alias("n"))
    counts = counts.where(F.col("n") >= COMMON_IN_SAMPLE)
    top = counts.orderBy(F.desc("n"), "hash").limit(MAX_COMMON)
    return [r.hash for r in top.collect()]


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Tell for each row of ``docs`` (``doc_id``, ``text``) which of its copies stays.

    Returns ``doc_id``, ``keep_id`` (smallest id of the equal texts), ``group_size``,
    ``kept`` and ``text_sha256`` of the normalised text. A missing text counts as
    empty. Missing ids come last; a group without any id has a missing ``keep_id``.
    Repeated rows count in the group's size, and rows that share the smallest id are
    all kept. An empty table gives no rows; other columns are ignored.
    """
    rows = docs.select("doc_id", normalised(F.col("text")).alias("text"))
    common = common_texts(docs)
    # The leading characters order the ranges, and the hash parts texts that begin alike; splitters stay short so. Copies of common texts are dealt over slices.
    ranges = ["lead", "hash", "slice"]
    dealt = rows.withColumn("lead", F.substring("text", 1, 24)).withColumn("hash", F.xxhash64("text"))
    dealt = dealt.withColumn("slice", F.when(F.col("hash").isin(common), F.pmod(F.xxhash64("doc_id"), F.lit(SLICES))).otherwise(0) if common else F.lit(0)).repartitionByRange(*ranges)
    # Both windows find their rows together already. The first compares neighbours in full and holds one row at a time; the second counts, without the texts.
    neighbours = Window.partitionBy(*ranges, "text").orderBy(F.col("doc_id").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = dealt.select(*ranges, "doc_id", F.first("doc_id").over(neighbours).alias("keep_id"), F.sha2("text", 256).alias("text_sha256"))
    found = found.withColumn("group_size", F.count("*").over(Window.partitionBy(*ranges, "text_sha256")))
    if common:
        whole = _combined(rows.where(F.xxhash64("text").isin(common)))
        found = found.join(F.broadcast(whole), "text_sha256", "left")
        found = found.withColumns({"keep_id": F.when(F.col("whole_size").isNull(), F.col("keep_id")).otherwise(F.col("whole_keep_id")), "group_size": F.coalesce("whole_size", "group_size")})
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _combined(rows: DataFrame) -> DataFrame:
    """One row for each text; copies are combined before the shuffle."""
    groups = rows.groupBy("text").agg(F.min("doc_id").alias("whole_keep_id"), F.count("*").alias("whole_size"))
    return groups.select("whole_keep_id", "whole_size", F.sha2("text", 256).alias("text_sha256"))
