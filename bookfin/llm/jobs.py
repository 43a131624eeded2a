"""The corpus operators applied to the tables of a folder, as ``job(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfin.llm.collocations import collocations
from bookfin.llm.decontamination import benchmark_leaks
from bookfin.llm.exact_dedup import exact_duplicates
from bookfin.llm.line_dedup import drop_frequent_lines
from bookfin.llm.mixing import mixed
from bookfin.llm.near_duplicates import near_duplicates
from bookfin.llm.quality import quality_scores
from bookfin.llm.secret_scan import BASE_RULES, find_secrets
from bookfin.llm.surrogates import with_surrogates
from bookfin.llm.token_counts import token_counts
from bookfin.llm.toxicity import toxicity_scores

#: Parts of all tokens that a training mix takes from each language.
LANGUAGE_MIX = {"en": 0.4, "de": 0.2, "fr": 0.2, "es": 0.2}


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of each document without the lines that ten or more documents hold."""
    kept = drop_frequent_lines(_read(spark, base_dir, "documents").select("doc_id", "text"), min_docs=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def document_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each document is used so that the languages have their wanted parts."""
    return mixed(_read(spark, base_dir, "documents"), LANGUAGE_MIX).select("doc_id", "lang", "rate", "copies")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of each document, and whether a corpus keeps it."""
    scored = quality_scores(_read(spark, base_dir, "documents"))
    return scored.select("doc_id", "quality", (F.col("quality") >= 0.5).alias("kept"))


def benchmark_leaks_by_document(spark: SparkSession, base_dir: str) -> DataFrame:
    """Benchmark questions that documents hold, also with other numbers or names."""
    return benchmark_leaks(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of each document as learned from the labelled ones."""
    return toxicity_scores(_read(spark, base_dir, "documents"), _read(spark, base_dir, "labels"))


def documents_without_personal_data(spark: SparkSession, base_dir: str, key: bytes = b"replace this key") -> DataFrame:
    """Documents with made-up values in place of personal data."""
    return with_surrogates(_read(spark, base_dir, "documents").select("doc_id", "text"), key)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Places of the secrets in each document; number and digest of those that the three base rules find."""
    found = find_secrets(_read(spark, base_dir, "documents"))

    def number(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    def spans(secrets: Column) -> Column:
        return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    base = F.filter("secrets", lambda s: s.kind.isin([r.kind for r in BASE_RULES]))
    return found.select("doc_id", number("assign"), number("access"), number("hex"), F.sha2(spans(base), 256).alias("base_sha256"), spans(F.col("secrets")).alias("spans"))


def document_families(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents grouped with those that share most of their wording."""
    return near_duplicates(_read(spark, base_dir, "documents"))


def document_copies(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each document, the copy of its text that stays."""
    return exact_duplicates(_read(spark, base_dir, "documents"))


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Size of each document in bytes and tokens, and whether it is over 4,096 tokens."""
    return token_counts(_read(spark, base_dir, "documents"))


def document_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations(_read(spark, base_dir, "documents"))
