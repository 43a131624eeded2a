"""From raw documents to a training mix, stage by stage.

Each stage reads what the one before has written, so a lost executor or a stopped
run never costs more than one stage. ``run`` applies them to the documents of a folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfin.llm.decontamination import without_leaks
from bookfin.llm.jobs import LANGUAGE_MIX
from bookfin.llm.line_dedup import drop_frequent_lines
from bookfin.llm.mixing import mixed
from bookfin.llm.near_duplicates import near_duplicates
from bookfin.llm.quality import good_documents
from bookfin.runtime import run_folder, shared_root


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents of poor quality, and those whose text is missing or empty.

    Repeated rows stay or go together, whatever their ids. An empty table stays empty.
    """
    return good_documents(docs)


def drop_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop lines that ten or more different texts hold, and documents of which nothing is left.

    Copies of a text count once: which of them stays is for the near duplicates to say.
    """
    kept = drop_frequent_lines(docs, min_docs=10, copies_count=False).where(F.trim("text") != "")
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_family(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Of documents that share most of their wording, keep the one with the smallest id.

    Those without an id take part, and one stays if none of its family has an id. Of
    repeated rows one stays; different texts under one id are documents of their own.
    """
    shared_root(spark)
    keyed = docs.withColumn("_row", F.xxhash64("doc_id", "text"))
    families = near_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text")).select(F.col("doc_id").alias("_row"), "component_id")
    rows = keyed.groupBy("_row", "doc_id").agg(F.count("*").alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "_row", "n")).alias("first")
    firsts = families.join(rows, "_row").groupBy("component_id").agg(first).select("first._row", "first.n").checkpoint()
    kept = keyed.join(firsts, "_row", "left_semi")
    repeated = firsts.where("n > 1")
    if not repeated.isEmpty():
        once = keyed.join(firsts.where("n = 1"), "_row", "left_semi")
        kept = once.union(keyed.join(repeated, "_row", "left_semi").dropDuplicates(["_row"]))
    return kept.select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that hold a question of the benchmark.

    Texts decide: copies go together, and other texts under the same or no id stay, as do
    missing and empty ones. Without questions, or documents, nothing changes.
    """
    return without_leaks(docs, spark.read.parquet(f"{base_dir}/benchmark.parquet"))


def mix_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Say how often to use each document for the wanted mix of languages.

    All documents stay. Missing and empty texts weigh nothing, repeated rows get equal
    rates, and an empty table stays empty.
    """
    return mixed(docs, LANGUAGE_MIX)


STAGES = [
    ("quality", keep_good),
    ("repeated lines", drop_lines),
    ("near duplicates", keep_one_of_each_family),
    ("benchmark leaks", drop_benchmark_leaks),
    ("mix", mix_languages),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents of ``base_dir`` after all stages, with their rates."""
    folder = run_folder(spark, "corpus")
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{k}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
