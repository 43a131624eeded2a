"""Lookups in tables that should have one row for each key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_single(rows: DataFrame, lookup: DataFrame, keys: list[str], value: str) -> DataFrame:
    """``rows`` with the ``value`` that ``lookup`` has for their ``keys``, or NULL without a row.

    A second row for a key that ``rows`` has stops the job with an error that names the key:
    taking either would be a guess. Keys that no row asks for may repeat. Rows are counted
    per key before the join, so it never multiplies ``rows``.
    """
    found = lookup.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), F.min(value).alias(value))
    key = F.concat_ws("-", *keys)
    second = F.raise_error(F.concat(F.lit(f"more than one {value} for "), key))
    joined = rows.drop(value).join(found, keys, "left")
    return joined.withColumn(value, F.when(F.col("_rows") > 1, second).otherwise(F.col(value))).drop("_rows")
