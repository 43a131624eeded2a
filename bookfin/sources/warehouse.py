"""Reading the warehouse over JDBC, in parallel key ranges.

A table (or an aliased sub-query evaluated at the source) is split into
``num_partitions`` ranges of a numeric column, so each executor reads its own
slice instead of one task pulling the whole table. Projections and filters
written into the query run at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10_000,
) -> DataFrame:
    """Read a table, or ``(select ...) alias``, optionally in parallel ranges."""
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).option("fetchsize", fetch_size)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", lower_bound)
            .option("upperBound", upper_bound)
            .option("numPartitions", num_partitions or 1)
        )
    return reader.load()


def jdbc_query_scan(
    spark: SparkSession,
    url: str,
    query: str,
    properties: dict | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Read a projected query evaluated at the source.

    Spark's ``query`` option cannot be combined with range partitioning, so a
    partitioned read wraps the query as an aliased sub-query instead.
    """
    if partition_column is None:
        reader = spark.read.format("jdbc").option("url", url).option("query", query)
        for k, v in (properties or {}).items():
            reader = reader.option(k, v)
        return reader.load()
    return jdbc_scan(
        spark,
        url,
        f"({query}) source_query",
        properties,
        partition_column,
        lower_bound,
        upper_bound,
        num_partitions,
    )


def range_bounds(df: DataFrame, column: str):
    """``(min, max)`` of a numeric column, for choosing partition bounds."""
    from pyspark.sql import functions as F

    row = df.agg(F.min(column).alias("lo"), F.max(column).alias("hi")).first()
    return row["lo"], row["hi"]
