"""Avro extracts: the delivery format of the daily finance extract.

The Avro data source ships with Spark as an external module; it is addressed
by its class name so no short-name registration is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

AVRO = "org.apache.spark.sql.avro.AvroFileFormat"


def write_avro(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    """Write ``df`` as Avro. With ``partition_by`` and ``overwrite`` only the
    partitions present in ``df`` are replaced (dynamic partition overwrite)."""
    w = df.write.format(AVRO).mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by).option("partitionOverwriteMode", "dynamic")
    w.save(path)


def read_avro(spark: SparkSession, path: str, schema=None) -> DataFrame:
    r = spark.read.format(AVRO)
    if schema is not None:
        r = r.schema(schema)
    return r.load(path)
