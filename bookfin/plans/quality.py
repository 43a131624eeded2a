"""Loading the raw tables: declared schemas, validation and quarantine.

Each table is read with its declared schema and grouped once by all of its
columns, which yields every distinct row with its multiplicity. From that one
shuffle the report derives row counts, exact copies, rows whose booking does
not exist (one join of the distinct rows against the distinct booking keys)
and rows with a missing key. Valid rows (booking copies collapsed) and the
quarantined rows, tagged with their table name, are written to the shared
folder for the jobs that follow.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfin import KEY
from bookfin.schemas import KEYED_TABLES, TABLES, TAX_KEY
from bookfin.sources.files import Tables


def _null_key(name: str):
    if name in KEYED_TABLES:
        return F.col("operative_incoming").isNull() | F.col("booking_id").isNull()
    if name == "tax_rates":
        cond = None
        for c in TAX_KEY:
            cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
        return cond
    return F.lit(False)


def _known_bookings(tables: Tables) -> DataFrame:
    """The distinct booking keys, marked ``_known``.

    There are as many as bookings, so they are always merged with the rows and never
    broadcast: a broadcast for each table would send all of them through the driver.
    """
    return tables.bookings.select(*KEY).distinct().withColumn("_known", F.lit(True)).hint("merge")


def _flagged(name: str, df: DataFrame, booking_keys: DataFrame) -> DataFrame:
    """Distinct rows with multiplicity ``_n`` and flags ``_orphan``, ``_null_key``."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    if name in KEYED_TABLES and name != "bookings":
        grouped = grouped.join(booking_keys, KEY, "left")
        orphan = F.col("_known").isNull()
    else:
        grouped = grouped.withColumn("_known", F.lit(True))
        orphan = F.lit(False)
    return grouped.withColumn("_orphan", orphan).withColumn("_null_key", _null_key(name))


def validation_report(tables: Tables, names=None) -> DataFrame:
    """One row per table: rows read, exact copies, orphan rows, NULL-key rows."""
    names = list(names or TABLES)
    booking_keys = _known_bookings(tables)
    parts = []
    for name in names:
        f = _flagged(name, tables[name], booking_keys)
        parts.append(
            f.agg(
                F.sum("_n").alias("rows_read"),
                F.sum(F.col("_n") - 1).alias("copy_rows"),
                F.sum(F.when(F.col("_orphan"), F.col("_n")).otherwise(0)).alias("orphan_rows"),
                F.sum(F.when(F.col("_null_key"), F.col("_n")).otherwise(0)).alias("null_key_rows"),
            ).select(
                F.lit(name).alias("table_name"),
                *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ["rows_read", "copy_rows", "orphan_rows", "null_key_rows"]],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_validated(tables: Tables, out_dir: str, names=None) -> dict:
    """Write valid rows to ``out_dir/valid/<table>`` and quarantined rows
    (orphans, NULL keys) to ``out_dir/quarantine/<table>`` with their table
    name. Booking copies collapse to one row; other repeated rows are real
    (identical lines each count) and are kept. Returns the valid paths."""
    names = list(names or TABLES)
    booking_keys = _known_bookings(tables)
    valid_paths = {}
    for name in names:
        df = tables[name]
        bad = _null_key(name)
        if name in KEYED_TABLES and name != "bookings":
            marked = df.join(booking_keys, KEY, "left")
            bad = bad | F.col("_known").isNull()
            marked = marked.select(*df.columns, bad.alias("_bad"))
        else:
            marked = df.select(*df.columns, bad.alias("_bad"))
        valid = marked.filter(~F.col("_bad")).drop("_bad")
        if name == "bookings":
            valid = valid.dropDuplicates(KEY)
        quarantine = marked.filter(F.col("_bad")).drop("_bad").withColumn("table_name", F.lit(name))
        vpath = os.path.join(out_dir, "valid", name)
        valid.write.mode("overwrite").parquet(vpath)
        quarantine.write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine", name))
        valid_paths[name] = vpath
    return valid_paths


def read_validated(spark: SparkSession, valid_paths: dict) -> dict:
    return {name: spark.read.schema(TABLES[name]).parquet(p) for name, p in valid_paths.items()}
