"""Small helpers for tables that pass through Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def map_texts(rows: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: StructType | str) -> DataFrame:
    """``rows.mapInArrow`` with batches of about 4 MB.

    Spark's own bound of 64 MB is held several times over by each task, in the JVM and in
    Python. A session that sets a bound of its own keeps it.
    """
    conf = rows.sparkSession.conf
    if conf.get(BATCH_BYTES, None) is None:
        conf.set(BATCH_BYTES, "4m")
    return rows.mapInArrow(function, schema)


def replaced(batch: pa.RecordBatch, columns: dict[str, pa.Array], names: list[str]) -> pa.RecordBatch:
    """``batch`` with some columns replaced or added, in the order of ``names``."""
    return pa.RecordBatch.from_arrays([columns[n] if n in columns else batch.column(n) for n in names], names)
