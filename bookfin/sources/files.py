"""Declared-schema reads of the raw tables stored as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from bookfin.runtime import if_there
from bookfin.schemas import DIMENSIONS, TABLES


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema.

    Parquet keeps filters and column pruning at the scan, so callers simply
    select and filter what they need.
    """
    return spark.read.schema((TABLES | DIMENSIONS)[name]).parquet(table_path(base_dir, name))


class Tables:
    """Lazy access to the raw tables: ``Tables(spark, folder).bookings``.

    ``frames`` gives tables as DataFrames, for instance from a warehouse
    (``bookfin.sources.warehouse``); the others are read from ``base_dir``.
    """

    def __init__(self, spark: SparkSession, base_dir: str | None = None, frames: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = dict(frames or {})

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            if self.base_dir is None:
                raise ValueError(f"neither a folder nor a DataFrame is given for the table {name}")
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)

    def replaced(self, frames: dict[str, DataFrame]) -> Tables:
        """The same tables, but for those in ``frames``."""
        return Tables(self.spark, self.base_dir, self._cache | frames)

    def dimension(self, name: str) -> DataFrame | None:
        """An optional reference table (``offices``, ``tour_operators``, ``countries``), or None without it."""
        if name in self._cache or self.base_dir is None:
            return self._cache.get(name)
        return if_there(lambda: read_table(self.spark, self.base_dir, name))
