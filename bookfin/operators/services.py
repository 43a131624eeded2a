"""The service tables of the warehouse as one table of margin rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfin.schemas import TABLES


def union_services(tables: dict[str, DataFrame]) -> DataFrame:
    """All rows of ``tables``, tagged with the name of their table as ``service``.

    The result has the columns of ``service_margins``, whatever the order in the tables. A
    column that a table lacks is NULL there; one that no margin row has is left out. Repeated
    rows stay. No table at all is an error.
    """
    if not tables:
        raise ValueError("there is no service table")
    columns = TABLES["service_margins"].fields

    def tagged(name: str, rows: DataFrame) -> DataFrame:
        there = {**{c: F.col(c) for c in rows.columns}, "service": F.lit(name)}
        return rows.select(*(there.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in columns))

    return reduce(DataFrame.unionAll, (tagged(*x) for x in tables.items()))
