"""SQL over input tables by their names, with tables and values as parameters."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession


def quoted(name: str) -> str:
    """``name`` as an identifier in SQL, whatever characters it has."""
    return "`" + name.replace("`", "``") + "`"


def sql_over(
    spark: SparkSession,
    inputs: dict[str, DataFrame],
    statement: str,
    tables: dict[str, str] | None = None,
    values: dict[str, Any] | None = None,
) -> DataFrame:
    """The result of ``statement`` over ``inputs``, which it names like tables.

    ``tables`` are parameters that stand for inputs: with ``{"t": "cost_lines"}``,
    ``FROM IDENTIFIER(:t)`` reads the cost lines. ``values`` are parameters that stand
    for values, as ``:day``. Neither is ever pasted into the text, so names and values
    may hold quotes or whole statements without harm.

    The names are known to this statement only. A temporary view of the session that
    has one of them is an error, since it would be hidden. An unknown name in
    ``tables`` is an error too.
    """
    tables, values = tables or {}, values or {}
    if unknown := set(tables.values()) - set(inputs):
        raise ValueError(f"no input is named {', '.join(sorted(unknown))}")
    if both := set(tables) & set(values):
        raise ValueError(f"parameters that are a table and a value: {', '.join(sorted(both))}")
    made: list[str] = []
    try:
        for name, rows in inputs.items():
            rows.createTempView(quoted(name))
            made.append(name)
        # The plan is resolved here, so it needs the views no longer.
        return spark.sql(statement, args=values | {p: quoted(name) for p, name in tables.items()})
    finally:
        for name in made:
            spark.catalog.dropTempView(name)
