"""Run reference SQL in DuckDB over the raw tables and compare with Spark output."""

from __future__ import annotations

import decimal
import os

import duckdb

TABLE_NAMES = [
    "bookings", "revenue_lines", "cost_lines", "service_margins", "gsa_commissions", "booking_events",
    "hotel_stays", "other_services", "service_contracts", "extra_vouchers", "tax_rates", "fx_rates",
]


def duck_rows(base_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLE_NAMES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base_dir, t + '.parquet')}')")
    return con.execute(sql).fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, float):
        return round(v, 9)
    return v


def normalized(rows) -> list[tuple]:
    out = [tuple(_norm(v) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, base_dir: str, sql: str):
    """Return (matches, first differences) between a Spark DataFrame and SQL."""
    got = normalized(tuple(r) for r in spark_df.collect())
    want = normalized(duck_rows(base_dir, sql))
    if got == want:
        return True, []
    gs, ws = set(got), set(want)
    return False, {"spark_only": sorted(gs - ws, key=str)[:5], "sql_only": sorted(ws - gs, key=str)[:5], "counts": (len(got), len(want))}
