"""As-of lookups for tables of rates that are too large to broadcast.

Rows and snapshots are merged into one table and sorted by date, so that the latest snapshot
before a row is simply the last one that was passed. To keep that from being one long pass,
dates are cut into spans of days. Each span starts with the latest snapshot of the spans before
it, and is dealt over several tasks, each with the span's few snapshots.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfin.functions.money import truncated_ratio
from bookfin.operators.keyed import join_on_key

SPAN_DAYS, TASKS = 32, 16


def with_latest(rows: DataFrame, days: DataFrame, day: str, at: Column, name: str, span_days: int = SPAN_DAYS, tasks: int = TASKS) -> DataFrame:
    """``rows`` with ``name``, the latest ``day`` of ``days`` on or before the date ``at``; NULL if there is none or ``at`` is NULL."""
    span = lambda date: F.floor(F.unix_date(date) / span_days)
    merged = rows.select(at.alias("_at"), F.lit(None).cast("date").alias("_day"), F.struct(*rows.columns).alias("_row"), span(at).alias("_span"), F.pmod(F.xxhash64(*rows.columns), F.lit(tasks)).cast("int").alias("_task"))

    own = days.select(F.col(day).alias("_day")).where("_day is not null").distinct().withColumn("_span", span(F.col("_day")))
    # One row a span: what the spans before it leave behind.
    used = merged.select("_span").where("_span is not null").distinct()
    last = own.groupBy("_span").agg(F.max("_day").alias("_day"))
    before = Window.orderBy("_span").rowsBetween(Window.unboundedPreceding, -1)
    carried = used.join(last, "_span", "full").withColumn("_day", F.max("_day").over(before)).where("_day is not null").select("_day", "_span")
    passed = own.union(carried).select(
        F.col("_day").alias("_at"), "_day", F.lit(None).cast(merged.schema["_row"].dataType).alias("_row"), "_span", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))).alias("_task")
    )
    order = Window.partitionBy("_span", "_task").orderBy("_at", F.col("_row").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = merged.union(passed).withColumn("_day", F.last("_day", ignorenulls=True).over(order)).where(F.col("_row").isNotNull())
    return found.select("_row.*", F.col("_day").alias(name))


def converted(rows: DataFrame, fx_rates: DataFrame, amount: Column, from_ccy: Column, to_ccy: Column, at: Column, name: str, rate_type: str = "M") -> DataFrame:
    """``rows`` with ``name``: ``amount`` converted at the latest snapshot on or before ``at``, as ``FxTable.convert`` does it.

    Nothing is broadcast. Currencies that most rows have are spread over several tasks.
    """
    found = with_latest(rows.withColumns({"_from": from_ccy, "_to": to_ccy}), fx_rates, "rate_date", at, "_snapshot")
    rates = fx_rates.where(F.col("rate_type") == rate_type).dropDuplicates(["rate_date", "currency"])
    for currency in ("_from", "_to"):
        own = rates.select(F.col("rate_date").alias("_snapshot"), F.col("currency").alias(currency), F.col("rate").alias(f"{currency}_rate"))
        found = join_on_key(found, own, ["_snapshot", currency], "left", broadcast_rows=None)
    value = truncated_ratio(amount, F.col("_from_rate"), F.col("_to_rate"))
    return found.withColumn(name, value).drop("_from", "_to", "_snapshot", "_from_rate", "_to_rate")
