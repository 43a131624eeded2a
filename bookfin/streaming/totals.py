"""Streaming running totals: cost per booking and currency, events per booking."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bookfin import KEY
from bookfin.functions.money import TOTAL, priced
from bookfin.runtime import run_folder
from bookfin.streaming.upserts import current_rows, file_stream, run_upserts


def cost_line_totals(lines: DataFrame) -> DataFrame:
    """Lines and summed extended amount per booking and line currency."""
    return lines.groupBy(*KEY, "currency").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(priced(F.col("price"))).cast(TOTAL).alias("amount"),
    )


def event_counts(events: DataFrame) -> DataFrame:
    """Events and first/last event time per booking and operation."""
    return events.groupBy(*KEY, "operation").agg(
        F.count(F.lit(1)).alias("events"),
        F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
    )


def stream_cost_line_totals(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep cost totals per booking and currency up to date from a stream of
    cost-line files in ``source_dir``; returns the current totals."""
    work = work_dir or run_folder(spark, "cost-line-totals")
    out = os.path.join(work, "updates")
    run_upserts(cost_line_totals(file_stream(spark, source_dir, "cost_lines")), out, os.path.join(work, "checkpoint"))
    return current_rows(spark, out, KEY + ["currency"], ["lines", "amount"]).select(
        *KEY, "currency", "lines", F.col("amount").cast(TOTAL).alias("amount")
    )


def stream_event_counts(spark: SparkSession, source_dir: str, work_dir: str | None = None) -> DataFrame:
    """Keep event counts per booking and operation up to date from a stream of
    audit-event files in ``source_dir``; returns the current counts."""
    work = work_dir or run_folder(spark, "booking-event-counts")
    out = os.path.join(work, "updates")
    run_upserts(event_counts(file_stream(spark, source_dir, "booking_events")), out, os.path.join(work, "checkpoint"))
    return current_rows(spark, out, KEY + ["operation"], ["events", "first_event_ts", "last_event_ts"])
