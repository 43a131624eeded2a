"""As-of exchange-rate lookups and conversions.

Rates come as snapshots ``(rate_type, rate_date, currency, rate)`` where
``rate`` is the value of one unit in a common base. A date converts with the
latest snapshot date on or before it, chosen over all rate types and
currencies; the currency is then looked up inside that snapshot, with no
fallback to an older one. Dates after the last snapshot use the last one;
dates before the first have no rate.

The as-of step is an equi-join: the snapshot calendar is expanded into one row
per calendar day between the first and the last snapshot, joined with the
rates of one type. That table grows with the calendar and the currency list,
not with the facts, so it is broadcast (after a row-count check) and every
lookup is a broadcast hash join with no shuffle of the facts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bookfin import sqltext
from bookfin.functions.money import truncated_ratio
from bookfin.operators.keyed import MAX_BROADCAST_ROWS
from bookfin.runtime import shared_root


def snapshot_days(fx_rates: DataFrame) -> DataFrame:
    """``(fx_day, snapshot_date)`` for every day from the first to the last snapshot.

    The window runs over the distinct snapshot dates only (at most one per
    calendar day), so its single partition stays small.
    """
    snaps = fx_rates.select(F.col("rate_date").alias("snapshot_date")).distinct()
    nxt = F.lead("snapshot_date").over(Window.orderBy("snapshot_date"))
    spans = snaps.withColumn("next_date", nxt)
    last_day = F.coalesce(F.date_sub(F.col("next_date"), 1), F.col("snapshot_date"))
    return spans.select(
        F.explode(F.sequence(F.col("snapshot_date"), last_day)).alias("fx_day"),
        F.col("snapshot_date"),
    )


class FxTable:
    """Rates of one rate type, ready for as-of lookups by day and currency.

    Construction reads only the rate table's date bounds and currency count
    (one small aggregate over the reference table).
    """

    def __init__(self, fx_rates: DataFrame, rate_type: str = "M", max_rows: int = MAX_BROADCAST_ROWS):
        fx = fx_rates.select("rate_type", "rate_date", "currency", "rate")
        bounds = fx.agg(
            F.min("rate_date").alias("lo"),
            F.max("rate_date").alias("hi"),
            F.countDistinct("currency").alias("currencies"),
        ).first()
        self.first_day = bounds["lo"]
        self.last_day = bounds["hi"]
        self.rate_type = rate_type
        self.days = snapshot_days(fx)
        rates = (
            fx.filter(F.col("rate_type") == rate_type)
            .dropDuplicates(["rate_date", "currency"])
            .select(
                F.col("rate_date").alias("snapshot_date"),
                F.col("currency").alias("fx_currency"),
                F.col("rate").alias("fx_rate"),
            )
        )
        by_day = self.days.join(rates, "snapshot_date").select("fx_day", "fx_currency", "fx_rate")
        currencies = fx.select(F.col("currency").alias("fx_known_currency")).distinct()
        # The day table has one row per calendar day from the first to the last
        # snapshot, and the rate table at most one per day and currency: both
        # bounds are known without reading the rates again.
        span = (self.last_day - self.first_day).days + 1 if self.first_day else 0
        self._small_days = span <= max_rows
        self._small = span * (bounds["currencies"] or 0) <= max_rows
        # The derived lookup tables are used by many joins of one job. They are
        # written once to the shared checkpoint folder, so every lookup reads
        # the small result instead of re-deriving it, and a lost executor
        # re-reads it instead of recomputing.
        shared_root(fx_rates.sparkSession)
        self.days = self.days.checkpoint(eager=True)
        self.by_day = by_day.checkpoint(eager=True)
        self.currencies = currencies.checkpoint(eager=True)

    def _hint(self, df: DataFrame, small: bool) -> DataFrame:
        return F.broadcast(df) if small else df

    def _day_key(self, date: Column) -> Column:
        """Lookup day: the date itself, clamped to the last snapshot day.

        ``least`` skips NULLs, so a missing date is kept NULL explicitly (it
        must find no rate, not the last one).
        """
        if self.last_day is None:
            return F.lit(None).cast("date")
        return F.when(date.isNotNull(), F.least(date, F.lit(self.last_day)))

    def snapshot_of(self, df: DataFrame, date: Column, name: str = "snapshot_date") -> DataFrame:
        """Add the as-of snapshot date of ``date`` (NULL before the first snapshot)."""
        d = self.days.select(F.col("fx_day").alias(f"{name}__day"), F.col("snapshot_date").alias(name))
        d = self._hint(d, self._small_days)
        return df.join(d, self._day_key(date) == F.col(f"{name}__day"), "left").drop(f"{name}__day")

    def rate_of(self, df: DataFrame, date: Column, currency: Column, name: str) -> DataFrame:
        """Add the rate of ``currency`` in the as-of snapshot of ``date`` as ``name``."""
        r = self.by_day.select(
            F.col("fx_day").alias(f"{name}__day"),
            F.col("fx_currency").alias(f"{name}__ccy"),
            F.col("fx_rate").alias(name),
        )
        r = self._hint(r, self._small)
        cond = (self._day_key(date) == F.col(f"{name}__day")) & (currency == F.col(f"{name}__ccy"))
        return df.join(r, cond, "left").drop(f"{name}__day", f"{name}__ccy")

    def convert(
        self,
        df: DataFrame,
        amount: Column,
        from_ccy: Column,
        to_ccy: Column,
        date: Column,
        name: str,
        same_is_identity: bool = True,
    ) -> DataFrame:
        """Add ``name`` = amount converted at the as-of snapshot of ``date``.

        ``amount x rate(from) / rate(to)`` cut toward zero at 5 decimals; NULL
        when a rate is missing. With ``same_is_identity`` equal codes leave the
        amount unchanged without needing a rate.
        """
        df = self.rate_of(df, date, from_ccy, f"{name}__rf")
        df = self.rate_of(df, date, to_ccy, f"{name}__rt")
        value = truncated_ratio(amount, F.col(f"{name}__rf"), F.col(f"{name}__rt"))
        if same_is_identity:
            value = F.when(from_ccy == to_ccy, amount).otherwise(value)
        return df.withColumn(name, value).drop(f"{name}__rf", f"{name}__rt")

    def with_known_currency(self, df: DataFrame, currency: Column, name: str = "known_currency") -> DataFrame:
        """Add a boolean: does ``currency`` occur anywhere in the rate table."""
        c = F.broadcast(self.currencies) if self._small else self.currencies
        return (
            df.join(c, currency == F.col("fx_known_currency"), "left")
            .withColumn(name, F.col("fx_known_currency").isNotNull())
            .drop("fx_known_currency")
        )

    def eur_unit_rate(self, df: DataFrame, currency: Column, date: Column, name: str = "eur_unit_rate") -> DataFrame:
        """EUR value of one unit of ``currency`` at ``date``, cut at 5 decimals."""
        df = self.rate_of(df, date, currency, f"{name}__rf")
        df = self.rate_of(df, date, F.lit("EUR"), f"{name}__rt")
        value = truncated_ratio(F.lit(1), F.col(f"{name}__rf"), F.col(f"{name}__rt"))
        return df.withColumn(name, value.cast("decimal(18,5)")).drop(f"{name}__rf", f"{name}__rt")


# Reference SQL of the as-of lookups (plain SQL over the raw tables).
FX_SNAPSHOT_DATES_SQL = """
SELECT d.creation_date, """ + sqltext.snapshot_of("d.creation_date") + """ AS snapshot_date
FROM (SELECT DISTINCT CAST(created_ts AS DATE) AS creation_date FROM bookings) d
"""

BOOKING_EUR_UNIT_RATE_SQL = """
WITH b AS (SELECT DISTINCT operative_incoming, booking_id, currency, CAST(created_ts AS DATE) AS d FROM bookings),
s AS (SELECT b.*, """ + sqltext.snapshot_of("b.d") + """ AS snap FROM b)
SELECT s.operative_incoming, s.booking_id,
       CAST(""" + sqltext.truncated_ratio("1", "r1.rate", "r2.rate") + """ AS DECIMAL(18,5)) AS eur_unit_rate
FROM s
LEFT JOIN fx_rates r1 ON r1.rate_type = 'M' AND r1.rate_date = s.snap AND r1.currency = s.currency
LEFT JOIN fx_rates r2 ON r2.rate_type = 'M' AND r2.rate_date = s.snap AND r2.currency = 'EUR'
"""

COST_LINES_IN_EUR_SQL = """
WITH l AS (SELECT operative_incoming, booking_id, currency, start_date, price,
                  """ + sqltext.snapshot_of("start_date") + """ AS snap FROM cost_lines)
SELECT l.operative_incoming, l.booking_id, l.currency, l.start_date, l.price,
       CAST(""" + sqltext.truncated_ratio("l.price", "r1.rate", "r2.rate") + """ AS DECIMAL(18,5)) AS price_eur
FROM l
LEFT JOIN fx_rates r1 ON r1.rate_type = 'M' AND r1.rate_date = l.snap AND r1.currency = l.currency
LEFT JOIN fx_rates r2 ON r2.rate_type = 'M' AND r2.rate_date = l.snap AND r2.currency = 'EUR'
"""
