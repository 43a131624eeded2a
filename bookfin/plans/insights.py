"""Finance and data-quality reports over the booking warehouse.

Every report here is one aggregate (or a few joined ones) over whole tables;
skewed groups (a dominant tour operator, a popular hotel, the group booking
with many lines) are handled by partial aggregation inside each task before
the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bookfin import KEY
from bookfin.functions.dates import month_of
from bookfin.functions.money import TOTAL, included_tax, priced, round_half_up, scale_by_rate
from bookfin.operators import bookings as bk
from bookfin.operators.fx import FxTable
from bookfin.operators.keyed import bounded_broadcast, join_on_key
from bookfin.operators.lines import is_billable
from bookfin.operators.tax import unique_rates, with_pct
from bookfin.plans import measures as ms
from bookfin.plans.measures import FEES
from bookfin.schemas import TAX_KEY


def market_month_summary(bookings: DataFrame, revenue_lines: DataFrame, fx_rates: DataFrame, floor=bk.HEADER_FLOOR) -> DataFrame:
    """Bookings, cancellations and transaction value in EUR per source market
    and creation month (header scope)."""
    fx = FxTable(fx_rates)
    scoped = bookings.filter(bk.in_header_scope(floor))
    ctx = bk.booking_context(scoped, fx)
    totals = ms.revenue_totals(revenue_lines, ctx, None).select(*KEY, "ttv")
    per_booking = (
        bk.distinct_bookings(scoped)
        .select(*KEY, "client_country", "client_market", "created_ts", "cancelled_ts")
        .join(ctx.select(*KEY, "eur_unit_rate"), KEY, "inner")
        .join(totals, KEY, "left")
        .select(
            bk.source_market(F.col("client_country"), F.col("client_market")).alias("source_market"),
            month_of(F.col("created_ts")).alias("creation_month"),
            F.col("cancelled_ts"),
            F.coalesce(
                round_half_up(scale_by_rate(F.coalesce(F.col("ttv"), F.lit(0)), F.col("eur_unit_rate")), 2),
                F.lit(0).cast(TOTAL),
            ).alias("ttv_eur"),
        )
    )
    return per_booking.groupBy("source_market", "creation_month").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count("cancelled_ts").alias("cancelled"),
        F.sum("ttv_eur").cast(TOTAL).alias("ttv_eur"),
    )


def tour_operator_ranking(bookings: DataFrame, k: int = 10) -> DataFrame:
    """Top ``k`` tour operators by bookings created in each month.

    Counting is a partial aggregate; the ranking filter ``rank <= k`` lets
    Spark cut each month's candidates to ``k`` inside every task before the
    shuffle (a window group limit), so a month never ships all its clients.
    """
    counts = (
        bk.distinct_bookings(bookings)
        .select(month_of(F.col("created_ts")).alias("creation_month"), "client_id")
        .groupBy("creation_month", "client_id")
        .agg(F.count(F.lit(1)).alias("bookings"))
    )
    w = Window.partitionBy("creation_month").orderBy(F.col("bookings").desc(), F.col("client_id").asc())
    return (
        counts.withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("creation_month", F.col("rank").cast("int"), "client_id", "bookings")
    )


def tax_key_liability(cost_lines: DataFrame, tax_rates: DataFrame) -> DataFrame:
    """Input tax of billable cost lines by tax key, currency and service month."""
    lines = cost_lines.filter(is_billable() & F.col("currency").isNotNull() & F.col("start_date").isNotNull())
    rated = with_pct(lines, unique_rates(tax_rates), "inner")
    return (
        rated.select(
            *TAX_KEY,
            "currency",
            month_of(F.col("start_date")).alias("month"),
            priced(F.col("price")).alias("_base"),
            priced(included_tax(F.col("price"), F.col("pct"))).alias("_tax"),
        )
        .groupBy(*TAX_KEY, "currency", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("_base").cast(TOTAL).alias("base"),
            F.sum("_tax").cast(TOTAL).alias("tax"),
        )
    )


def currency_exposure(cost_lines: DataFrame, fx_rates: DataFrame) -> DataFrame:
    """Cost-line spend per currency and service month, in line currency and
    EUR, with the number of lines that cannot be converted."""
    fx = FxTable(fx_rates)
    lines = cost_lines.filter(F.col("currency").isNotNull() & F.col("start_date").isNotNull()).select(
        "currency", "start_date", priced(F.col("price")).alias("_amt")
    )
    lines = fx.convert(lines, F.col("_amt"), F.col("currency"), F.lit("EUR"), F.col("start_date"), "_eur", same_is_identity=False)
    return (
        lines.withColumn("month", month_of(F.col("start_date")))
        .groupBy("currency", "month")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("_amt").cast(TOTAL).alias("amount"),
            F.sum(F.col("_eur").cast(TOTAL)).cast(TOTAL).alias("amount_eur"),
            F.count_if(F.col("_eur").isNull()).alias("unconverted"),
        )
    )


def unrated_tax_keys(tables: dict, tax_rates: DataFrame) -> DataFrame:
    """Tax keys on sale, cost or margin rows that find no rate, with row counts.

    A NULL key part never matches a rate; NULL parts group as their own value.
    """
    rates = unique_rates(tax_rates).select(*[F.col(c).alias(f"_r_{c}") for c in TAX_KEY])
    cond = None
    for c in TAX_KEY:
        eq = F.col(c) == F.col(f"_r_{c}")
        cond = eq if cond is None else cond & eq
    parts = []
    for name, df in tables.items():
        unrated = df.select(*TAX_KEY).join(rates, cond, "left_anti")
        parts.append(
            unrated.groupBy(*TAX_KEY).agg(F.count(F.lit(1)).alias("lines")).select(F.lit(name).alias("table_name"), *TAX_KEY, "lines")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hotel_cancellation_rates(hotel_stays: DataFrame) -> DataFrame:
    """Stays and cancelled share per hotel."""
    return (
        hotel_stays.groupBy("hotel_id")
        .agg(F.count(F.lit(1)).alias("stays"), F.count("cancelled_ts").alias("cancelled"))
        .withColumn("cancel_share", F.col("cancelled").cast("double") / F.col("stays").cast("double"))
    )


def destination_margins(bookings: DataFrame, hotel_stays: DataFrame, service_margins: DataFrame) -> DataFrame:
    """Sale, cost and margins by hotel destination and booking currency.

    Margins are summed per booking before they meet the destination, so the
    join is one row per booking on both sides.
    """
    from bookfin.operators.picks import first_by

    dest = first_by(hotel_stays, KEY, ["hotel_id", "destination_code"], ["destination_code"])
    z = F.lit(0)
    money = ["sale", "cost", "channel_margin", "cost_margin"]
    per_booking = service_margins.groupBy(*KEY).agg(*[F.sum(F.coalesce(F.col(c), z)).alias(c) for c in money])
    b = bk.distinct_bookings(bookings).select(*KEY, "currency")
    rows = b.join(dest, KEY, "inner").join(per_booking, KEY, "left")
    return rows.groupBy("destination_code", "currency").agg(
        F.count(F.lit(1)).alias("bookings"),
        *[F.coalesce(F.sum(c), z).cast(TOTAL).alias(c) for c in money],
    )


def office_fee_lines(bookings: DataFrame, cost_lines: DataFrame) -> DataFrame:
    """Billable fee lines by operating office, creation month, fee code and currency."""
    codes = [code for _, code in FEES]
    lines = cost_lines.filter(is_billable() & F.col("currency").isNotNull() & F.col("record_type").isin(codes))
    b = bk.distinct_bookings(bookings).select(*KEY, month_of(F.col("created_ts")).alias("creation_month"))
    joined = join_on_key(lines, b, KEY)
    return (
        joined.select("operative_incoming", "creation_month", "record_type", "currency", priced(F.col("price")).alias("_amt"))
        .groupBy("operative_incoming", "creation_month", "record_type", "currency")
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("_amt").cast(TOTAL).alias("amount"))
    )


def approx_margin_quantiles_by_service(service_margins: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of channel margin per service.

    ``percentile_approx`` keeps a mergeable sketch per task, so one service
    with most rows costs no more than any other.
    """
    m = service_margins.filter(F.col("channel_margin").isNotNull())
    q = F.percentile_approx("channel_margin", [0.5, 0.9], accuracy)
    return (
        m.groupBy("service")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "service",
            "n",
            F.col("_q")[0].cast("decimal(18,6)").alias("p50"),
            F.col("_q")[1].cast("decimal(18,6)").alias("p90"),
        )
    )


def approx_distinct_clients_by_market(bookings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact bookings and approximate distinct tour operators per market and month."""
    b = bk.distinct_bookings(bookings).select("client_market", month_of(F.col("created_ts")).alias("creation_month"), "client_id")
    return b.groupBy("client_market", "creation_month").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.approx_count_distinct("client_id", rsd).alias("clients"),
    )
