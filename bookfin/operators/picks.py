"""First-row picks per key, destinations and booking-event summaries.

"First row of each group" is written as a ``min`` over a struct whose leading
fields are the ordering. ``min`` aggregates partially inside every task
before the shuffle, so even a key with a huge share of the rows never sends
more than one candidate per task over the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bookfin import KEY
from bookfin.functions.codes import NO_DESTINATION, dash_key
from bookfin.operators.keyed import MAX_BROADCAST_ROWS, join_on_key, row_count_at_most

CONTRACT_KEY = ["operative_incoming", "contract", "service_type"]
SPAN_DAYS = 32


def first_by(df: DataFrame, keys: list[str], order: list[str], values: list[str], nulls_last: bool = True) -> DataFrame:
    """Per key, the ``values`` of the row that sorts first by ``order``.

    Each ordering column sorts ascending with NULLs last (or first); the value
    columns break remaining ties so the pick is deterministic.
    """
    fields = []
    for i, c in enumerate(order):
        null_rank = F.col(c).isNull() if nulls_last else F.col(c).isNotNull()
        fields += [null_rank.alias(f"_n{i}"), F.col(c).alias(f"_o{i}")]
    fields += [F.col(v).alias(f"_v{j}") for j, v in enumerate(values)]
    picked = df.groupBy(*keys).agg(F.min(F.struct(*fields)).alias("_first"))
    return picked.select(*keys, *[F.col(f"_first._v{j}").alias(v) for j, v in enumerate(values)])


def first_hotel_destination(hotel_stays: DataFrame) -> DataFrame:
    """Per booking, the hotel stay with an English destination name that sorts
    first by hotel, destination code and name (cancelled stays included)."""
    candidates = hotel_stays.filter(F.col("destination_name").isNotNull())
    return first_by(
        candidates,
        KEY,
        ["hotel_id", "destination_code", "destination_name"],
        ["hotel_id", "destination_code", "destination_name"],
    )


def contract_matches(other_services: DataFrame, contracts: DataFrame, broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Other services matched to the contract period valid on their start date.

    A range join: equal office, contract name and service type, and
    ``valid_from <= start_date <= valid_to`` (a NULL bound never matches).
    Up to ``broadcast_rows`` contracts are broadcast, and the range test runs as a residual
    filter of a hash join. More of them are cut into spans of days, see ``_join_by_span``.
    """
    c = contracts.filter(F.col("destination_name").isNotNull()).select(
        F.col("office_id").cast("int").alias("operative_incoming"), "contract", "service_type",
        "destination_code", "destination_name", "valid_from", "valid_to",
    )
    if row_count_at_most(c, broadcast_rows):
        joined = other_services.join(F.broadcast(c), CONTRACT_KEY)
    else:
        joined = _join_by_span(other_services, c)
    valid = F.col("start_date").between(F.col("valid_from"), F.col("valid_to"))
    return joined.filter(valid).select(*KEY, "contract", "service_type", "start_date", "destination_code", "destination_name")


def _join_by_span(services: DataFrame, contracts: DataFrame) -> DataFrame:
    """Services with the contracts that hold on some day of the same span of ``SPAN_DAYS`` days.

    A contract stands in each span that it touches, a service in one, so they meet once at
    most, and a contract of many years meets only the services of a span at a time. Spans
    without services are left out, which keeps contracts without an end short. A contract
    with very many services in one span is spread over several tasks.
    """
    span = lambda day: F.floor(F.unix_date(day) / SPAN_DAYS)
    first, last = services.agg(F.min("start_date"), F.max("start_date")).first()
    spans = F.sequence(span(F.greatest("valid_from", F.lit(first))), span(F.least("valid_to", F.lit(last))))
    used = contracts.filter((F.col("valid_from") <= F.col("valid_to")) & (F.col("valid_from") <= F.lit(last)) & (F.col("valid_to") >= F.lit(first)))
    held = used.withColumn("_span", F.explode(spans))
    started = services.filter(F.col("start_date").isNotNull()).withColumn("_span", span(F.col("start_date")))
    return join_on_key(started, held, [*CONTRACT_KEY, "_span"], broadcast_rows=None)


def first_contract_destination(other_services: DataFrame, contracts: DataFrame) -> DataFrame:
    """Per booking, the matched contract that sorts first by contract name,
    destination code and name."""
    return first_by(
        contract_matches(other_services, contracts),
        KEY,
        ["contract", "destination_code", "destination_name"],
        ["contract", "destination_code", "destination_name"],
    )


def destination_codes(
    bookings: DataFrame, hotel_stays: DataFrame, other_services: DataFrame, contracts: DataFrame, sentinel: bool = True
) -> DataFrame:
    """``code-name`` of the first hotel destination, else of the first
    contracted service's destination, else ``NO_DESTINATION_CODE`` (or NULL
    without the sentinel)."""
    hotel = first_hotel_destination(hotel_stays).select(
        *KEY, dash_key(F.col("destination_code"), F.col("destination_name")).alias("_hotel")
    )
    contract = first_contract_destination(other_services, contracts).select(
        *KEY, dash_key(F.col("destination_code"), F.col("destination_name")).alias("_contract")
    )
    fallback = [F.col("_hotel"), F.col("_contract")] + ([F.lit(NO_DESTINATION)] if sentinel else [])
    return (
        bookings.select(*KEY)
        .join(hotel, KEY, "left")
        .join(contract, KEY, "left")
        .select(*KEY, F.coalesce(*fallback).alias("destination_code"))
    )


def creation_events(booking_events: DataFrame) -> DataFrame:
    return booking_events.filter(F.col("operation") == "A")


def first_booking_ts(bookings: DataFrame, booking_events: DataFrame) -> DataFrame:
    """Earliest creation-event timestamp per booking; NULL when there is none."""
    first = creation_events(booking_events).groupBy(*KEY).agg(F.min("event_ts").alias("first_booking_ts"))
    return bookings.select(*KEY).join(first, KEY, "left")


def first_application(bookings: DataFrame, booking_events: DataFrame) -> DataFrame:
    """Application of each booking's first creation event (by time, then by
    application text; NULLs last)."""
    first = first_by(creation_events(booking_events), KEY, ["event_ts", "application"], ["application"])
    return bookings.select(*KEY).join(first, KEY, "left")


def active_services(bookings: DataFrame, hotel_stays: DataFrame) -> DataFrame:
    """Hotel stays without a cancellation per booking; 0 when there is none."""
    counts = hotel_stays.groupBy(*KEY).agg(
        F.count_if(F.col("cancelled_ts").isNull()).alias("active_services")
    )
    return (
        bookings.select(*KEY)
        .join(counts, KEY, "left")
        .select(*KEY, F.coalesce(F.col("active_services"), F.lit(0)).cast("bigint").alias("active_services"))
    )


# Reference SQL of the picks (plain SQL over the raw tables).
FIRST_BOOKING_TS_SQL = """
SELECT b.operative_incoming, b.booking_id, e.first_booking_ts
FROM (SELECT DISTINCT operative_incoming, booking_id FROM bookings) b
LEFT JOIN (SELECT operative_incoming, booking_id, min(event_ts) AS first_booking_ts
           FROM booking_events WHERE operation = 'A' GROUP BY 1, 2) e
USING (operative_incoming, booking_id)
"""

ACTIVE_HOTEL_STAYS_SQL = """
SELECT b.operative_incoming, b.booking_id, coalesce(h.n, 0)::BIGINT AS active_services
FROM (SELECT DISTINCT operative_incoming, booking_id FROM bookings) b
LEFT JOIN (SELECT operative_incoming, booking_id, count(*) FILTER (WHERE cancelled_ts IS NULL) AS n
           FROM hotel_stays GROUP BY 1, 2) h
USING (operative_incoming, booking_id)
"""

FIRST_APPLICATION_SQL = """
SELECT b.operative_incoming, b.booking_id, e.application
FROM (SELECT DISTINCT operative_incoming, booking_id FROM bookings) b
LEFT JOIN (SELECT operative_incoming, booking_id, application,
                  row_number() OVER (PARTITION BY operative_incoming, booking_id
                                     ORDER BY event_ts ASC NULLS LAST, application ASC NULLS LAST) AS rn
           FROM booking_events WHERE operation = 'A') e
ON b.operative_incoming = e.operative_incoming AND b.booking_id = e.booking_id AND e.rn = 1
"""

FIRST_HOTEL_DESTINATION_SQL = """
SELECT operative_incoming, booking_id, hotel_id, destination_code, destination_name
FROM (SELECT *, row_number() OVER (PARTITION BY operative_incoming, booking_id
                                   ORDER BY hotel_id, destination_code, destination_name) AS rn
      FROM hotel_stays WHERE destination_name IS NOT NULL)
WHERE rn = 1
"""

FIRST_CONTRACT_DESTINATION_SQL = """
SELECT operative_incoming, booking_id, contract, destination_code, destination_name
FROM (SELECT o.operative_incoming, o.booking_id, o.contract, c.destination_code, c.destination_name,
             row_number() OVER (PARTITION BY o.operative_incoming, o.booking_id
                                ORDER BY o.contract, c.destination_code, c.destination_name) AS rn
      FROM other_services o JOIN service_contracts c
        ON c.office_id = o.operative_incoming AND c.contract = o.contract AND c.service_type = o.service_type
       AND o.start_date BETWEEN c.valid_from AND c.valid_to
      WHERE c.destination_name IS NOT NULL)
WHERE rn = 1
"""

DESTINATION_CODE_SQL = """
SELECT b.operative_incoming, b.booking_id,
       coalesce(h.destination_code || '-' || h.destination_name,
                c.destination_code || '-' || c.destination_name, 'NO_DESTINATION_CODE') AS destination_code
FROM (SELECT DISTINCT operative_incoming, booking_id FROM bookings) b
LEFT JOIN (""" + FIRST_HOTEL_DESTINATION_SQL + """) h USING (operative_incoming, booking_id)
LEFT JOIN (""" + FIRST_CONTRACT_DESTINATION_SQL + """) c USING (operative_incoming, booking_id)
"""
