"""SQL fragments shared by the reference SQL statements of the jobs.

The statements are plain SQL over the raw tables registered as views under
their own names. They restate what a job returns in the most direct way,
without any of the job's physical choices, so the two can be compared.
"""

# Extended amount of a priced line: price x days x quantity (0 without dates).
AMOUNT = """CASE WHEN {p}start_date IS NULL OR {p}end_date IS NULL THEN 0
 ELSE {price} * (CASE WHEN {p}unit_type = 'N' THEN ({p}end_date - {p}start_date)
                      WHEN {p}unit_type = 'S' THEN ({p}end_date - {p}start_date) + 1 ELSE 1 END)
             * (CASE WHEN {p}basis = 'P' THEN {p}pax ELSE {p}units END) END"""


def amount(price: str = "price", prefix: str = "") -> str:
    return AMOUNT.format(price=price, p=prefix)


DISTINCT_BOOKINGS = "(SELECT DISTINCT operative_incoming, booking_id FROM bookings)"


def included_tax6(gross: str, pct: str) -> str:
    """Included tax ``gross x pct / (100 + pct)`` rounded half away from zero
    to 6 places, computed on scaled integers so no step rounds early."""
    g = f"CAST(({gross}) * 1000000 AS HUGEINT)"
    p = f"CAST(({pct}) * 10000 AS HUGEINT)"
    d = f"(1000000 + {p})"
    scaled = f"sign({g}) * ((2 * abs({g}) * {p} + {d}) // (2 * {d}))"
    return f"CAST(CAST({scaled} AS DECIMAL(28,0)) * CAST(0.000001 AS DECIMAL(7,6)) AS DECIMAL(28,6))"


def truncated_ratio(amount_sql: str, rate_from: str, rate_to: str) -> str:
    """``amount x rate_from / rate_to`` cut toward zero at 5 decimals, on scaled integers."""
    a = f"CAST(({amount_sql}) * 1000000 AS HUGEINT)"
    f = f"CAST(({rate_from}) * 10000000000 AS HUGEINT)"
    t = f"CAST(({rate_to}) * 10000000000 AS HUGEINT)"
    scaled = f"sign({a}) * ((abs({a}) * {f}) // ({t} * 10))"
    return f"CAST(CAST({scaled} AS DECIMAL(30,0)) * CAST(0.00001 AS DECIMAL(6,5)) AS DECIMAL(24,5))"


def round_currency(x: str, currency: str) -> str:
    """Round half away from zero to the currency's decimals (2 when not listed)."""
    def r(n: int) -> str:
        return f"CAST(round({x}, {n}) AS DECIMAL(38,6))"

    return f"CASE WHEN {currency} = 'JPY' THEN {r(0)} WHEN {currency} IN ('KWD', 'BHD') THEN {r(3)} ELSE {r(2)} END"


def snapshot_of(date_sql: str) -> str:
    """Latest snapshot date on or before ``date_sql`` (over all rate rows)."""
    return f"(SELECT max(rate_date) FROM fx_rates WHERE rate_date <= {date_sql})"


def included_tax_at(gross: str, pct: str, places: int) -> str:
    """Exact included tax rounded half away from zero to ``places`` (no 6-place step)."""
    g = f"CAST(({gross}) * 1000000 AS HUGEINT)"
    p = f"CAST(({pct}) * 10000 AS HUGEINT)"
    d = f"(1000000 + {p})"
    scale = 10 ** places
    scaled = f"sign({g}) * ((2 * abs({g}) * {p} * {scale} + 1000000 * {d}) // (2 * 1000000 * {d}))"
    step = "1" if places == 0 else "0." + "0" * (places - 1) + "1"
    return f"CAST(CAST({scaled} AS DECIMAL(30,0)) * CAST({step} AS DECIMAL({places + 1},{places})) AS DECIMAL(38,6))"


def included_tax_currency(gross: str, pct: str, currency: str) -> str:
    return (
        f"CASE WHEN {currency} = 'JPY' THEN {included_tax_at(gross, pct, 0)} "
        f"WHEN {currency} IN ('KWD', 'BHD') THEN {included_tax_at(gross, pct, 3)} "
        f"ELSE {included_tax_at(gross, pct, 2)} END"
    )


# Cost lines with their booking's currency, conversion dates and the four
# rates they convert with (line and booking currency at the rate date, line
# currency and EUR at the creation date), and their tax percentage.
COST_LINE_CONTEXT = """
b AS (SELECT DISTINCT operative_incoming, booking_id, currency AS booking_currency, payment_type,
             CASE WHEN rate_date_rule = 'E' THEN CAST(service_from AS DATE) ELSE CAST(created_ts AS DATE) END AS rate_date,
             CAST(created_ts AS DATE) AS cdate FROM bookings),
rt AS (SELECT DISTINCT tax_type, tax_code, tax_class, tax_scheme, tax_company, pct FROM tax_rates),
l0 AS (SELECT l.*, b.booking_currency, b.payment_type, b.rate_date, b.cdate, rt.pct,
              (SELECT max(rate_date) FROM fx_rates WHERE rate_date <= b.rate_date) AS snap_rd,
              (SELECT max(rate_date) FROM fx_rates WHERE rate_date <= b.cdate) AS snap_cd
       FROM cost_lines l JOIN b ON b.operative_incoming = l.operative_incoming AND b.booking_id = l.booking_id
       LEFT JOIN rt ON rt.tax_type = l.tax_type AND rt.tax_code = l.tax_code AND rt.tax_class = l.tax_class
                   AND rt.tax_scheme = l.tax_scheme AND rt.tax_company = l.tax_company),
l AS (SELECT l0.*, r1.rate AS r_line_rd, r2.rate AS r_book_rd, r3.rate AS r_line_cd, r4.rate AS r_eur_cd FROM l0
      LEFT JOIN fx_rates r1 ON r1.rate_type = 'M' AND r1.rate_date = l0.snap_rd AND r1.currency = l0.currency
      LEFT JOIN fx_rates r2 ON r2.rate_type = 'M' AND r2.rate_date = l0.snap_rd AND r2.currency = l0.booking_currency
      LEFT JOIN fx_rates r3 ON r3.rate_type = 'M' AND r3.rate_date = l0.snap_cd AND r3.currency = l0.currency
      LEFT JOIN fx_rates r4 ON r4.rate_type = 'M' AND r4.rate_date = l0.snap_cd AND r4.currency = 'EUR')
"""


def to_booking(v: str) -> str:
    return f"CASE WHEN l.currency = l.booking_currency THEN CAST({v} AS DECIMAL(38,6)) ELSE CAST({truncated_ratio(v, 'l.r_line_rd', 'l.r_book_rd')} AS DECIMAL(38,6)) END"


def to_eur(v: str) -> str:
    return f"CASE WHEN l.currency = 'EUR' THEN CAST({v} AS DECIMAL(38,6)) ELSE CAST({truncated_ratio(v, 'l.r_line_cd', 'l.r_eur_cd')} AS DECIMAL(38,6)) END"


def per_booking_sums(columns: dict, where: str) -> str:
    """Per distinct booking, sums of cost-line values (0 when none qualify)."""
    sums = ", ".join(f"sum({expr}) AS {name}" for name, expr in columns.items())
    outs = ", ".join(f"CAST(coalesce(t.{name}, 0) AS DECIMAL(38,6)) AS {name}" for name in columns)
    return (
        "WITH " + COST_LINE_CONTEXT + f""",
t AS (SELECT l.operative_incoming, l.booking_id, {sums} FROM l WHERE {where} GROUP BY 1, 2)
SELECT k.operative_incoming, k.booking_id, {outs}
FROM {DISTINCT_BOOKINGS} k LEFT JOIN t ON t.operative_incoming = k.operative_incoming AND t.booking_id = k.booking_id
"""
    )
