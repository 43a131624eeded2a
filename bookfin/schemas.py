"""Declared schemas of the raw booking-warehouse extracts.

Every reader applies these schemas instead of inferring them, so a file with a
drifted type fails fast instead of silently changing the arithmetic.
"""

from pyspark.sql import types as T

MONEY = T.DecimalType(18, 6)
PCT = T.DecimalType(7, 4)
RATE = T.DecimalType(18, 10)
TOTAL = T.DecimalType(38, 6)

KEY_FIELDS = [
    T.StructField("operative_incoming", T.IntegerType()),
    T.StructField("booking_id", T.LongType()),
]

TAX_KEY = ["tax_type", "tax_code", "tax_class", "tax_scheme", "tax_company"]


def _s(name):
    return T.StructField(name, T.StringType())


def _tax_key_fields():
    return [_s(c) for c in TAX_KEY]


def _priced_fields():
    return [
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("pax", T.IntegerType()),
        _s("unit_type"),
        _s("basis"),
        T.StructField("price", MONEY),
        _s("record_type"),
        _s("billable"),
        _s("reversal"),
        _s("regime"),
        _s("transfer_flag"),
    ]


TS = T.TimestampNTZType()

BOOKINGS = T.StructType(
    KEY_FIELDS
    + [
        T.StructField("created_ts", TS),
        T.StructField("modified_ts", TS),
        T.StructField("cancelled_ts", TS),
        T.StructField("service_from", TS),
        T.StructField("service_to", TS),
        _s("currency"),
        _s("partner_currency"),
        _s("payment_type"),
        T.StructField("client_id", T.LongType()),
        _s("client_market"),
        _s("client_country"),
        _s("interface"),
        T.StructField("interface_partner_id", T.LongType()),
        _s("rate_date_rule"),
        T.StructField("invoicing_office_id", T.IntegerType()),
        _s("holder"),
        T.StructField("num_adults", T.IntegerType()),
        T.StructField("num_children", T.IntegerType()),
        _s("department_code"),
        _s("booking_type"),
        _s("invoicing_booking"),
        _s("invoicing_admin"),
        _s("confirmed_booking"),
        T.StructField("client_commission_pct", PCT),
        T.StructField("client_override_pct", PCT),
        T.StructField("partner_code", T.LongType()),
        T.StructField("partner_brand", T.IntegerType()),
        T.StructField("partner_agency_code", T.LongType()),
        T.StructField("partner_agency_brand", T.IntegerType()),
        T.StructField("booking_file_incoming", T.IntegerType()),
        T.StructField("booking_file_number", T.LongType()),
        _s("credit_type"),
        _s("nationality"),
        _s("agency_ref"),
        _s("agent_code"),
        _s("resale_code"),
    ]
)

REVENUE_LINES = T.StructType(
    KEY_FIELDS + _priced_fields() + _tax_key_fields() + [T.StructField("stated_tax", MONEY)]
)

COST_LINES = T.StructType(
    KEY_FIELDS
    + _priced_fields()
    + _tax_key_fields()
    + [_s("currency"), T.StructField("extra_no", T.IntegerType())]
)

SERVICE_MARGINS = T.StructType(
    KEY_FIELDS
    + [_s("service"), T.StructField("extra_no", T.IntegerType())]
    + _tax_key_fields()
    + [
        _s("sale_regime"),
        _s("cost_regime"),
        T.StructField("sale", MONEY),
        T.StructField("cost", MONEY),
        T.StructField("channel_margin", MONEY),
        T.StructField("cost_margin", MONEY),
    ]
)

GSA_COMMISSIONS = T.StructType(
    KEY_FIELDS + [T.StructField("amount", MONEY), T.StructField("tax", MONEY)]
)

BOOKING_EVENTS = T.StructType(
    KEY_FIELDS + [_s("operation"), T.StructField("event_ts", TS), _s("application")]
)

HOTEL_STAYS = T.StructType(
    KEY_FIELDS
    + [
        T.StructField("hotel_id", T.LongType()),
        _s("destination_code"),
        _s("destination_name"),
        T.StructField("cancelled_ts", TS),
    ]
)

OTHER_SERVICES = T.StructType(
    KEY_FIELDS + [_s("contract"), _s("service_type"), T.StructField("start_date", T.DateType())]
)

SERVICE_CONTRACTS = T.StructType(
    [
        T.StructField("office_id", T.IntegerType()),
        _s("contract"),
        _s("service_type"),
        _s("destination_code"),
        _s("destination_name"),
        T.StructField("valid_from", T.DateType()),
        T.StructField("valid_to", T.DateType()),
    ]
)

EXTRA_VOUCHERS = T.StructType(
    KEY_FIELDS
    + [
        T.StructField("extra_no", T.IntegerType()),
        _s("voucher_id"),
        _s("interface"),
        _s("campaign_id"),
        _s("campaign_interface"),
        _s("profitable"),
    ]
)

TAX_RATES = T.StructType(_tax_key_fields() + [T.StructField("pct", PCT)])

FX_RATES = T.StructType(
    [
        _s("rate_type"),
        T.StructField("rate_date", T.DateType()),
        _s("currency"),
        T.StructField("rate", RATE),
    ]
)

TABLES = {
    "bookings": BOOKINGS,
    "revenue_lines": REVENUE_LINES,
    "cost_lines": COST_LINES,
    "service_margins": SERVICE_MARGINS,
    "gsa_commissions": GSA_COMMISSIONS,
    "booking_events": BOOKING_EVENTS,
    "hotel_stays": HOTEL_STAYS,
    "other_services": OTHER_SERVICES,
    "service_contracts": SERVICE_CONTRACTS,
    "extra_vouchers": EXTRA_VOUCHERS,
    "tax_rates": TAX_RATES,
    "fx_rates": FX_RATES,
}

# Optional reference tables that name what bookings refer to by id.
DIMENSIONS = {
    "offices": T.StructType([T.StructField("office_id", T.LongType()), _s("company"), _s("office_code"), _s("description")]),
    "tour_operators": T.StructType([T.StructField("client_id", T.LongType()), _s("short_name")]),
    "countries": T.StructType([_s("country_code"), _s("iso_code")]),
}

# Tables whose rows belong to one booking through the key K.
KEYED_TABLES = [
    "bookings",
    "revenue_lines",
    "cost_lines",
    "service_margins",
    "gsa_commissions",
    "booking_events",
    "hotel_stays",
    "other_services",
    "extra_vouchers",
]
