"""bookfin: the finance extract of a tour operator's bookings, built on Spark.

For every booking the library derives one wide finance row: descriptive
attributes, revenue, costs, fees, included taxes and transfer-pricing taxes,
each in the booking's currency and in euros, using as-of exchange-rate
snapshots and currency-aware rounding.

Layout:

* ``bookfin.sources``   – declared-schema readers (files, JDBC) and sinks (Avro).
* ``bookfin.functions`` – ``Column -> Column`` helpers (money, dates, codes).
* ``bookfin.operators`` – ``DataFrame -> DataFrame`` building blocks (filters,
  joins, as-of FX lookups, tax lookups, first-row picks).
* ``bookfin.plans``     – the measures and reports composed from the operators.
* ``bookfin.streaming`` – Structured Streaming versions of the incremental jobs.
* ``bookfin.jobs``      – ready-to-run jobs taking ``(spark, base_dir)``.
"""

__version__ = "0.1.0"

KEY = ["operative_incoming", "booking_id"]
