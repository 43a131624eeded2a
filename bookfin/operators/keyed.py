"""Joins on the booking key that stay balanced when one key is huge.

A single group booking can own a large share of all lines. A plain shuffle
join sends every line of that booking to one task. ``join_on_key`` therefore

1. broadcasts the keyed side when it is provably small (its row count is
   checked against a bound first), else
2. finds the hot keys from a small sample of the fact side and spreads each
   hot key's facts over ``buckets`` salt values, replicating only the hot
   keys' dimension rows; all other keys join unchanged.

Aggregations placed after the join stay correct because Spark aggregates
partially inside each task before it shuffles on the key again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows of any side we broadcast. Reference tables (tax rates,
# exchange-rate days, contracts) are far below it; facts never qualify.
MAX_BROADCAST_ROWS = 2_000_000

SALT = "_salt"
HOT = "_hot"


# Keyed sides (one row per booking) up to this many rows are broadcast to the
# fact side instead of shuffling the facts.
MAX_KEYED_BROADCAST_ROWS = 1_000_000

_COUNT_MEMO: dict = {}


def _identity(df: DataFrame) -> tuple[int, str]:
    """The plan of ``df`` and its estimated bytes, which change as soon as its files do."""
    return df.semanticHash(), str(df._jdf.queryExecution().analyzed().stats().sizeInBytes())


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (reads at most one more).

    Memoized per plan and size of its input, so repeated checks of the same rows cost
    one job, and a table that has grown is counted anew.
    """
    memo_key = (*_identity(df), max_rows)
    if memo_key not in _COUNT_MEMO:
        _COUNT_MEMO[memo_key] = df.limit(max_rows + 1).count() <= max_rows
    return _COUNT_MEMO[memo_key]


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Broadcast hint on ``df`` only if its row count is within ``max_rows``."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


_HOT_KEY_MEMO: dict = {}


def find_hot_keys(
    facts: DataFrame,
    keys: list[str],
    fraction: float = 0.01,
    min_hits: int = 20,
    max_keys: int = 1000,
    seed: int = 17,
) -> list[tuple]:
    """Keys with about ``min_hits / fraction`` facts or more, from one sampled pass.

    A key is hot when its sampled count reaches ``min_hits`` (with the defaults,
    roughly 2,000 facts or more). At most ``max_keys`` of the hottest keys are
    returned, so the list stays small; any other key still joins exactly, only
    without salting. The sample chooses the join strategy and never drops a
    fact. Results are memoized per plan and size of its input.
    """
    memo_key = (*_identity(facts), tuple(keys), fraction, min_hits, max_keys, seed)
    if memo_key in _HOT_KEY_MEMO:
        return _HOT_KEY_MEMO[memo_key]
    rows = (
        facts.select(*keys)
        .sample(fraction=fraction, seed=seed)
        .groupBy(*keys)
        .count()
        .filter(F.col("count") >= min_hits)
        .orderBy(F.col("count").desc())
        .limit(max_keys)
        .collect()
    )
    hot = [tuple(r[k] for k in keys) for r in rows]
    _HOT_KEY_MEMO[memo_key] = hot
    return hot


def _hot_frame(spark, keys, hot, schema_df):
    fields = [schema_df.schema[k] for k in keys]
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField(f.name, f.dataType) for f in fields])
    return F.broadcast(spark.createDataFrame(hot, schema).withColumn(HOT, F.lit(True)))


def join_on_key(
    facts: DataFrame,
    keyed: DataFrame,
    keys: list[str],
    how: str = "inner",
    hot_keys: list[tuple] | None = None,
    detect_hot: bool = True,
    buckets: int = 64,
    broadcast_rows: int | None = MAX_KEYED_BROADCAST_ROWS,
) -> DataFrame:
    """Join facts (many rows per key) to a keyed side (one row per key).

    ``how`` is ``inner`` or ``left`` (facts kept). The keyed side is broadcast
    when its checked row count is within ``broadcast_rows`` (a bounded count,
    memoized; cheap when the keyed side is a written table). Beyond
    that, or with ``None``, the join shuffles with hot keys salted.
    """
    if broadcast_rows is not None and row_count_at_most(keyed, broadcast_rows):
        return facts.join(F.broadcast(keyed), keys, how)
    if hot_keys is None:
        hot_keys = find_hot_keys(facts, keys) if detect_hot else []
    if not hot_keys:
        return facts.join(keyed, keys, how)
    hot = _hot_frame(facts.sparkSession, keys, hot_keys, facts)
    fact_cols = facts.columns
    salted_facts = (
        facts.join(hot, keys, "left")
        .withColumn(
            SALT,
            F.when(
                F.col(HOT),
                F.pmod(F.xxhash64(*[F.col(c) for c in fact_cols]), F.lit(buckets)),
            ).otherwise(F.lit(0).cast("bigint")),
        )
        .drop(HOT)
    )
    salted_keyed = (
        keyed.join(hot, keys, "left")
        .withColumn(
            SALT,
            F.explode(
                F.when(F.col(HOT), F.sequence(F.lit(0).cast("bigint"), F.lit(buckets - 1).cast("bigint")))
                .otherwise(F.array(F.lit(0).cast("bigint")))
            ),
        )
        .drop(HOT)
    )
    return salted_facts.join(salted_keyed, keys + [SALT], how).drop(SALT)


def distinct_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.select(*keys).distinct()
