"""Join helpers: size-checked broadcasts and hot-key salting.

A dimension is broadcast only after its row count has been checked against
a bound; above the bound the join is left to the planner (sort-merge with
adaptive skew handling).  Joins of the fact table on a customer key meet
one or a few buyers that may hold a large share of all rows; those keys are
found with a frequent-items pass over a sample and spread over several
shuffle partitions by salting, replicating only the matching dimension
rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_ROW_LIMIT = 2_000_000


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``broadcast(df)`` when it has at most ``max_rows`` rows, else ``df``."""
    n = df.count()
    return F.broadcast(df) if n <= max_rows else df


def hot_keys(df: DataFrame, key: str, share: float = 0.05, sample_fraction: float = 0.02,
             seed: int = 17) -> list:
    """Keys that may hold at least ``share`` of the rows.

    Uses the one-pass frequent-items sketch over a sample, so the answer
    (a superset of the truly hot keys, at most about 1 / share of them) is
    cheap and bounded.  Used only to shape the plan, never the results.
    """
    sample = df.select(key).where(F.col(key).isNotNull()).sample(fraction=sample_fraction, seed=seed)
    row = sample.stat.freqItems([key], support=share).first()
    return sorted(v for v in (row[0] if row else []) if v is not None)


def hot_keys_from_counts(counts: DataFrame, key: str, count_col: str, share: float = 0.05) -> list:
    """Keys whose count is at least ``share`` of the total, from a per-key count table.

    At most 1 / share keys can qualify, so the list is bounded.
    """
    total = F.broadcast(counts.agg(F.sum(count_col).alias("_total")))  # one row
    rows = (counts.crossJoin(total).where(F.col(count_col) >= F.lit(share) * F.col("_total"))
            .select(key).collect())
    return sorted(r[0] for r in rows if r[0] is not None)


def spread_by_key(fact: DataFrame, key: str, keys: list, spread_col: str = "transaction_id",
                  buckets: int = 32) -> DataFrame:
    """Bring the rows of a ``key`` together, in one shuffle; ``_salt`` spreads hot keys and rows without a key.

    A later ``distinct``, and grouping or joining by ``key`` and ``_salt``,
    find their rows in place.
    """
    spread = F.col(key).isNull() | F.col(key).isin(keys)
    salt = F.when(spread, F.pmod(F.xxhash64(spread_col), F.lit(buckets))).otherwise(F.lit(0)).cast("int")
    return fact.withColumn("_salt", salt).repartition(key, "_salt")


def salted_join(fact: DataFrame, dim: DataFrame, key: str, how: str = "left",
                spread_col: str = "transaction_id", buckets: int = 32,
                keys: list | None = None) -> DataFrame:
    """Join ``fact`` to ``dim`` on ``key`` with hot keys spread over ``buckets``.

    Rows of ``fact`` with a hot key get a salt from a hash of ``spread_col``;
    the dimension rows of hot keys are replicated once per salt value, all
    other rows use salt 0.  The result equals ``fact.join(dim, key, how)``
    for inner and left joins.
    """
    if how not in ("left", "inner"):
        raise ValueError("salted_join supports left and inner joins")
    keys = hot_keys(fact, key) if keys is None else keys
    if not keys:
        return fact.join(dim, key, how)
    is_hot = F.col(key).isin(keys)
    salted_fact = fact.withColumn(
        "_salt", F.when(is_hot, F.pmod(F.xxhash64(spread_col), F.lit(buckets))).otherwise(F.lit(0)))
    salted_dim = dim.withColumn(
        "_salt", F.explode(F.when(is_hot, F.sequence(F.lit(0), F.lit(buckets - 1)))
                           .otherwise(F.array(F.lit(0)))))
    return salted_fact.join(salted_dim, [key, "_salt"], how).drop("_salt")
