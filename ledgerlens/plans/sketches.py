"""One-pass approximate aggregates for very large feeds.

``percentile_approx`` keeps a Greenwald-Khanna summary per task and merges
them; its accuracy parameter bounds the rank error by ``1 / accuracy`` of
the row count.  ``approx_count_distinct`` is HyperLogLog++, whose sketch
has a fixed size however many rows a group holds.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.operators.prepare import completed_transactions

QUANTILES = (0.01, 0.03, 0.25, 0.5, 0.75, 0.99)


def approx_amount_quantiles(txns: DataFrame, qs=QUANTILES, rank_error: float = 0.001) -> DataFrame:
    """One row per q: an amount whose rank is within ``rank_error * n`` of ``q * n``, and exact n."""
    amounts = completed_transactions(txns, "total_amount").where(F.col("total_amount").isNotNull())
    accuracy = int(math.ceil(2.0 / rank_error))  # twice the accuracy the bound needs
    row = amounts.agg(F.percentile_approx("total_amount", list(qs), accuracy).alias("_v"),
                      F.count(F.lit(1)).alias("n_values"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return (row.select(F.arrays_zip(qarr.alias("q"), F.col("_v").alias("amount")).alias("_z"), "n_values")
            .select(F.explode("_z").alias("_z"), "n_values")
            .select(F.col("_z.q").alias("q"), F.col("_z.amount").alias("amount"),
                    F.col("n_values").cast("bigint")))


def approx_unique_customers_by_country(txns: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact completed-row counts and a HyperLogLog estimate of distinct buyers per country.

    The sketches are fed from the transactions themselves, so no table of
    distinct customers is built.
    """
    joined = (completed_transactions(txns, "customer_id")
              .join(bounded_broadcast(customers.select("customer_id", "country")), "customer_id"))
    return joined.groupBy("country").agg(
        F.count("*").cast("bigint").alias("total_transactions"),
        F.approx_count_distinct("customer_id", rsd).cast("bigint").alias("unique_customers_estimate"))
