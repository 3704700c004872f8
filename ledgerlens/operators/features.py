"""Customer baselines, detector features, scaling and RFM features.

Per-customer figures are computed by aggregation (partial aggregates absorb
hot buyers) and attached back to transactions with a salted join, never
with a window over the customer: a window would put a hot buyer's whole
history into one task.  Means and deviations come from exact decimal sums,
so features, and the models fed by them, do not change with partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import MONEY, exact, exact_sum
from ledgerlens.functions.status import is_completed
from ledgerlens.operators.joins import bounded_broadcast, hot_keys, spread_by_key
from ledgerlens.operators.prepare import completed_transactions

DETECTOR_FEATURES = ["total_amount", "quantity", "customer_avg_amount", "customer_txn_count",
                     "amount_vs_customer_avg"]
RFM_FEATURES = ["recency", "frequency", "monetary", "avg_order", "categories_purchased"]


def _mean_of_sum(total, count):
    return F.when(count > 0, total.cast("double") / count)


def baselines_of(completed: DataFrame) -> DataFrame:
    """Baselines from completed transaction rows (one row per transaction)."""
    grouped = (completed.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
               .agg(exact_sum("total_amount").alias("_sum"), F.count("total_amount").alias("_n"),
                    F.count(F.lit(1)).alias("customer_txn_count")))
    return grouped.select("customer_id", _mean_of_sum(F.col("_sum"), F.col("_n")).alias("customer_avg_amount"),
                          "customer_txn_count", F.col("_sum").cast("double").alias("customer_total_spend"))


def customer_baselines(txns: DataFrame) -> DataFrame:
    """Per customer: mean, count and total of completed amounts."""
    return baselines_of(completed_transactions(txns, "customer_id", "total_amount"))


ANOMALY_FEATURE_COLUMNS = ["transaction_id", "customer_id", "total_amount", "quantity", "anomaly_injected",
                           "customer_avg_amount", "customer_txn_count", "customer_total_spend",
                           "amount_vs_customer_avg"]


def anomaly_features(txns: DataFrame, *carry: str) -> DataFrame:
    """Completed transactions with their customer baseline and amount ratio (plus ``carry`` columns).

    Copies of a transaction name the same customer, so one shuffle by
    customer serves the removal of copies, the baselines and the join.  The
    baselines read only the columns that they need.
    """
    completed = txns.where(is_completed("status"))
    keys = hot_keys(completed, "customer_id")

    def unique(*columns: str) -> DataFrame:
        return spread_by_key(completed.select("transaction_id", "customer_id", *columns), "customer_id", keys).distinct()

    salts = F.when(F.col("customer_id").isin(keys), F.sequence(F.lit(0), F.lit(31))).otherwise(F.array(F.lit(0)))
    baselines = baselines_of(unique("total_amount")).withColumn("_salt", F.explode(salts))
    joined = unique("total_amount", "quantity", "anomaly_injected", *carry).join(baselines, ["customer_id", "_salt"], "left")
    avg = F.col("customer_avg_amount")
    ratio = F.when(avg.isNull() | (avg == 0), None).otherwise(F.col("total_amount") / avg)
    return joined.withColumn("amount_vs_customer_avg", ratio).select(*ANOMALY_FEATURE_COLUMNS, *carry)


def scaling_stats(df: DataFrame, cols: list[str]) -> DataFrame:
    """One row: ``_mean_<col>`` and ``_sd_<col>`` (population) of each null-filled column.

    Two passes, one for the means and one for the squared deviations, both
    as exact decimal sums (falling back to double sums if a decimal sum
    would overflow), so the result does not depend on partitioning.
    """
    filled = {c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in cols}
    means = F.broadcast(df.agg(
        F.count(F.lit(1)).alias("_n"),
        *[F.try_sum(exact(filled[c])).cast("double").alias(f"_mean_{c}") for c in cols])
        .select("_n", *[(F.col(f"_mean_{c}") / F.col("_n")).alias(f"_mean_{c}") for c in cols]))
    dev = {c: filled[c] - F.col(f"_mean_{c}") for c in cols}
    spread = df.crossJoin(means).groupBy("_n", *[f"_mean_{c}" for c in cols]).agg(
        *[F.coalesce(F.try_sum((dev[c] * dev[c]).cast("decimal(38,10)")).cast("double"),
                     F.sum(dev[c] * dev[c])).alias(f"_m2_{c}") for c in cols])
    return spread.select(*[F.col(f"_mean_{c}") for c in cols],
                         *[F.sqrt(F.col(f"_m2_{c}") / F.col("_n")).alias(f"_sd_{c}") for c in cols])


def apply_scaling(df: DataFrame, stats: DataFrame, cols: list[str], suffix: str = "_z") -> DataFrame:
    """Add ``<col><suffix>`` = (filled value - mean) / sd, or 0 where sd is 0 (stats is one row)."""
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        filled = F.coalesce(F.col(c).cast("double"), F.lit(0.0))
        sd = F.col(f"_sd_{c}")
        out = out.withColumn(f"{c}{suffix}", F.when(sd > 0, (filled - F.col(f"_mean_{c}")) / sd)
                             .otherwise(F.lit(0.0)))
    return out.drop(*[f"_mean_{c}" for c in cols], *[f"_sd_{c}" for c in cols])


def standardize(df: DataFrame, cols: list[str], suffix: str = "_z") -> DataFrame:
    """Fill nulls with 0, then centre and scale each column to unit population variance.

    Adds ``<col><suffix>``; a constant column becomes 0.  ``df`` is scanned
    three times, so persist it when it is expensive.
    """
    return apply_scaling(df, scaling_stats(df, cols), cols, suffix)


def rfm_features(txns: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Per buying customer: recency, frequency, monetary, avg_order, categories, tier and country."""
    completed = txns.where(is_completed("status"))
    snapshot = F.broadcast(completed.agg(F.max("transaction_date").alias("_snapshot")))  # one row
    bought = (completed.where(F.col("customer_id").isNotNull())
              .select("transaction_id", "customer_id", "product_id", "transaction_date", "total_amount")
              .join(bounded_broadcast(products.select("product_id", "category")), "product_id", "left").drop("product_id"))
    # A hot buyer's rows are spread by category, so the categories of its parts differ and their numbers add up.
    unique = spread_by_key(bought, "customer_id", hot_keys(completed, "customer_id"), "category").distinct()
    per_category = unique.groupBy("customer_id", "_salt", "category").agg(
        F.max("transaction_date").alias("_last"), F.count(F.lit(1)).alias("_rows"),
        exact_sum("total_amount").alias("_sum"), F.count("total_amount").alias("_n"))

    def added(rows: DataFrame, categories, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(
            F.max("_last").alias("_last"), F.sum("_rows").alias("_rows"), F.sum("_sum").cast(MONEY).alias("_sum"),
            F.sum("_n").alias("_n"), categories.alias("categories_purchased"))

    parts = added(per_category, F.count("category"), "customer_id", "_salt")
    per_customer = added(parts, F.sum("categories_purchased"), "customer_id").withColumnRenamed("_rows", "frequency")
    out = (per_customer.crossJoin(snapshot)
           .join(customers.select("customer_id", "customer_tier", "country"), "customer_id", "left"))
    return out.select(
        "customer_id", F.datediff("_snapshot", "_last").cast("bigint").alias("recency"),
        F.col("frequency").cast("bigint"), F.col("_sum").cast("double").alias("monetary"),
        _mean_of_sum(F.col("_sum"), F.col("_n")).alias("avg_order"),
        F.col("categories_purchased").cast("bigint"), "customer_tier", "country")
