"""Failed payments that customers made good soon after, and the revenue that stayed lost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_sum
from ledgerlens.functions.sqltext import money_sum_sql, status_key_sql
from ledgerlens.functions.status import is_status

RECOVERY_DAYS = 7


def _method() -> Column:
    """The payment method as a key that is never null."""
    return F.coalesce(F.concat(F.lit("="), "payment_method"), F.lit(""))


def failed_payment_recovery(txns: DataFrame, days: int = RECOVERY_DAYS) -> DataFrame:
    """Failed, recovered and switched payments per payment method, and the amount not recovered.

    A failure is recovered when its customer completes a purchase of the same
    product that day or up to ``days`` later.  Both sides are first reduced to
    one row per customer, product and day.  The failures, the far smaller
    side, are then repeated for each day that could recover them, so the join
    is on equal keys and no customer's purchases are paired with each other.
    """
    key = ["customer_id", "product_id", "transaction_date"]
    rows = txns.select("transaction_id", *key, "payment_method", "status", "total_amount")
    failures = (rows.where(is_status("failed")).distinct().groupBy(*key, "payment_method")
                .agg(F.count("*").alias("n"), exact_sum("total_amount").alias("amount")))
    completed = (rows.where(is_status("completed") & F.col("customer_id").isNotNull() & F.col("product_id").isNotNull())
                 .groupBy(*key).agg(F.collect_set(_method()).alias("methods")))
    until = F.date_add("transaction_date", days)
    tries = failures.withColumn("failed_on", F.col("transaction_date")).withColumn(
        "transaction_date", F.explode(F.sequence("transaction_date", until)))
    judged = (tries.join(completed, key, "left")
              .groupBy("customer_id", "product_id", "failed_on", "payment_method")
              .agg(F.first("n").alias("n"), F.first("amount").alias("amount"),
                   F.max(F.col("methods").isNotNull()).alias("recovered"),
                   F.max(F.coalesce(F.array_contains("methods", _method()), F.lit(False))).alias("same_method")))

    def count(which: Column) -> Column:
        return F.sum(F.when(which, F.col("n")).otherwise(0))

    recovered = F.col("recovered")
    return (judged.groupBy("payment_method")
            .agg(F.sum("n").alias("failed_count"), count(recovered).alias("recovered_count"),
                 count(recovered & ~F.col("same_method")).alias("switched_count"),
                 F.coalesce(F.sum(F.when(~recovered, F.col("amount"))).cast("double"), F.lit(0.0)).alias("lost_amount"))
            .select("payment_method", "failed_count", "recovered_count", "switched_count",
                    (F.lit(100.0) * F.col("recovered_count") / F.col("failed_count")).alias("recovery_pct"),
                    "lost_amount"))


FAILED_PAYMENT_RECOVERY_SQL = f"""
WITH txns AS (
  SELECT DISTINCT transaction_id, customer_id, product_id, transaction_date, payment_method, total_amount,
         {status_key_sql()} AS status
  FROM payment_txns),
judged AS (
  SELECT f.transaction_id, any_value(f.total_amount) AS amount, first(f.payment_method) AS payment_method,
         count(c.transaction_id) > 0 AS recovered,
         count(*) FILTER (c.transaction_id IS NOT NULL
                          AND c.payment_method IS NOT DISTINCT FROM f.payment_method) = 0 AS other_method
  FROM txns f LEFT JOIN txns c
    ON c.status = 'completed' AND c.customer_id = f.customer_id AND c.product_id = f.product_id
       AND c.transaction_date BETWEEN f.transaction_date AND f.transaction_date + {RECOVERY_DAYS}
  WHERE f.status = 'failed' GROUP BY f.transaction_id)
SELECT payment_method, count(*) AS failed_count, count(*) FILTER (recovered) AS recovered_count,
       count(*) FILTER (recovered AND other_method) AS switched_count,
       100.0::DOUBLE * count(*) FILTER (recovered) / count(*) AS recovery_pct,
       coalesce(({money_sum_sql('CASE WHEN NOT recovered THEN amount END')})::DOUBLE, 0) AS lost_amount
FROM judged GROUP BY payment_method
"""
