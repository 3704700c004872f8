"""Account types and loyalty tiers over time, and what applied on the day of each purchase."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def states_by_day(changes: DataFrame) -> DataFrame:
    """The account state that each customer's changes of one day leave behind: that of the highest change_id.

    One row per customer and day, so even an account changed millions of
    times has no more rows than the calendar has days.
    """
    state = F.struct("account_type", "customer_tier")
    return (changes.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "effective_date")
            .agg(F.max_by(state, "change_id").alias("state")))


def customer_history(changes: DataFrame) -> DataFrame:
    """Periods of unchanged account type and tier per customer; the last one is open."""
    in_order = Window.partitionBy("customer_id").orderBy("effective_date")
    starts = (states_by_day(changes).withColumn("before", F.lag("state").over(in_order))
              .where(F.col("before").isNull() | ~F.col("state").eqNullSafe(F.col("before"))))
    return starts.select("customer_id", F.col("effective_date").alias("valid_from"),
                         F.lead("effective_date").over(in_order).alias("valid_to"), "state.*")


def purchase_account_state(txns: DataFrame, changes: DataFrame) -> DataFrame:
    """Every transaction with the account state its customer had that day.

    The state is looked up once per customer and day of purchase.  The
    transactions then join on both, which deals the purchases of one very
    busy account over many tasks.
    """
    rows = txns.select("transaction_id", "customer_id", "transaction_date", "total_amount").distinct()
    states = states_by_day(changes).select(
        "customer_id", F.col("effective_date").alias("transaction_date"),
        F.struct("state.*", F.col("effective_date").alias("state_since")).alias("state"), F.lit(False).alias("bought"))
    days = (txns.where(F.col("customer_id").isNotNull()).select("customer_id", "transaction_date").distinct()
            .select("*", F.lit(None).cast(states.schema["state"].dataType).alias("state"), F.lit(True).alias("bought")))
    so_far = (Window.partitionBy("customer_id").orderBy("transaction_date", "bought")  # a day's change comes first
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    known = (states.unionByName(days).withColumn("state", F.last("state", ignorenulls=True).over(so_far))
             .where("bought").drop("bought"))
    return (rows.join(known, ["customer_id", "transaction_date"], "left")
            .select("transaction_id", "customer_id", "transaction_date", "total_amount", "state.*"))


_STATES_SQL = """
states AS (
  SELECT DISTINCT customer_id, effective_date, account_type, customer_tier FROM account_changes
  WHERE customer_id IS NOT NULL
  QUALIFY change_id = max(change_id) OVER (PARTITION BY customer_id, effective_date))"""

CUSTOMER_HISTORY_SQL = f"""
WITH {_STATES_SQL},
numbered AS (
  SELECT *, lag(account_type) OVER w AS old_type, lag(customer_tier) OVER w AS old_tier, row_number() OVER w AS n
  FROM states WINDOW w AS (PARTITION BY customer_id ORDER BY effective_date))
SELECT customer_id, effective_date AS valid_from,
       lead(effective_date) OVER (PARTITION BY customer_id ORDER BY effective_date) AS valid_to,
       account_type, customer_tier
FROM numbered
WHERE n = 1 OR account_type IS DISTINCT FROM old_type OR customer_tier IS DISTINCT FROM old_tier
"""

PURCHASE_ACCOUNT_STATE_SQL = f"""
WITH {_STATES_SQL},
txns AS (SELECT DISTINCT transaction_id, customer_id, transaction_date, total_amount FROM payment_txns)
SELECT transaction_id, txns.customer_id, transaction_date, total_amount, account_type, customer_tier,
       effective_date AS state_since
FROM txns ASOF LEFT JOIN states
  ON txns.customer_id = states.customer_id AND txns.transaction_date >= states.effective_date
"""
