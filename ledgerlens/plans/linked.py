"""Groups of customer accounts tied together by shared payment cards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_sum
from ledgerlens.functions.sqltext import money_sum_sql, status_key_sql
from ledgerlens.functions.status import is_completed, is_status
from ledgerlens.operators.components import connected_components


def linked_accounts(cards: DataFrame, txns: DataFrame) -> DataFrame:
    """Every account that shares a card, however indirectly, with its group and the group's activity.

    Each card links its accounts to the smallest of them, so a card saved by
    a million accounts gives a million links, not all their pairs.  Purchases
    are summed per customer before they meet the groups.
    """
    saved = cards.where("customer_id is not null and card_token is not null").select("customer_id", "card_token").distinct()
    shared = saved.groupBy("card_token").agg(F.min("customer_id").alias("a"), F.count("*").alias("n")).where("n > 1")
    links = saved.join(shared, "card_token").select("a", F.col("customer_id").alias("b"))
    members = connected_components(links).select(F.col("id").alias("customer_id"), F.col("component_id").alias("group_id"))

    activity = (txns.where(F.col("customer_id").isNotNull())
                .select("transaction_id", "customer_id", "status", "total_amount").distinct().groupBy("customer_id")
                .agg(F.count("*").alias("transactions"), F.count_if(is_status("failed")).alias("failed"),
                     exact_sum(F.when(is_completed(), F.col("total_amount"))).alias("completed")))
    card_counts = (shared.join(members, F.col("a") == F.col("customer_id")).groupBy("group_id")
                   .agg(F.count("*").alias("shared_cards")))
    groups = (members.join(activity, "customer_id", "left").groupBy("group_id")
              .agg(F.count("*").alias("customer_count"),
                   F.coalesce(F.sum("transactions"), F.lit(0)).alias("transaction_count"),
                   F.coalesce(F.sum("failed"), F.lit(0)).alias("failed_count"),
                   F.coalesce(F.sum("completed").cast("double"), F.lit(0.0)).alias("completed_amount")))
    return (members.join(groups.join(card_counts, "group_id"), "group_id")
            .select("customer_id", "group_id", "customer_count", "shared_cards", "transaction_count", "failed_count",
                    "completed_amount"))


LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE saved AS (
  SELECT DISTINCT customer_id, card_token FROM saved_cards WHERE customer_id IS NOT NULL AND card_token IS NOT NULL),
shared AS (SELECT card_token, min(customer_id) AS lowest FROM saved GROUP BY 1 HAVING count(*) > 1),
links AS (
  SELECT customer_id AS a, lowest AS b FROM saved JOIN shared USING (card_token)
  UNION SELECT lowest, customer_id FROM saved JOIN shared USING (card_token)),
reached(id, other) AS (SELECT a, b FROM links UNION SELECT id, b FROM reached JOIN links ON other = a),
members AS (SELECT id AS customer_id, min(other) AS group_id FROM reached GROUP BY 1),
txns AS (
  SELECT DISTINCT transaction_id, customer_id, total_amount, {status_key_sql()} AS status FROM payment_txns),
activity AS (
  SELECT group_id, count(*) AS n, count(*) FILTER (status = 'failed') AS failed,
         ({money_sum_sql("CASE WHEN status = 'completed' THEN total_amount END")})::DOUBLE AS amount
  FROM txns JOIN members USING (customer_id) GROUP BY 1),
cards AS (SELECT group_id, count(*) AS n FROM shared JOIN members ON lowest = customer_id GROUP BY 1)
SELECT customer_id, group_id, count(*) OVER (PARTITION BY group_id) AS customer_count, cards.n AS shared_cards,
       coalesce(activity.n, 0) AS transaction_count, coalesce(failed, 0) AS failed_count,
       coalesce(amount, 0) AS completed_amount
FROM members JOIN cards USING (group_id) LEFT JOIN activity USING (group_id)
"""
