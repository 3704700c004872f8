"""Dashboard tables and feed-health reports.

Time-series tables group completed transactions by their business date, so
late arrivals count where they belong.  The category-by-country view first
aggregates to (customer, category) grain, which collapses hot buyers before
the customer table is joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact, exact_sum, round_money, rounded_quotient
from ledgerlens.functions.sqltext import (completed_sql, money_sum_sql, round_money_sql, rounded_quotient_sql,
                                          status_key_sql)
from ledgerlens.functions.status import status_key
from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.operators.prepare import completed_transactions, unique_transactions
from ledgerlens.plans.anomalies import flags_sql

_DAY_US = 86_400_000_000
LATE_AFTER_HOURS = 48


def volume_over_time(txns: DataFrame) -> DataFrame:
    """Completed transaction count and rounded amount per business day."""
    comp = completed_transactions(txns, "transaction_date", "total_amount")
    return (comp.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transaction_count"), round_money(exact_sum("total_amount")).alias("total_amount"))
        .orderBy("transaction_date"))


def anomaly_heatmap(results: DataFrame) -> DataFrame:
    """Flag count and unrounded flag rate per (merchant, category)."""
    return (results.groupBy("merchant", "category").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count(F.when(F.col("is_anomaly") == 1, 1)).alias("flagged_count"))
        .withColumn("flag_rate", F.col("flagged_count").cast("double") / F.col("transaction_count")))


def revenue_by_category_country(txns: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed revenue per product category and customer country (unknown keys kept as null groups)."""
    comp = completed_transactions(txns, "customer_id", "product_id", "total_amount")
    with_cat = comp.join(bounded_broadcast(products.select("product_id", "category")), "product_id", "left")
    per_customer = with_cat.groupBy("customer_id", "category").agg(
        F.count(F.lit(1)).alias("_rows"), exact_sum("total_amount").alias("_sum"))
    joined = per_customer.join(customers.select("customer_id", "country"), "customer_id", "left")
    return (joined.groupBy("category", "country").agg(
        F.sum("_rows").cast("bigint").alias("transaction_count"), round_money(F.sum("_sum")).alias("total_revenue"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("category"), F.asc_nulls_last("country")))


def yoy_growth(monthly: DataFrame) -> DataFrame:
    """Each month's revenue against the same month a year earlier (a keyed self-join, no lag)."""
    prior = monthly.select((F.col("year") + 1).alias("year"), "month",
                           F.col("monthly_revenue").alias("prior_year_revenue"))
    joined = monthly.select("year", "month", "monthly_revenue").join(prior, ["year", "month"], "left")
    change = exact(F.col("monthly_revenue")) - exact(F.col("prior_year_revenue"))
    return (joined.select("year", "month", "monthly_revenue", "prior_year_revenue",
                          rounded_quotient(change, F.col("prior_year_revenue"), times=100).alias("yoy_growth_pct"))
            .orderBy("year", "month"))


def late_arrival_summary(txns: DataFrame, late_hours: int = LATE_AFTER_HOURS) -> DataFrame:
    """Per business month: transactions, late arrivals, largest delay in days, arrivals after month end."""
    tx = unique_transactions(txns, "transaction_date", "ingested_at")
    date = F.col("transaction_date")
    day_start = F.unix_date(date).cast("bigint") * F.lit(_DAY_US)
    delay = F.unix_micros(F.col("ingested_at")) - day_start
    next_month = F.unix_date(F.add_months(F.trunc(date, "month"), 1)).cast("bigint") * F.lit(_DAY_US)
    late = delay >= F.lit(late_hours * 3_600_000_000)
    return (tx.groupBy(F.year(date).cast("int").alias("year"), F.month(date).cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("transaction_count"), F.count(F.when(late, 1)).alias("late_count"),
        F.max(F.floor(delay.cast("double") / F.lit(float(_DAY_US)))).cast("bigint").alias("max_delay_days"),
        F.count(F.when(late & (F.unix_micros(F.col("ingested_at")) >= next_month), 1)).alias("late_after_period"))
        .orderBy("year", "month"))


def same_day_bursts(txns: DataFrame, min_count: int = 5) -> DataFrame:
    """(customer, day) pairs with at least ``min_count`` transactions of any status."""
    tx = unique_transactions(txns.where(F.col("customer_id").isNotNull()),
                             "customer_id", "transaction_date", "total_amount", "status")
    return (tx.groupBy("customer_id", "transaction_date").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        exact_sum("total_amount").cast("double").alias("total_amount"),
        F.countDistinct(status_key("status")).alias("distinct_statuses"))
        .where(F.col("transaction_count") >= min_count)
        .orderBy(F.desc("transaction_count"), "customer_id", "transaction_date"))


# ------------------------------------------------------------ reference SQL

VOLUME_OVER_TIME_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, transaction_date, total_amount FROM payment_txns WHERE {completed_sql()})
SELECT transaction_date, count(*)::BIGINT AS transaction_count,
       {round_money_sql(money_sum_sql("total_amount"))} AS total_amount
FROM t GROUP BY transaction_date ORDER BY transaction_date
"""

ANOMALY_HEATMAP_SQL = f"""
WITH {flags_sql("product_id")}
SELECT p.merchant, p.category, count(*)::BIGINT AS transaction_count,
       count(CASE WHEN is_anomaly = 1 THEN 1 END)::BIGINT AS flagged_count,
       count(CASE WHEN is_anomaly = 1 THEN 1 END)::DOUBLE / count(*) AS flag_rate
FROM fl LEFT JOIN products p ON fl.product_id = p.product_id GROUP BY p.merchant, p.category
"""

REVENUE_BY_CATEGORY_COUNTRY_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, customer_id, product_id, total_amount FROM payment_txns WHERE {completed_sql()})
SELECT p.category, c.country, count(*)::BIGINT AS transaction_count,
       {round_money_sql(money_sum_sql("t.total_amount"))} AS total_revenue
FROM t LEFT JOIN products p ON t.product_id = p.product_id LEFT JOIN customers c ON t.customer_id = c.customer_id
GROUP BY p.category, c.country
ORDER BY total_revenue DESC NULLS LAST, p.category NULLS LAST, c.country NULLS LAST
"""

YOY_GROWTH_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, transaction_date, total_amount FROM payment_txns WHERE {completed_sql()}),
m AS (SELECT year(transaction_date)::INTEGER AS year, month(transaction_date)::INTEGER AS month,
             {round_money_sql(money_sum_sql("total_amount"))} AS monthly_revenue FROM t GROUP BY 1, 2)
SELECT m.year, m.month, m.monthly_revenue, p.monthly_revenue AS prior_year_revenue,
       {rounded_quotient_sql("m.monthly_revenue::DECIMAL(38,10) - p.monthly_revenue::DECIMAL(38,10)",
                             "p.monthly_revenue", times=100)} AS yoy_growth_pct
FROM m LEFT JOIN m p ON p.year = m.year - 1 AND p.month = m.month
ORDER BY m.year, m.month
"""

LATE_ARRIVAL_SUMMARY_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, transaction_date, ingested_at FROM payment_txns),
d AS (
  SELECT transaction_date, epoch_us(ingested_at) AS ing,
         epoch_us(ingested_at) - (transaction_date - DATE '1970-01-01')::BIGINT * {_DAY_US} AS delay,
         ((date_trunc('month', transaction_date) + INTERVAL 1 MONTH)::DATE - DATE '1970-01-01')::BIGINT * {_DAY_US}
           AS next_month
  FROM t)
SELECT year(transaction_date)::INTEGER AS year, month(transaction_date)::INTEGER AS month,
       count(*)::BIGINT AS transaction_count,
       count(CASE WHEN delay >= {LATE_AFTER_HOURS * 3_600_000_000} THEN 1 END)::BIGINT AS late_count,
       max(floor(delay::DOUBLE / {float(_DAY_US)}))::BIGINT AS max_delay_days,
       count(CASE WHEN delay >= {LATE_AFTER_HOURS * 3_600_000_000} AND ing >= next_month THEN 1 END)::BIGINT
         AS late_after_period
FROM d GROUP BY 1, 2 ORDER BY 1, 2
"""

SAME_DAY_BURSTS_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, customer_id, transaction_date, total_amount, status
           FROM payment_txns WHERE customer_id IS NOT NULL)
SELECT customer_id, transaction_date, count(*)::BIGINT AS transaction_count,
       {money_sum_sql("total_amount")}::DOUBLE AS total_amount,
       count(DISTINCT {status_key_sql()})::BIGINT AS distinct_statuses
FROM t GROUP BY customer_id, transaction_date HAVING count(*) >= 5
ORDER BY transaction_count DESC, customer_id, transaction_date
"""


def anomaly_rate_over_time(results: DataFrame) -> DataFrame:
    """Per business day: completed transactions, flagged ones and the flagged share (unrounded).

    A steady share is expected from a detector flagging a fixed fraction
    overall; days or periods far above or below it show where the fitted
    forest and the current feed have drifted apart.
    """
    return (results.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count(F.when(F.col("is_anomaly") == 1, 1)).alias("flagged_count"))
        .withColumn("flag_rate", F.col("flagged_count").cast("double") / F.col("transaction_count"))
        .orderBy("transaction_date"))
