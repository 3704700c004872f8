"""The ten business reports.

Each report reads the feed, counts a redelivered transaction once, matches
status after trimming and case folding, and rounds money half away from
zero from exact decimal sums.  Reports that group by a customer attribute
first aggregate to one row per customer (the partial aggregate absorbs any
hot buyer), and only then join the customer table, so no join sees the
skew of the fact table.  Every sort ends with the group key so output
order is repeatable.

Beside each report is ``<NAME>_SQL``: the same report written for DuckDB
over the raw tables, used by the tests as an independent statement of what
the report returns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

from ledgerlens.functions.numeric import exact, exact_sum, round_money, rounded_quotient
from ledgerlens.functions.sqltext import (canonical_status_sql, completed_sql, money_sum_sql,
                                          round_money_sql, rounded_quotient_sql, status_key_sql)
from ledgerlens.functions.status import canonical_status, is_completed, is_status, status_key
from ledgerlens.operators.joins import bounded_broadcast
from ledgerlens.operators.prepare import completed_transactions, unique_transactions, weekday_name
from ledgerlens.sources.sinks import CSV_READ_OPTIONS

_COMPLETED = f"SELECT DISTINCT {{cols}} FROM payment_txns WHERE {completed_sql()}"


def _completed_sql(cols: str) -> str:
    return _COMPLETED.format(cols=cols)


def _money_aggs(amount: str = "total_amount"):
    return [F.count(F.lit(1)).alias("_rows"), exact_sum(amount).alias("_sum"),
            F.count(amount).alias("_n_amount")]


def customer_totals(txns: DataFrame, *extra_aggs) -> DataFrame:
    """Completed rows, exact amount sum and amount count per non-null customer."""
    comp = completed_transactions(txns, "customer_id", "transaction_date", "total_amount")
    return (comp.where(F.col("customer_id").isNotNull()).groupBy("customer_id")
            .agg(*_money_aggs(), *extra_aggs))


# ---------------------------------------------------------------- 1

def revenue_by_category(txns: DataFrame, products: DataFrame) -> DataFrame:
    """Completed revenue per product category and its share of all completed revenue.

    Completed rows are aggregated once per product_id (null and unknown ids
    included); the overall total and the per-category figures are both
    derived from that small table, so the feed is deduplicated once and the
    product join sees one row per product, not one per transaction.
    """
    comp = completed_transactions(txns, "product_id", "total_amount")
    per_product = comp.groupBy("product_id").agg(*_money_aggs())
    # A global aggregate: exactly one row, safe to broadcast.
    overall = F.broadcast(per_product.agg(F.sum("_sum").alias("_all")))
    per_cat = (per_product.join(bounded_broadcast(products.select("product_id", "category")), "product_id")
               .groupBy("category").agg(F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"),
                                        F.sum("_n_amount").alias("_n_amount")))
    return (per_cat.crossJoin(overall).select(
        "category",
        F.col("_rows").cast("bigint").alias("total_transactions"),
        F.col("_sum").cast("double").alias("total_revenue"),
        rounded_quotient(F.col("_sum"), F.col("_n_amount")).alias("avg_transaction_value"),
        rounded_quotient(F.col("_sum"), F.col("_all"), times=100).alias("revenue_share_pct"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("category")))


REVENUE_BY_CATEGORY_SQL = f"""
WITH t AS ({_completed_sql("transaction_id, product_id, total_amount")}),
tot AS (SELECT {money_sum_sql("total_amount")} AS s_all FROM t),
g AS (
  SELECT p.category, count(*) AS n_rows, count(t.total_amount) AS n_amt, {money_sum_sql("t.total_amount")} AS s
  FROM t JOIN products p ON t.product_id = p.product_id GROUP BY p.category)
SELECT category, n_rows::BIGINT AS total_transactions, s::DOUBLE AS total_revenue,
       {rounded_quotient_sql("s", "n_amt")} AS avg_transaction_value,
       {rounded_quotient_sql("s", "s_all", times=100)} AS revenue_share_pct
FROM g CROSS JOIN tot
ORDER BY total_revenue DESC NULLS LAST, category
"""


# ---------------------------------------------------------------- 2

def monthly_revenue(txns: DataFrame) -> DataFrame:
    """Completed revenue per calendar year and month of the business date."""
    comp = completed_transactions(txns, "transaction_date", "total_amount")
    date = F.col("transaction_date")
    return (comp.groupBy(F.year(date).cast("int").alias("year"), F.month(date).cast("int").alias("month"))
            .agg(*_money_aggs())
            .select("year", "month", F.col("_rows").alias("total_transactions"),
                    round_money(F.col("_sum")).alias("monthly_revenue"),
                    rounded_quotient(F.col("_sum"), F.col("_n_amount")).alias("avg_order_value"))
            .orderBy("year", "month"))


MONTHLY_REVENUE_SQL = f"""
WITH t AS ({_completed_sql("transaction_id, transaction_date, total_amount")})
SELECT year(transaction_date)::INTEGER AS year, month(transaction_date)::INTEGER AS month,
       count(*)::BIGINT AS total_transactions,
       {round_money_sql(money_sum_sql("total_amount"))} AS monthly_revenue,
       {rounded_quotient_sql(money_sum_sql("total_amount"), "count(total_amount)")} AS avg_order_value
FROM t GROUP BY 1, 2 ORDER BY 1, 2
"""


# ---------------------------------------------------------------- 3

def top_customers(txns: DataFrame, customers: DataFrame, n: int = 20) -> DataFrame:
    """The n customers with the highest rounded completed lifetime spend."""
    per_customer = customer_totals(
        txns, F.min("transaction_date").alias("first_purchase"), F.max("transaction_date").alias("last_purchase"))
    joined = per_customer.join(customers.select("customer_id", "country", "customer_tier"), "customer_id")
    return (joined.select(
        "customer_id", "country", "customer_tier", F.col("_rows").alias("total_orders"),
        round_money(F.col("_sum")).alias("lifetime_value"),
        rounded_quotient(F.col("_sum"), F.col("_n_amount")).alias("avg_order_value"),
        "first_purchase", "last_purchase")
        .orderBy(F.desc_nulls_last("lifetime_value"), F.asc("customer_id")).limit(n))


TOP_CUSTOMERS_SQL = f"""
WITH t AS ({_completed_sql("transaction_id, customer_id, transaction_date, total_amount")}),
g AS (
  SELECT customer_id, count(*) AS n_rows, count(total_amount) AS n_amt, {money_sum_sql("total_amount")} AS s,
         min(transaction_date) AS first_purchase, max(transaction_date) AS last_purchase
  FROM t WHERE customer_id IS NOT NULL GROUP BY customer_id)
SELECT g.customer_id, c.country, c.customer_tier, n_rows::BIGINT AS total_orders,
       {round_money_sql("s")} AS lifetime_value, {rounded_quotient_sql("s", "n_amt")} AS avg_order_value,
       first_purchase, last_purchase
FROM g JOIN customers c ON g.customer_id = c.customer_id
ORDER BY lifetime_value DESC NULLS LAST, g.customer_id
LIMIT 20
"""


# ---------------------------------------------------------------- 4

def payment_method_performance(txns: DataFrame) -> DataFrame:
    """Volume, completed share and failures per payment method, over every status."""
    tx = unique_transactions(txns, "payment_method", "status", "total_amount")
    return (tx.groupBy("payment_method").agg(
        *_money_aggs(),
        F.count(F.when(is_completed("status"), 1)).alias("_completed"),
        F.count(F.when(is_status("failed"), 1)).alias("failed_transactions"))
        .select("payment_method", F.col("_rows").alias("total_transactions"),
                round_money(F.col("_sum")).alias("total_volume"),
                rounded_quotient(F.col("_sum"), F.col("_n_amount")).alias("avg_transaction_value"),
                rounded_quotient(F.col("_completed"), F.col("_rows"), times=100).alias("success_rate_pct"),
                "failed_transactions")
        .orderBy(F.desc_nulls_last("total_volume"), F.asc_nulls_last("payment_method")))


PAYMENT_METHOD_PERFORMANCE_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, payment_method, status, total_amount FROM payment_txns),
g AS (
  SELECT payment_method, count(*) AS n_rows, count(total_amount) AS n_amt, {money_sum_sql("total_amount")} AS s,
         count(CASE WHEN {completed_sql()} THEN 1 END) AS n_completed,
         count(CASE WHEN {status_key_sql()} = 'failed' THEN 1 END) AS n_failed
  FROM t GROUP BY payment_method)
SELECT payment_method, n_rows::BIGINT AS total_transactions, {round_money_sql("s")} AS total_volume,
       {rounded_quotient_sql("s", "n_amt")} AS avg_transaction_value,
       {rounded_quotient_sql("n_completed", "n_rows", times=100)} AS success_rate_pct,
       n_failed::BIGINT AS failed_transactions
FROM g ORDER BY total_volume DESC NULLS LAST, payment_method NULLS LAST
"""


# ---------------------------------------------------------------- 5

def amount_moments(values: DataFrame, col: str = "total_amount") -> DataFrame:
    """One row: count, mean and population standard deviation of a non-null column.

    Sums are exact decimals, so the statistics do not depend on partitioning.
    The deviation is null when it is zero or there are no values.
    """
    x = F.col(col)
    first = values.where(x.isNotNull()).agg(
        F.count(x).alias("_n"), exact_sum(x).alias("_s1"),
        F.sum(exact(x).cast("decimal(18,6)") * exact(x).cast("decimal(18,6)")).alias("_s2"))
    mean = F.col("_s1").cast("double") / F.col("_n")
    var = F.col("_s2").cast("double") / F.col("_n") - mean * mean
    return first.select(F.col("_n").alias("n"), mean.alias("mean"),
                        F.when(var > 0, F.sqrt(var)).alias("sd"))


def rounded_z(amount, mean, sd):
    return F.round(((amount - mean) / sd).cast("decimal(38,10)"), 2).cast("double")


def zscore_outliers(txns: DataFrame, products: DataFrame, threshold: float = 3.0, n: int = 50) -> DataFrame:
    """Completed transactions whose rounded population z-score exceeds the threshold."""
    comp = completed_transactions(txns, "customer_id", "product_id", "total_amount", "quantity",
                                  "payment_method", "transaction_date")
    stats = F.broadcast(amount_moments(comp))  # one row
    scored = (comp.where(F.col("total_amount").isNotNull()).crossJoin(stats)
              .withColumn("z_score", rounded_z(F.col("total_amount"), F.col("mean"), F.col("sd")))
              .where(F.abs(F.col("z_score")) > F.lit(threshold)))
    return (scored.join(bounded_broadcast(products.select("product_id", "category")), "product_id")
            .select("transaction_id", "customer_id", "product_id", "category", "total_amount", "quantity",
                    "payment_method", "transaction_date", "z_score")
            .orderBy(F.desc("z_score"), F.asc("transaction_id")).limit(n))


def _moments_sql(table: str) -> str:
    return f"""SELECT count(total_amount) AS n,
         {money_sum_sql("total_amount")}::DOUBLE / count(total_amount) AS mean,
         sum((total_amount::DECIMAL(38,10))::DECIMAL(18,6)::DECIMAL(38,6) * (total_amount::DECIMAL(38,10))::DECIMAL(18,6)::DECIMAL(38,6))::DOUBLE
           / count(total_amount) AS ex2
  FROM {table} WHERE total_amount IS NOT NULL"""


ZSCORE_OUTLIERS_SQL = f"""
WITH t AS ({_completed_sql("transaction_id, customer_id, product_id, total_amount, quantity, payment_method, transaction_date")}),
m AS ({_moments_sql("t")}),
s AS (SELECT mean, CASE WHEN ex2 - mean * mean > 0 THEN sqrt(ex2 - mean * mean) END AS sd FROM m),
z AS (
  SELECT t.*, round(((total_amount - mean) / sd)::DECIMAL(38,10), 2)::DOUBLE AS z_score
  FROM t CROSS JOIN s WHERE total_amount IS NOT NULL)
SELECT z.transaction_id, z.customer_id, z.product_id, p.category, z.total_amount, z.quantity,
       z.payment_method, z.transaction_date, z.z_score
FROM z JOIN products p ON z.product_id = p.product_id
WHERE abs(z.z_score) > 3
ORDER BY z.z_score DESC, z.transaction_id
LIMIT 50
"""


# ---------------------------------------------------------------- 6

def revenue_by_country(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed revenue and distinct buyers per customer country as stored."""
    per_customer = customer_totals(txns)
    joined = per_customer.join(customers.select("customer_id", "country"), "customer_id")
    return (joined.groupBy("country").agg(
        F.sum("_rows").alias("_rows"), F.sum("_sum").alias("_sum"), F.sum("_n_amount").alias("_n_amount"),
        F.count(F.lit(1)).alias("unique_customers"))
        .select("country", F.col("_rows").cast("bigint").alias("total_transactions"),
                round_money(F.col("_sum")).alias("total_revenue"),
                rounded_quotient(F.col("_sum"), F.col("_n_amount")).alias("avg_order_value"),
                F.col("unique_customers").cast("bigint"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("country")))


REVENUE_BY_COUNTRY_SQL = f"""
WITH t AS ({_completed_sql("transaction_id, customer_id, total_amount")}),
g AS (
  SELECT c.country, count(*) AS n_rows, count(t.total_amount) AS n_amt, {money_sum_sql("t.total_amount")} AS s,
         count(DISTINCT t.customer_id) AS n_cust
  FROM t JOIN customers c ON t.customer_id = c.customer_id GROUP BY c.country)
SELECT country, n_rows::BIGINT AS total_transactions, {round_money_sql("s")} AS total_revenue,
       {rounded_quotient_sql("s", "n_amt")} AS avg_order_value, n_cust::BIGINT AS unique_customers
FROM g ORDER BY total_revenue DESC NULLS LAST, country NULLS LAST
"""


# ---------------------------------------------------------------- 7

def merchant_performance(txns: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue, distinct buyers and refund rate per merchant, over every status."""
    tx = unique_transactions(txns, "customer_id", "product_id", "status", "total_amount")
    joined = tx.join(bounded_broadcast(products.select("product_id", "merchant")), "product_id")
    return (joined.groupBy("merchant").agg(
        *_money_aggs(), F.countDistinct("customer_id").alias("unique_customers"),
        F.count(F.when(is_status("refunded"), 1)).alias("_refunded"))
        .select("merchant", F.col("_rows").alias("total_transactions"),
                round_money(F.col("_sum")).alias("total_revenue"),
                rounded_quotient(F.col("_sum"), F.col("_n_amount")).alias("avg_transaction_value"),
                "unique_customers",
                rounded_quotient(F.col("_refunded"), F.col("_rows"), times=100).alias("refund_rate_pct"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("merchant")))


MERCHANT_PERFORMANCE_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, customer_id, product_id, status, total_amount FROM payment_txns),
g AS (
  SELECT p.merchant, count(*) AS n_rows, count(t.total_amount) AS n_amt, {money_sum_sql("t.total_amount")} AS s,
         count(DISTINCT t.customer_id) AS n_cust,
         count(CASE WHEN {status_key_sql("t.status")} = 'refunded' THEN 1 END) AS n_refunded
  FROM t JOIN products p ON t.product_id = p.product_id GROUP BY p.merchant)
SELECT merchant, n_rows::BIGINT AS total_transactions, {round_money_sql("s")} AS total_revenue,
       {rounded_quotient_sql("s", "n_amt")} AS avg_transaction_value, n_cust::BIGINT AS unique_customers,
       {rounded_quotient_sql("n_refunded", "n_rows", times=100)} AS refund_rate_pct
FROM g ORDER BY total_revenue DESC NULLS LAST, merchant
"""


# ---------------------------------------------------------------- 8

def tier_breakdown(txns: DataFrame, customers: DataFrame) -> DataFrame:
    """Completed revenue, buyers and revenue per buyer per customer tier."""
    per_customer = customer_totals(txns)
    joined = per_customer.join(customers.select("customer_id", "customer_tier"), "customer_id")
    return (joined.groupBy("customer_tier").agg(
        F.count(F.lit(1)).alias("customer_count"), F.sum("_rows").alias("_rows"),
        F.sum("_sum").alias("_sum"), F.sum("_n_amount").alias("_n_amount"))
        .select("customer_tier", F.col("customer_count").cast("bigint"),
                F.col("_rows").cast("bigint").alias("total_transactions"),
                round_money(F.col("_sum")).alias("total_revenue"),
                rounded_quotient(F.col("_sum"), F.col("_n_amount")).alias("avg_transaction_value"),
                rounded_quotient(F.col("_sum"), F.col("customer_count")).alias("revenue_per_customer"))
        .orderBy(F.desc_nulls_last("total_revenue"), F.asc_nulls_last("customer_tier")))


TIER_BREAKDOWN_SQL = f"""
WITH t AS ({_completed_sql("transaction_id, customer_id, total_amount")}),
g AS (
  SELECT c.customer_tier, count(DISTINCT t.customer_id) AS n_cust, count(*) AS n_rows,
         count(t.total_amount) AS n_amt, {money_sum_sql("t.total_amount")} AS s
  FROM t JOIN customers c ON t.customer_id = c.customer_id GROUP BY c.customer_tier)
SELECT customer_tier, n_cust::BIGINT AS customer_count, n_rows::BIGINT AS total_transactions,
       {round_money_sql("s")} AS total_revenue, {rounded_quotient_sql("s", "n_amt")} AS avg_transaction_value,
       {rounded_quotient_sql("s", "n_cust")} AS revenue_per_customer
FROM g ORDER BY total_revenue DESC NULLS LAST, customer_tier NULLS LAST
"""


# ---------------------------------------------------------------- 9

def weekday_patterns(txns: DataFrame) -> DataFrame:
    """Completed activity per weekday, busiest first."""
    comp = completed_transactions(txns, "transaction_date", "total_amount")
    return (comp.groupBy(weekday_name(F.col("transaction_date")).alias("day_of_week")).agg(*_money_aggs())
            .select("day_of_week", F.col("_rows").alias("total_transactions"),
                    round_money(F.col("_sum")).alias("total_revenue"),
                    rounded_quotient(F.col("_sum"), F.col("_n_amount")).alias("avg_order_value"))
            .orderBy(F.desc("total_transactions"), F.asc("day_of_week")))


WEEKDAY_PATTERNS_SQL = f"""
WITH t AS ({_completed_sql("transaction_id, transaction_date, total_amount")})
SELECT dayname(transaction_date) AS day_of_week, count(*)::BIGINT AS total_transactions,
       {round_money_sql(money_sum_sql("total_amount"))} AS total_revenue,
       {rounded_quotient_sql(money_sum_sql("total_amount"), "count(total_amount)")} AS avg_order_value
FROM t GROUP BY 1 ORDER BY total_transactions DESC, day_of_week
"""


# ---------------------------------------------------------------- 10

def unsuccessful_transactions(txns: DataFrame) -> DataFrame:
    """Failed, refunded and pending activity per canonical status and payment method."""
    tx = unique_transactions(txns.where(status_key("status").isin("failed", "refunded", "pending")),
                             "status", "payment_method", "total_amount")
    return (tx.groupBy(canonical_status("status").alias("status"), "payment_method").agg(*_money_aggs())
            .select("status", "payment_method", F.col("_rows").alias("transaction_count"),
                    round_money(F.col("_sum")).alias("total_value"),
                    rounded_quotient(F.col("_sum"), F.col("_n_amount")).alias("avg_value"))
            .orderBy(F.asc("status"), F.desc("transaction_count"), F.asc_nulls_last("payment_method")))


UNSUCCESSFUL_TRANSACTIONS_SQL = f"""
WITH t AS (
  SELECT DISTINCT transaction_id, {canonical_status_sql()} AS status, payment_method, total_amount
  FROM payment_txns WHERE {status_key_sql()} IN ('failed', 'refunded', 'pending'))
SELECT status, payment_method, count(*)::BIGINT AS transaction_count,
       {round_money_sql(money_sum_sql("total_amount"))} AS total_value,
       {rounded_quotient_sql(money_sum_sql("total_amount"), "count(total_amount)")} AS avg_value
FROM t GROUP BY status, payment_method
ORDER BY status, transaction_count DESC, payment_method NULLS LAST
"""


def published_measures(spark: SparkSession, folder: str, schemas: dict[str, StructType]) -> DataFrame:
    """Every number of the published reports: ``report``, ``position`` of the row, ``measure`` and ``value``.

    Each report is one CSV file below ``folder``, so the reading order is the report's order.
    """
    parts = []
    for name, schema in schemas.items():
        numbers = [f.name for f in schema.fields if isinstance(f.dataType, NumericType)]
        found = spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(f"{folder}/{name}")
        measures = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).cast("double").alias("value"))
                             for c in numbers])
        numbered = found.select((F.monotonically_increasing_id() + 1).alias("position"), measures.alias("measures"))
        parts.append(numbered.select(F.lit(name).alias("report"), "position", F.inline("measures")))
    return reduce(DataFrame.unionAll, parts)
