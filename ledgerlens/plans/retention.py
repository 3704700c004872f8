"""Retention of first-time buyers and one clean country name per customer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_sum
from ledgerlens.functions.sqltext import WHITE_SPACE_SQL, completed_sql, money_sum_sql
from ledgerlens.functions.status import is_completed, trim_space


def customer_retention(txns: DataFrame) -> DataFrame:
    """How many customers of each monthly cohort buy again in every later month, and what they spend.

    A customer's cohort is the month of their first completed purchase.
    Every month up to the latest one has a row, also when nobody returned.
    Purchases are summed per customer and month before anything else, so a
    buyer with very many purchases is a few dozen rows from then on.
    """
    bought = (txns.where(is_completed() & F.col("customer_id").isNotNull())
              .select("transaction_id", "customer_id", F.trunc("transaction_date", "month").alias("month"),
                      "total_amount").distinct())
    monthly = bought.groupBy("customer_id", "month").agg(exact_sum("total_amount").alias("spent"))
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    active = (monthly.withColumn("cohort_month", cohort).groupBy("cohort_month", "month")
              .agg(F.count("*").alias("active_customers"), F.sum("spent").alias("revenue")))
    # From here on there is at most one row per pair of months.
    last = F.max("month").over(Window.partitionBy())
    sizes = (active.withColumn("last", last).where("month = cohort_month")
             .select("cohort_month", F.col("active_customers").alias("cohort_size"),
                     F.explode(F.expr("sequence(cohort_month, last, interval 1 month)")).alias("month")))
    years = F.year("month") - F.year("cohort_month")
    return (sizes.join(active, ["cohort_month", "month"], "left")
            .select("cohort_month", (years * 12 + F.month("month") - F.month("cohort_month")).alias("months_since"),
                    "cohort_size", F.coalesce("active_customers", F.lit(0)).cast("bigint").alias("active_customers"),
                    (F.coalesce("active_customers", F.lit(0)) * 100.0 / F.col("cohort_size")).cast("double")
                    .alias("retention_pct"),
                    F.coalesce(F.col("revenue").cast("double"), F.lit(0.0)).alias("revenue")))


def clean_customers(customers: DataFrame) -> DataFrame:
    """Customers with one spelling per country: the one most customers have.

    Spellings that differ only in case or outer white space are one country;
    ties go to the first spelling in code point order.  A blank country
    becomes null.  ``stored_country`` keeps the value as it was.
    """
    spelling = F.nullif(trim_space(F.col("country")), F.lit(""))
    named = customers.withColumn("spelling", spelling)
    counts = named.where("spelling is not null").groupBy("spelling").count()
    first = F.row_number().over(Window.partitionBy(F.lower("spelling")).orderBy(F.desc("count"), "spelling"))
    chosen = (counts.withColumn("place", first).where("place = 1")
              .select(F.lower("spelling").alias("key"), F.col("spelling").alias("clean")))
    return (named.join(chosen, F.lower("spelling") == F.col("key"), "left")
            .select("customer_id", F.col("clean").alias("country"), "customer_tier", "join_date",
                    F.col("country").alias("stored_country")))


CUSTOMER_RETENTION_SQL = f"""
WITH bought AS (
  SELECT DISTINCT transaction_id, customer_id, date_trunc('month', transaction_date)::DATE AS month, total_amount
  FROM payment_txns WHERE {completed_sql()} AND customer_id IS NOT NULL),
cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM bought GROUP BY 1),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM bought),
active AS (
  SELECT cohort_month, month, count(DISTINCT customer_id) AS n, {money_sum_sql('total_amount')} AS revenue
  FROM bought JOIN cohorts USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, cohort_size,
       coalesce(n, 0) AS active_customers, 100.0::DOUBLE * coalesce(n, 0) / cohort_size AS retention_pct,
       coalesce(revenue::DOUBLE, 0.0::DOUBLE) AS revenue
FROM sizes JOIN months ON month >= cohort_month LEFT JOIN active USING (cohort_month, month)
"""

CLEAN_CUSTOMERS_SQL = f"""
WITH named AS (SELECT *, nullif(trim(country, {WHITE_SPACE_SQL}), '') AS spelling FROM customers),
ranked AS (
  SELECT lower(spelling) AS key, spelling AS clean,
         row_number() OVER (PARTITION BY lower(spelling) ORDER BY count(*) DESC, spelling) AS place
  FROM named WHERE spelling IS NOT NULL GROUP BY spelling)
SELECT customer_id, clean AS country, customer_tier, join_date, country AS stored_country
FROM named LEFT JOIN ranked ON lower(spelling) = key AND place = 1
"""
