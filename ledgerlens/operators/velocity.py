"""What a customer did shortly before each transaction, for judging payments as they arrive.

Each figure is a difference of two running totals: what the customer had done
before the transaction, less what they had done before the window began.

All transactions of an ordinary customer are brought together once, and every
step finds them there.  A customer with a large share of all transactions would
be too much for one task: their running totals are built in cells of an hour.
Every cell starts from the sum of the customer's earlier cells, so a cell is a
task's work on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_sum
from ledgerlens.functions.sqltext import status_key_sql
from ledgerlens.functions.status import is_status
from ledgerlens.operators.joins import hot_keys

HOUR = 3_600_000_000  # microseconds
DAY, MONTH = 24 * HOUR, 720 * HOUR
# Kinds of points on a customer's time line, in their order within an instant.
EARLIER_CELLS, MONTH_AGO, DAY_AGO, NOW = range(4)
TOTALS = {"n": F.sum, "failed": F.sum, "amount": F.sum, "amounts": F.sum, "last": F.max}


def _time_lines(instants: DataFrame, cell: int, *carry: str) -> DataFrame:
    """Per customer the instants with transactions and the starts of their windows, each in its cell."""
    points = F.explode(F.array(*[F.struct((F.col("at") - back).alias("time"), F.lit(kind).alias("kind"))
                                 for kind, back in ((NOW, 0), (DAY_AGO, DAY), (MONTH_AGO, MONTH))]))
    counts = [F.when(F.col("point.kind") == NOW, F.col(c)).alias(c) for c in ("n", "failed", "amount", "amounts", *carry)]
    return (instants.withColumn("point", points)
            .select("customer_id", F.floor(F.col("point.time") / cell).alias("cell"), "point.time", "point.kind", "at",
                    *counts, F.when(F.col("point.kind") == NOW, F.col("at")).alias("last")))


def totals_before(instants: DataFrame, cell: int = HOUR) -> DataFrame:
    """Per customer and point of the time line, the totals of all strictly earlier instants."""
    lines = _time_lines(instants, cell)
    earlier = Window.partitionBy("customer_id").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = lines.groupBy("customer_id", "cell").agg(*[f(c).alias(c) for c, f in TOTALS.items()])
    carried = cells.select("customer_id", "cell", F.lit(-2**63).alias("time"), F.lit(EARLIER_CELLS).alias("kind"),
                           F.lit(None).cast("bigint").alias("at"), *[f(c).over(earlier).alias(c) for c, f in TOTALS.items()])
    inside = Window.partitionBy("customer_id", "cell").orderBy("time", "kind").rowsBetween(Window.unboundedPreceding, -1)
    return (lines.unionByName(carried)
            .select("customer_id", "at", "kind", *[f(c).over(inside).alias(c) for c, f in TOTALS.items()])
            .where(F.col("kind") != EARLIER_CELLS))


def _instants(rows: DataFrame, *more: Column) -> DataFrame:
    """What each customer did at each instant."""
    return rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id", F.unix_micros("ingested_at").alias("at")).agg(
        F.count("*").alias("n"), F.count_if(is_status("failed")).alias("failed"),
        exact_sum("total_amount").alias("amount"), F.count("total_amount").alias("amounts"), *more)


def _windows(points: DataFrame, *more: Column) -> DataFrame:
    """Per customer and instant the activity in the windows before it, from the totals before its points."""
    def total(column: str, kind: int):
        return F.coalesce(F.max(F.when(F.col("kind") == kind, F.col(column))), F.lit(0))

    def within(column: str, start: int, kind: str = "bigint"):
        return total(column, NOW).cast(kind) - total(column, start).cast(kind)

    return points.groupBy("customer_id", "at").agg(
        within("n", DAY_AGO).alias("prior_count_1d"), within("failed", DAY_AGO).alias("prior_failed_1d"),
        within("n", MONTH_AGO).alias("prior_count_30d"), within("amounts", MONTH_AGO).alias("amounts"),
        # One digit short of the longest decimal, so that the difference keeps all ten places.
        within("amount", MONTH_AGO, "decimal(37,10)").cast("double").alias("amount"),
        F.max(F.when(F.col("kind") == NOW, F.col("last"))).alias("last"), *more)


def _together(rows: DataFrame) -> DataFrame:
    """Transactions with their windows, each customer's in one task after a single shuffle."""
    rows = rows.repartition("customer_id").distinct()
    instants = _instants(rows, F.collect_list(F.struct("transaction_id", "ingested_at", "total_amount")).alias("rows"))
    before = Window.partitionBy("customer_id").orderBy("time", "kind").rowsBetween(Window.unboundedPreceding, -1)
    points = _time_lines(instants, HOUR, "rows").select(
        "customer_id", "at", "kind", "rows", *[f(c).over(before).alias(c) for c, f in TOTALS.items()])
    return (_windows(points, F.any_value("rows", F.lit(True)).alias("rows"))
            .select("*", F.inline("rows")).drop("rows"))


def _in_cells(rows: DataFrame, cell: int) -> DataFrame:
    """The same with each customer's time line spread over many tasks; without a customer there are no windows."""
    rows = rows.distinct()
    return (rows.withColumn("at", F.unix_micros("ingested_at"))
            .join(_windows(totals_before(_instants(rows), cell)), ["customer_id", "at"], "left").drop("status"))


def velocity_features(txns: DataFrame, cell: int = HOUR, busy: list | None = None) -> DataFrame:
    """Each transaction with its customer's activity in the day and the 30 days before it arrived.

    Only transactions that arrived strictly earlier count, so transactions of
    the same instant don't see each other and later arrivals change nothing.
    The start of a window belongs to it.  Without a customer all figures are
    null.  ``busy`` names the customers whose work is spread over many tasks,
    by default those with a large share of the rows.
    """
    rows = txns.select("transaction_id", "customer_id", "ingested_at", "status", "total_amount")
    busy = hot_keys(rows, "customer_id", share=0.01) if busy is None else busy
    spread = F.col("customer_id").isNull() | F.col("ingested_at").isNull() | F.col("customer_id").isin(busy)
    mean = F.when(F.col("amounts") > 0, F.col("amount") / F.col("amounts"))
    return (_together(rows.where(~spread)).unionByName(_in_cells(rows.where(spread), cell))
            .withColumn("prior_avg_amount_30d", mean)
            .select("transaction_id", "customer_id", "ingested_at", "prior_count_1d", "prior_failed_1d",
                    "prior_count_30d", "prior_avg_amount_30d",
                    F.when(F.col("prior_avg_amount_30d") != 0, F.col("total_amount") / F.col("prior_avg_amount_30d"))
                    .alias("amount_vs_prior_avg"),
                    F.floor((F.col("at") - F.col("last")) / 1_000_000).alias("seconds_since_previous")))


VELOCITY_FEATURES_SQL = f"""
WITH rows AS (
  SELECT DISTINCT transaction_id, customer_id, ingested_at, total_amount, {status_key_sql()} AS status
  FROM payment_txns),
seen AS (
  SELECT *, count(*) OVER day AS n_day, count(*) FILTER (status = 'failed') OVER day AS failed_day,
         count(*) OVER month AS n_month, count(total_amount) OVER month AS amounts,
         (sum(total_amount::DECIMAL(38,10)) OVER month)::DOUBLE AS amount, max(ingested_at) OVER earlier AS previous
  FROM rows WHERE customer_id IS NOT NULL
  WINDOW day AS (PARTITION BY customer_id ORDER BY ingested_at
                 RANGE BETWEEN INTERVAL 24 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
         month AS (PARTITION BY customer_id ORDER BY ingested_at
                   RANGE BETWEEN INTERVAL 720 HOURS PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING),
         earlier AS (PARTITION BY customer_id ORDER BY ingested_at
                     RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 MICROSECOND PRECEDING))
SELECT transaction_id, customer_id, ingested_at, n_day AS prior_count_1d, failed_day AS prior_failed_1d,
       n_month AS prior_count_30d, amount / nullif(amounts, 0) AS prior_avg_amount_30d,
       total_amount / nullif(amount / nullif(amounts, 0), 0) AS amount_vs_prior_avg,
       (epoch_us(ingested_at) - epoch_us(previous)) // 1000000 AS seconds_since_previous
FROM seen
UNION ALL
SELECT transaction_id, NULL, ingested_at, NULL, NULL, NULL, NULL, NULL, NULL FROM rows WHERE customer_id IS NULL
"""
