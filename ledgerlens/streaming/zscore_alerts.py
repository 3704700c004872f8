"""Alerts on completed transactions far from the mean of all earlier arrivals.

For each candidate (completed, amount present, first delivery), in arrival
order (ingested_at, then transaction_id), the mean and population deviation
of all earlier candidates' amounts decide an alert.  Within a micro-batch
the running sums are distributed prefix sums: rows are range-partitioned by
arrival order, each partition's totals are summed (one row per partition),
their exclusive prefix is broadcast back, and a window partitioned by that
range partition finishes the running sums.  The running statistics after
each batch are stored beside the alerts as committed attempts keyed by
batch id, so replaying a batch after a restart reproduces the same alerts
without overwriting anything.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact
from ledgerlens.functions.status import is_completed
from ledgerlens.plans.reports import rounded_z
from ledgerlens.sources import attempts
from ledgerlens.streaming.feed import read_feed_stream, unique_arrivals

ALERT_COLUMNS = ["transaction_id", "ingested_at", "customer_id", "total_amount", "z_score"]
ALERT_SCHEMA = "transaction_id string, ingested_at timestamp, customer_id string, total_amount double, z_score double"
NOTHING = (0, Decimal(0), Decimal(0), None, None)
TOTALS_SCHEMA = "n long, s1 decimal(38,10), s2 decimal(38,12), low double, high double"


def _square(x):
    six = exact(x).cast("decimal(18,6)")
    return six * six


def running_alerts(candidates: DataFrame, start: tuple, threshold: float = 3.0, min_history: int = 1000,
                   partitions: int | None = None):
    """Alerts among ``candidates``, given the totals of all earlier candidates.

    Totals are the count, the exact sums of amounts and squares, and the
    smallest and largest amount; equal extremes mean zero deviation, which
    rounding cannot blur.  Returns the alerts, the totals after these
    candidates and the persisted candidates.
    """
    start_n, start_s1, start_s2, start_low, start_high = start
    spark = candidates.sparkSession
    partitions = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = ["ingested_at", "transaction_id"]
    ranged = (candidates.repartitionByRange(partitions, *order)
              .withColumn("_part", F.spark_partition_id())
              .withColumn("_x2", _square(F.col("total_amount"))).persist())
    totals = ranged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_pn"), F.sum(exact("total_amount")).alias("_ps1"),
        F.sum("_x2").alias("_ps2"), F.min("total_amount").alias("_plow"), F.max("total_amount").alias("_phigh"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_part", F.coalesce(F.sum("_pn").over(before), F.lit(0)).alias("_on"),
        F.coalesce(F.sum("_ps1").over(before), F.lit(0)).cast("decimal(38,10)").alias("_os1"),
        F.coalesce(F.sum("_ps2").over(before), F.lit(0)).cast("decimal(38,12)").alias("_os2"),
        F.min("_plow").over(before).alias("_olow"), F.max("_phigh").over(before).alias("_ohigh"))
    prior = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    n = (F.lit(start_n) + F.col("_on") + F.coalesce(F.count(F.lit(1)).over(prior), F.lit(0)))
    s1 = (F.lit(start_s1).cast("decimal(38,10)") + F.col("_os1")
          + F.coalesce(F.sum(exact("total_amount")).over(prior), F.lit(0)))
    s2 = (F.lit(start_s2).cast("decimal(38,12)") + F.col("_os2")
          + F.coalesce(F.sum("_x2").over(prior), F.lit(0)))
    # ``offsets`` has one row per range partition.
    scored = (ranged.join(F.broadcast(offsets), "_part")
              .withColumn("_n", n).withColumn("_s1", s1.cast("decimal(38,10)"))
              .withColumn("_s2", s2.cast("decimal(38,12)")))
    low = F.least(F.lit(start_low).cast("double"), F.col("_olow"), F.min("total_amount").over(prior))
    high = F.greatest(F.lit(start_high).cast("double"), F.col("_ohigh"), F.max("total_amount").over(prior))
    scored = scored.withColumn("_varied", low < high)
    mean = F.try_divide(F.col("_s1").cast("double"), F.col("_n").cast("double"))
    var = F.try_divide(F.col("_s2").cast("double"), F.col("_n").cast("double")) - mean * mean
    sd = F.when(F.col("_varied") & (var > 0), F.sqrt(var))
    alerts = (scored.where(F.col("_n") >= F.lit(min_history))
              .withColumn("z_score", rounded_z(F.col("total_amount"), mean, sd))
              .where(F.abs(F.col("z_score")) > F.lit(threshold)).select(*ALERT_COLUMNS))
    end = ranged.agg(F.count(F.lit(1)).alias("n"), F.sum(exact("total_amount")).alias("s1"),
                     F.sum("_x2").alias("s2"), F.min("total_amount").alias("low"),
                     F.max("total_amount").alias("high")).first()
    if not end["n"]:
        return alerts, start, ranged
    low, high = ([v for v in pair if v is not None] for pair in ((start_low, end["low"]), (start_high, end["high"])))
    totals_after = (start_n + end["n"], start_s1 + end["s1"], start_s2 + end["s2"], min(low), max(high))
    return alerts, totals_after, ranged


def candidates_of(rows: DataFrame) -> DataFrame:
    return rows.where(is_completed("status") & F.col("total_amount").isNotNull()).select(
        "transaction_id", "ingested_at", "customer_id", "total_amount")


def zscore_alerts_batch(txns: DataFrame, threshold: float = 3.0, min_history: int = 1000) -> DataFrame:
    """The same alerts computed over a whole stored feed at once."""
    cands = candidates_of(txns).distinct()
    alerts, *_ = running_alerts(cands, NOTHING, threshold, min_history)
    return alerts


def run_zscore_alerts(spark: SparkSession, landing: str, output: str, checkpoint: str,
                      threshold: float = 3.0, min_history: int = 1000) -> DataFrame:
    """Stream the landing folder, appending alerts per batch; returns all alerts."""
    alerts_root, stats_root = f"{output}/alerts", f"{output}/stats"

    def previous_stats(batch_id: int):
        earlier = {b: p for b, p in attempts.committed(spark, stats_root).items() if b < batch_id}
        if not earlier:
            return NOTHING
        return tuple(spark.read.schema(TOTALS_SCHEMA).parquet(earlier[max(earlier)]).first())

    def process(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # ordering reads the batch twice, and each reading would look up all its ids again
        alerts, totals, ranged = running_alerts(batch, previous_stats(batch_id), threshold, min_history)
        attempts.write_attempt(spark, alerts, alerts_root, batch_id)
        attempts.write_attempt(spark, spark.createDataFrame([totals], TOTALS_SCHEMA), stats_root, batch_id)
        ranged.unpersist()
        batch.unpersist()

    # Copies are alike, so only candidates need to be told apart and remembered.
    query = (unique_arrivals(candidates_of(read_feed_stream(spark, landing)))
             .writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return attempts.read_committed(spark, alerts_root, ALERT_SCHEMA).select(*ALERT_COLUMNS)


def _sq_sql(x: str) -> str:
    return f"(({x})::DECIMAL(38,10))::DECIMAL(18,6)::DECIMAL(38,6)"


STREAMING_ZSCORE_ALERTS_SQL = f"""
WITH c AS (
  SELECT DISTINCT transaction_id, ingested_at, customer_id, total_amount FROM payment_txns
  WHERE lower(trim(status, ' ' || chr(9) || chr(10) || chr(13))) = 'completed' AND total_amount IS NOT NULL),
w AS (
  SELECT *, count(*) OVER prior AS n, sum(total_amount::DECIMAL(38,10)) OVER prior AS s1,
         sum({_sq_sql("total_amount")} * {_sq_sql("total_amount")}) OVER prior AS s2
  FROM c WINDOW prior AS (ORDER BY ingested_at, transaction_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
m AS (SELECT *, s1::DOUBLE / n AS mean FROM w WHERE n >= 1000),
v AS (SELECT *, s2::DOUBLE / n - mean * mean AS var FROM m),
z AS (SELECT *, round(((total_amount - mean) / sqrt(var))::DECIMAL(38,10), 2)::DOUBLE AS z_score FROM v WHERE var > 0)
SELECT transaction_id, ingested_at, customer_id, total_amount, z_score FROM z WHERE abs(z_score) > 3
"""
