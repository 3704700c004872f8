"""Completed count and amount per business day, kept current as the feed streams in.

A streaming aggregation keyed by transaction_date holds exact decimal sums
in the state store; late rows update their own day however old it is (the
number of days is small, so this state stays small).  Each micro-batch
writes the complete per-day table as a new committed attempt, and the
result is the latest committed one, so a restart from the checkpoint
replays the last batch to the same result without losing or double
counting rows, and nothing is overwritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_sum, round_money
from ledgerlens.functions.status import is_completed
from ledgerlens.sources import attempts
from ledgerlens.streaming.feed import read_feed_stream, unique_arrivals

RESULT_SCHEMA = "transaction_date date, transaction_count bigint, total_amount double"


def daily_revenue_stream(stream: DataFrame) -> DataFrame:
    completed = unique_arrivals(stream).where(is_completed("status"))
    return completed.groupBy("transaction_date").agg(
        F.count(F.lit(1)).alias("transaction_count"), exact_sum("total_amount").alias("_sum"))


def finish(df: DataFrame) -> DataFrame:
    return df.select("transaction_date", F.col("transaction_count").cast("bigint"),
                     round_money(F.col("_sum")).alias("total_amount"))


def run_daily_revenue(spark: SparkSession, landing: str, output: str, checkpoint: str) -> DataFrame:
    """Process every file now in ``landing``, then return the per-day result table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        attempts.write_attempt(spark, finish(batch), output, batch_id)

    query = (daily_revenue_stream(read_feed_stream(spark, landing))
             .writeStream.outputMode("complete").foreachBatch(write)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    done = attempts.committed(spark, output)
    if not done:
        return spark.createDataFrame([], RESULT_SCHEMA)
    return spark.read.schema(RESULT_SCHEMA).parquet(done[max(done)])
