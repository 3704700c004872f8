"""How well the anomaly detector does on transactions it hasn't seen.

Every month is scored by a model of its own that knows earlier months only:
their customer baselines, an Isolation Forest on their transactions and the
score below which their most isolated 3% lie.

The history is not read again for every month.  Customers' sums per month are
turned into running sums once, which give the baselines as they stood at the
start of any month.  A model is fitted on a uniform, seeded pool of earlier
transactions, as large as its trees can use, so each model costs the same
however long the history is.  Then every transaction is scored once, by the
model of its month.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import exact_sum, seeded_unit
from ledgerlens.operators.features import DETECTOR_FEATURES
from ledgerlens.operators.isolation_forest import forest_of
from ledgerlens.operators.prepare import completed_transactions
from ledgerlens.plans.models import reliable
from ledgerlens.session import ship_library

LAST_MONTH = 2**31 - 1


def month_number(date: str) -> Column:
    return F.year(date) * 12 + F.month(date) - 1


def running_baselines(rows: DataFrame) -> DataFrame:
    """Customers' mean amount and number of transactions as they stood after ``since`` and up to the start of ``until``.

    A row holds for every month after ``since`` up to and including
    ``until``, the customer's next month with transactions.
    """
    monthly = rows.where(F.col("customer_id").isNotNull()).groupBy("customer_id", "month").agg(
        exact_sum("total_amount").alias("amount"), F.count("total_amount").alias("amounts"), F.count("*").alias("n"))
    in_order = Window.partitionBy("customer_id").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, 0)
    amounts = F.sum("amounts").over(so_far)
    return monthly.select(
        "customer_id", F.col("month").alias("since"),
        F.coalesce(F.lead("month").over(in_order), F.lit(LAST_MONTH)).alias("until"),
        F.when(amounts > 0, F.sum("amount").over(so_far).cast("double") / amounts).alias("customer_avg_amount"),
        F.sum("n").over(so_far).alias("customer_txn_count"))


def _features(rows: DataFrame) -> list[Column]:
    """The detector's features with missing values as 0."""
    mean = F.col("customer_avg_amount")
    ratio = F.when(mean != 0, F.col("total_amount") / mean).alias("amount_vs_customer_avg")
    columns = [ratio if c == "amount_vs_customer_avg" else F.col(c) for c in DETECTOR_FEATURES]
    return [F.coalesce(c.cast("double"), F.lit(0.0)).alias(name) for c, name in zip(columns, DETECTOR_FEATURES, strict=True)]


def fit_month(pool: pd.DataFrame, n_estimators: int, max_samples: int, contamination: float, seed: int) -> pd.DataFrame:
    """The model of one month: scaling, forest and threshold, all from its pool of earlier transactions."""
    x = pool.sort_values(["draw", "transaction_id"])[DETECTOR_FEATURES].to_numpy(float)
    mean, spread = x.mean(axis=0), x.std(axis=0)
    spread[spread == 0] = 1.0
    forest = forest_of((x - mean) / spread, DETECTOR_FEATURES, n_estimators, max_samples, seed)
    scores = np.concatenate([forest.score_array((x[i:i + 10_000] - mean) / spread) for i in range(0, len(x), 10_000)])
    model = pickle.dumps((mean, spread, forest, float(np.quantile(scores, contamination))))
    return pd.DataFrame({"month": [pool["scored_month"].iloc[0]], "model": [model]})


def _flag(batches: Iterator[pd.DataFrame], models: dict) -> Iterator[pd.DataFrame]:
    """Whether each row scores below the threshold of its month's model; a task opens only the models it meets."""
    opened: dict = {}
    for batch in batches:
        flagged = np.zeros(len(batch), bool)
        for month in batch["month"].unique():
            if month not in opened:
                opened = {month: pickle.loads(models[month].value)}
            mean, spread, forest, threshold = opened[month]
            rows = (batch["month"] == month).to_numpy()
            flagged[rows] = forest.score_array((batch.loc[rows, DETECTOR_FEATURES].to_numpy(float) - mean) / spread) < threshold
        yield pd.DataFrame({"month": batch["month"], "injected": batch["injected"], "flagged": flagged})


def backtest_detector(txns: DataFrame, contamination: float = 0.03, min_history: int = 12, n_estimators: int = 200,
                      max_samples: int = 256, seed: int = 42) -> DataFrame:
    """Per month what the detector flags and catches when it knows earlier months only.

    Months with completed transactions count from ``min_history`` calendar
    months after the first one.  A model's pool holds about ``n_estimators *
    max_samples`` earlier transactions, all of them if there are fewer.  Labels
    are only counted, never learnt from, and later months change nothing.
    """
    spark = txns.sparkSession
    ship_library(spark)
    rows = reliable(completed_transactions(txns, "customer_id", "total_amount", "quantity", "anomaly_injected",
                                           "transaction_date")
                    .withColumn("month", month_number("transaction_date"))
                    .withColumn("draw", seeded_unit(seed, "backtest", F.col("transaction_id"))), "backtest-rows")
    counts = sorted(rows.groupBy("month").count().collect())  # one row per calendar month
    schema = "year int, month int, scored bigint, injected bigint, flagged bigint, caught bigint, recall_pct double, precision_pct double"
    before = np.cumsum([0, *(n for _, n in counts)]).tolist()
    shares = [(month, min(1.0, n_estimators * max_samples / earlier)) for (month, _), earlier in
              zip(counts, before, strict=False) if month >= counts[0][0] + min_history]
    if not shares:
        return spark.createDataFrame([], schema)
    baselines = reliable(running_baselines(rows), "backtest-baselines")

    # A transaction joins the pools of later months for which its draw is low enough.
    months = F.array(*[F.struct(F.lit(m).alias("month"), F.lit(s).alias("share")) for m, s in shares])
    pools = (rows.where(F.col("draw") < max(s for _, s in shares))
             .withColumn("later", F.explode(F.filter(months, lambda m: (m.month > F.col("month")) & (F.col("draw") < m.share))))
             .withColumn("scored_month", F.col("later.month")))
    holds = ((pools["customer_id"] == baselines["customer_id"]) & (pools["scored_month"] > baselines["since"])
             & (pools["scored_month"] <= baselines["until"]))
    pools = pools.join(baselines, holds, "left").select("scored_month", "draw", "transaction_id", *_features(pools))
    # A partition count of its own keeps adaptive execution from putting all models into one small task.
    fitted = pools.repartition(len(shares), "scored_month").groupBy("scored_month").applyInPandas(
        lambda pool: fit_month(pool, n_estimators, max_samples, contamination, seed), "month int, model binary")
    models = {row["month"]: spark.sparkContext.broadcast(bytes(row["model"])) for row in fitted.toLocalIterator()}

    # The baseline before a customer's month is the one that holds until it.
    known = baselines.withColumnRenamed("until", "month").drop("since")
    unseen = (rows.where(F.col("month") >= shares[0][0]).join(known, ["customer_id", "month"], "left")
              .select("month", (F.col("anomaly_injected") == 1).alias("injected"), *_features(rows)))
    flagged = unseen.mapInPandas(lambda it: _flag(it, models), "month int, injected boolean, flagged boolean")
    caught = F.count_if(F.col("flagged") & F.col("injected"))
    return (flagged.groupBy("month").agg(F.count("*").alias("scored"), F.count_if("injected").alias("injected"),
                                         F.count_if("flagged").alias("flagged"), caught.alias("caught"))
            .select(F.floor(F.col("month") / 12).cast("int").alias("year"), (F.col("month") % 12 + 1).cast("int").alias("month"),
                    "scored", "injected", "flagged", "caught",
                    F.when(F.col("injected") > 0, 100 * F.col("caught") / F.col("injected")).alias("recall_pct"),
                    F.when(F.col("flagged") > 0, 100 * F.col("caught") / F.col("flagged")).alias("precision_pct")))
