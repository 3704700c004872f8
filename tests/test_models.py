"""Properties of the Isolation Forest, K-Means restarts, silhouette and injection."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from ledgerlens.operators.features import anomaly_features, rfm_features
from ledgerlens.operators.joins import salted_join
from ledgerlens.operators.prepare import inject_value_spikes
from ledgerlens.plans import models
from ledgerlens.sources.tables import load_tables

FEATURES = ["a", "b", "c"]


@pytest.fixture(scope="module")
def points(spark):
    rng = np.random.default_rng(7)
    normal = rng.normal(size=(2000, 3))
    outliers = rng.normal(loc=9.0, size=(10, 3))
    rows = [(f"N{i}", *map(float, v)) for i, v in enumerate(normal)]
    rows += [(f"O{i}", *map(float, v)) for i, v in enumerate(outliers)]
    rows += [("DUP1", 0.5, 0.5, 0.5), ("DUP2", 0.5, 0.5, 0.5)]
    return spark.createDataFrame(rows, "transaction_id string, a double, b double, c double")


def test_detection_carries_only_the_columns_asked_for(spark, tiny):
    found = models.detect(load_tables(spark, tiny).txns, n_estimators=5, carry=("transaction_date",))
    assert "transaction_date" in found.flagged.columns
    assert not {"product_id", "payment_method"} & set(found.scaled.columns)


def test_rfm_features_move_each_transaction_once(spark, tiny, capsys):
    t = load_tables(spark, tiny)
    rfm_features(t.txns, t.customers, t.products).explain()
    plan = capsys.readouterr().out
    assert "hashpartitioning(transaction_id" not in plan and "category" not in "".join(
        line for line in plan.splitlines() if "hashpartitioning(customer_id" in line and "_salt" not in line)


def test_rfm_features_of_a_hot_buyer(spark, tiny):
    """A made-up buyer with nearly all rows, some of them stored twice, and a product without a category."""
    txns = load_tables(spark, tiny).txns.select("transaction_id", "customer_id", "product_id", "transaction_date",
                                                "total_amount", "status").limit(0)
    rows = [(f"T{i}", "HOT" if i % 10 else "C1", f"P{i % 7}", date(2024, 1, 1 + i % 9), 0.1, "Completed")
            for i in range(3000)]
    txns = spark.createDataFrame(rows + rows[:500], txns.schema)
    products = spark.createDataFrame([(f"P{i}", f"made-up {i % 4}" if i else None) for i in range(6)],
                                     "product_id string, category string")
    customers = spark.createDataFrame([("HOT", "Gold", "Norway")],
                                      "customer_id string, customer_tier string, country string")
    got = {r["customer_id"]: r for r in rfm_features(txns, customers, products).collect()}
    assert len(got) == 2 and got["HOT"]["frequency"] == 2700 and got["C1"]["frequency"] == 300
    assert got["HOT"]["categories_purchased"] == 4 and got["HOT"]["monetary"] == 270.0 and got["HOT"]["recency"] == 0


def test_features_are_found_without_a_shuffle_by_transaction(spark, tiny, capsys):
    anomaly_features(load_tables(spark, tiny).txns).explain()
    assert "hashpartitioning(transaction_id" not in capsys.readouterr().out


def test_injection_is_exact_and_partition_independent(spark):
    rows = [(f"T{i:06d}", 2, 10.0) for i in range(5000)]
    df = spark.createDataFrame(rows, "transaction_id string, quantity long, total_amount double")
    a = inject_value_spikes(df, rate=0.03, seed=42)
    b = inject_value_spikes(df.repartition(13), rate=0.03, seed=42)
    assert a.where("picked").count() == 150 and a.where("anomaly_injected = 1").count() == 75
    key = ["transaction_id", "quantity", "total_amount", "anomaly_injected", "picked"]
    assert sorted(map(tuple, a.select(key).collect())) == sorted(map(tuple, b.select(key).collect()))
    spiked = a.where("anomaly_injected = 1").collect()
    assert all(80.0 <= r["total_amount"] < 200.0 and 10 <= r["quantity"] <= 28 for r in spiked)


def test_salted_join_equals_plain_join(spark):
    # One made-up key holds most rows, as a house account would.
    fact = spark.createDataFrame([(f"T{i}", "HOT" if i % 3 else f"K{i % 7}") for i in range(3000)] +
                                 [("TNULL", None)], "transaction_id string, k string")
    dim = spark.createDataFrame([("HOT", 1), ("K0", 2), ("K3", 3)], "k string, v int")
    salted = salted_join(fact, dim, "k", "left", keys=["HOT"]).select("transaction_id", "k", "v")
    plain = fact.join(dim, "k", "left").select("transaction_id", "k", "v")
    assert sorted(map(tuple, salted.collect()), key=str) == sorted(map(tuple, plain.collect()), key=str)
    assert salted.where(F.col("k") == "HOT").count() == 2000


def test_anomaly_rate_over_time_matches_flags(spark, tiny):
    from ledgerlens.plans import dashboard

    t = load_tables(spark, tiny)
    flagged = models.detect(t.txns, n_estimators=50).flagged.persist()
    got = {r["transaction_date"]: (r["transaction_count"], r["flagged_count"], r["flag_rate"])
           for r in dashboard.anomaly_rate_over_time(flagged).collect()}
    rows = flagged.select("transaction_date", "is_anomaly").toPandas()
    want = rows.groupby("transaction_date")["is_anomaly"].agg(["count", "sum"])
    assert len(got) == len(want)
    for day, r in want.iterrows():
        assert got[day] == (r["count"], r["sum"], r["sum"] / r["count"])


def test_hot_key_detection_finds_the_dominant_buyer(spark, sf001):
    from ledgerlens.operators.joins import hot_keys, hot_keys_from_counts
    from ledgerlens.operators.features import customer_baselines

    txns = load_tables(spark, sf001).txns
    sampled = hot_keys(txns, "customer_id")
    counted = hot_keys_from_counts(customer_baselines(txns), "customer_id", "customer_txn_count")
    top = txns.groupBy("customer_id").count().orderBy(F.desc("count")).first()["customer_id"]
    assert top in sampled and top in counted
    assert len(counted) <= 20  # at most 1 / share keys


def test_bounded_broadcast_respects_its_limit(spark):
    from ledgerlens.operators.joins import bounded_broadcast

    small = spark.range(10)
    big = bounded_broadcast(small, max_rows=5)
    joined = spark.range(100).join(bounded_broadcast(small, max_rows=50), "id")
    assert "ResolvedHint" not in big._jdf.queryExecution().analyzed().toString()
    assert "broadcast" in joined._jdf.queryExecution().analyzed().toString().lower()
