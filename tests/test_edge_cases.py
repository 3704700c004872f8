"""Rounding, thresholds, scaling, labels and bins on small constructed inputs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import round_half_even_binary, round_money, rounded_quotient
from ledgerlens.functions.status import canonical_status
from ledgerlens.operators import prepare
from ledgerlens.operators.features import standardize
from ledgerlens.plans import reports
from ledgerlens.plans.retention import clean_customers
from ledgerlens.sources.schemas import CUSTOMERS
from tests.fixtures import feed


def _txn(i, amount, status="Completed", customer="C1"):
    day = dt.date(2024, 1, 1) + dt.timedelta(days=i % 20)
    return (f"T{i:06d}", customer, "P1", day, 1, "Credit Card", status, amount,
            dt.datetime.combine(day, dt.time(10)), 0)


def test_report_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(Decimal("1.005"),), (Decimal("0.125"),), (Decimal("0.285"),)], "x decimal(38,10)")
    assert [r[0] for r in df.select(round_money(F.col("x"))).collect()] == [1.01, 0.13, 0.29]
    assert [r[0] for r in df.select(rounded_quotient(F.col("x") * 2, F.lit(2))).collect()] == [1.01, 0.13, 0.29]
    neg = spark.createDataFrame([(Decimal("-1.005"),)], "x decimal(38,10)")
    assert neg.select(rounded_quotient(F.col("x"), F.lit(1))).first()[0] == -1.01


def test_binary_rounding_is_half_even(spark):
    df = spark.createDataFrame([(1.005,), (0.125,), (0.285,)], "x double")
    assert [r[0] for r in df.select(round_half_even_binary(F.col("x"))).collect()] == [1.0, 0.12, 0.28]


def test_quotient_by_zero_is_null(spark):
    df = spark.createDataFrame([(Decimal("3"), 0)], "a decimal(38,10), b long")
    assert df.select(rounded_quotient(F.col("a"), F.col("b"))).first()[0] is None


def test_status_variants(spark):
    df = spark.createDataFrame([(" completed",), ("FAILED ",), ("Pending",), ("weird",), (None,)], "status string")
    assert [r[0] for r in df.select(canonical_status("status")).collect()] == [
        "Completed", "Failed", "Pending", "weird", None]


def test_zscore_threshold_applies_after_rounding(spark):
    txns = feed(spark, [_txn(i, 10.0) for i in range(9)] + [_txn(9, 110.0)])
    products = spark.createDataFrame([("P1", "Audio", 1.0, "North")], "product_id string, category string, "
                                     "unit_price double, merchant string")
    assert reports.zscore_outliers(txns, products).count() == 0  # z = 3.00 exactly
    txns = feed(spark, [_txn(i, 10.0) for i in range(10)] + [_txn(10, 110.0)])
    assert [r["z_score"] for r in reports.zscore_outliers(txns, products).collect()] == [3.16]


def test_zero_variance_gives_no_outliers_and_zero_scaling(spark):
    txns = feed(spark, [_txn(i, 10.0) for i in range(5)])
    products = spark.createDataFrame([("P1", "Audio", 1.0, "North")], "product_id string, category string, "
                                     "unit_price double, merchant string")
    assert reports.zscore_outliers(txns, products).count() == 0
    scaled = standardize(spark.createDataFrame([(1, 7.0), (2, 7.0)], "id int, x double"), ["x"])
    assert [r["x_z"] for r in scaled.collect()] == [0.0, 0.0]


def test_scaling_uses_population_deviation(spark):
    scaled = standardize(spark.createDataFrame([(i, v) for i, v in enumerate([0.0, 1.0, 4.0, 6.0])],
                                               "id int, x double"), ["x"])
    got = sorted(r["x_z"] for r in scaled.collect())
    assert got[0] == pytest.approx(-2.75 / 2.384848, rel=1e-6)
    assert np.mean(got) == pytest.approx(0.0, abs=1e-12)
    assert np.var(got) == pytest.approx(1.0)


def test_price_clamp_and_id_format(spark):
    products = spark.createDataFrame([("P1", "A", 0.5, "M"), ("P2", "A", 1500.0, "M"), ("P3", "A", None, "M"),
                                      ("P4", "A", 12.345, "M")],
                                     "product_id string, category string, unit_price double, merchant string")
    assert [r["unit_price"] for r in prepare.clip_prices(products).orderBy("product_id").collect()] == [
        1.99, 999.99, None, 12.34]
    customers = spark.createDataFrame([("C123456",), ("C0000000042",)], "customer_id string")
    assert [r[1] for r in prepare.format_ids(customers).collect()] == ["C123456", "C00042"]


def test_rounded_quotient_matches_decimal_arithmetic(spark):
    from decimal import ROUND_HALF_UP

    rng = np.random.default_rng(8)
    nums = [Decimal(int(v)) / Decimal(10 ** int(s)) for v, s in zip(rng.integers(-10**9, 10**9, 400),
                                                                     rng.integers(0, 7, 400))]
    dens = [int(d) for d in rng.integers(1, 5000, 400)]
    nums += [Decimal("0.005"), Decimal("-0.005"), Decimal("2.675"), Decimal("1.125")]
    dens += [1, 1, 1, 1]
    df = spark.createDataFrame(list(zip(nums, dens)), "num decimal(38,10), den long")
    got = [r[0] for r in df.select(rounded_quotient(F.col("num"), F.col("den"))).collect()]
    got_pct = [r[0] for r in df.select(rounded_quotient(F.col("num"), F.col("den"), times=100)).collect()]
    for n, d, g, p in zip(nums, dens, got, got_pct):
        assert g == float((n / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))
        assert p == float((n * 100 / Decimal(d)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_country_spellings_differ_in_any_white_space(spark):
    rows = [("C1", "France", None, None), ("C2", "France\x0b", None, None), ("C3", "\u00a0FRANCE\u2003", None, None),
            ("C4", "\u3000", None, None), ("C5", "France", None, None)]
    got = clean_customers(spark.createDataFrame(rows, CUSTOMERS))
    assert {r["customer_id"]: r["country"] for r in got.collect()} == {
        "C1": "France", "C2": "France", "C3": "France", "C4": None, "C5": "France"}
