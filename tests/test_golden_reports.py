"""Reports, features and chart tables on the hand-built fixture, with known answers and order."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerlens.operators import features
from ledgerlens.plans import dashboard, reports
from tests.fixtures import golden_tables


@pytest.fixture(scope="module")
def t(spark):
    return golden_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_revenue_by_category(t):
    # The orphan's 40 stays in the share denominator, so shares total 60%.
    assert rows(reports.revenue_by_category(t.txns, t.products)) == [
        ("Audio", 2, 40.0, 20.0, 40.0), ("Paper", 1, 20.0, 20.0, 20.0)]


def test_monthly_revenue(t):
    assert rows(reports.monthly_revenue(t.txns)) == [(2023, 1, 2, 30.0, 15.0), (2024, 1, 2, 70.0, 35.0)]


def test_top_customers_ties_by_id(t):
    assert rows(reports.top_customers(t.txns, t.customers)) == [
        ("C00001", "United States", "Gold", 2, 30.0, 15.0, dt.date(2023, 1, 2), dt.date(2023, 1, 3)),
        ("C00002", "Canada", "Silver", 1, 30.0, 30.0, dt.date(2024, 1, 1), dt.date(2024, 1, 1))]


def test_payment_method_performance(t):
    assert rows(reports.payment_method_performance(t.txns)) == [
        ("Credit Card", 4, 80.0, 20.0, 75.0, 1), ("Debit Card", 2, 40.0, 20.0, 50.0, 0),
        ("Prepaid Card", 1, 5.0, 5.0, 0.0, 0)]


def test_zscore_outliers_empty(t):
    assert rows(reports.zscore_outliers(t.txns, t.products)) == []


def test_revenue_by_country(t):
    assert rows(reports.revenue_by_country(t.txns, t.customers)) == [
        ("Canada", 1, 30.0, 30.0, 1), ("United States", 2, 30.0, 15.0, 1)]


def test_merchant_performance(t):
    assert rows(reports.merchant_performance(t.txns, t.products)) == [
        ("North", 3, 50.0, 16.67, 2, 33.33), ("South", 3, 35.0, 11.67, 2, 0.0)]


def test_tier_breakdown(t):
    assert rows(reports.tier_breakdown(t.txns, t.customers)) == [
        ("Gold", 1, 2, 30.0, 15.0, 30.0), ("Silver", 1, 1, 30.0, 30.0, 30.0)]


def test_weekday_patterns(t):
    assert rows(reports.weekday_patterns(t.txns)) == [
        ("Monday", 2, 40.0, 20.0), ("Friday", 1, 40.0, 40.0), ("Tuesday", 1, 20.0, 20.0)]


def test_unsuccessful_transactions(t):
    assert rows(reports.unsuccessful_transactions(t.txns)) == [
        ("Failed", "Credit Card", 1, 10.0, 10.0), ("Pending", "Prepaid Card", 1, 5.0, 5.0),
        ("Refunded", "Debit Card", 1, 10.0, 10.0)]


def test_amount_ratio(t):
    got = {r["transaction_id"]: r["amount_vs_customer_avg"] for r in features.anomaly_features(t.txns).collect()}
    assert got == pytest.approx({"T0000001": 2 / 3, "T0000002": 4 / 3, "T0000003": 1.0, "T0000007": 1.0})


def test_rfm_features(t):
    got = sorted(tuple(r) for r in features.rfm_features(t.txns, t.customers, t.products).collect())
    assert got == [("C00001", 367, 2, 30.0, 15.0, 2, "Gold", "United States"),
                   ("C00002", 4, 1, 30.0, 30.0, 1, "Silver", "Canada"),
                   ("C00009", 0, 1, 40.0, 40.0, 0, None, None)]


def test_yoy_growth(t):
    assert rows(dashboard.yoy_growth(reports.monthly_revenue(t.txns))) == [
        (2023, 1, 30.0, None, None), (2024, 1, 70.0, 30.0, 133.33)]
