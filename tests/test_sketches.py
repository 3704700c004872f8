"""The approximate aggregates stay within their promised error of brute-force answers."""

from __future__ import annotations

import numpy as np

from ledgerlens.plans import jobs
from tests.conftest import duck_for


def test_amount_quantiles_rank_error(spark, sf001):
    got = jobs.approx_amount_quantiles(spark, sf001).collect()
    values = np.array([r[1] for r in duck_for(sf001).execute(
        "SELECT DISTINCT transaction_id, total_amount FROM payment_txns "
        "WHERE lower(trim(status)) = 'completed' AND total_amount IS NOT NULL").fetchall()])
    values.sort()
    n = len(values)
    assert sorted(r["q"] for r in got) == [0.01, 0.03, 0.25, 0.5, 0.75, 0.99]
    for r in got:
        assert r["n_values"] == n
        low = np.searchsorted(values, r["amount"], side="left") + 1   # first rank of this value
        high = np.searchsorted(values, r["amount"], side="right")     # last rank of this value
        assert high >= low, "the amount must be a value present in the data"
        target = r["q"] * n
        assert low - 0.001 * n <= target <= high + 0.001 * n


def test_unique_customer_estimates(spark, sf001):
    got = {r["country"]: (r["total_transactions"], r["unique_customers_estimate"])
           for r in jobs.approx_unique_customers_by_country(spark, sf001).collect()}
    exact = {r[0]: (r[1], r[2]) for r in duck_for(sf001).execute(
        "WITH t AS (SELECT DISTINCT transaction_id, customer_id FROM payment_txns "
        "WHERE lower(trim(status)) = 'completed') "
        "SELECT c.country, count(*), count(DISTINCT t.customer_id) FROM t "
        "JOIN customers c ON t.customer_id = c.customer_id GROUP BY c.country").fetchall()}
    assert got.keys() == exact.keys()
    for country, (rows, distinct) in exact.items():
        assert got[country][0] == rows
        tolerance = 2 if distinct < 40 else 0.05 * distinct
        assert abs(got[country][1] - distinct) <= tolerance


def test_sampled_silhouette_is_close_to_exact(spark, sf001):
    exact = jobs.silhouette_score(spark, sf001).first()["silhouette"]
    sampled = jobs.sampled_silhouette(spark, sf001).first()
    assert 0 < sampled["n_sampled"] < sampled["n_customers"]
    assert abs(sampled["silhouette"] - exact) < 0.05
