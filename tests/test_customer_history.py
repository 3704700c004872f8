"""Velocity features, related products and the detector's backtest against plain Python; all rows are made up."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from ledgerlens.operators import velocity
from ledgerlens.plans import backtest, related
from ledgerlens.sources.schemas import PAYMENT_TXNS, PRODUCTS
from tests.fixtures import feed

START = dt.datetime(2024, 3, 1, 12, 0)


def arrival(i, customer, at, status="Completed", amount=10.0):
    return (f"T{i:05d}", customer, "P1", at.date(), 1, "Credit Card", status, amount, at, 0)


def activity(rows):
    """Compare every transaction with every other one."""
    rows = list(dict.fromkeys(rows))
    found = {}
    for row in rows:
        if row[1] is None:
            found[row[0]] = (None,) * 6
            continue
        earlier = [r for r in rows if r[1] == row[1] and r[8] < row[8]]
        day = [r for r in earlier if r[8] >= row[8] - dt.timedelta(hours=24)]
        month = [r for r in earlier if r[8] >= row[8] - dt.timedelta(hours=720)]
        amounts = [r[7] for r in month if r[7] is not None]
        mean = sum(amounts) / len(amounts) if amounts else None
        wait = row[8] - max(r[8] for r in earlier) if earlier else None
        found[row[0]] = (len(day), sum((r[6] or "").strip().lower() == "failed" for r in day), len(month), mean,
                         row[7] / mean if mean and row[7] is not None else None,
                         wait and wait // dt.timedelta(seconds=1))
    return found


def velocity_rows():
    rng = random.Random(6)
    rows = []
    for i in range(500):
        at = START + dt.timedelta(minutes=rng.choice([0, 30, 60]) + 60 * rng.randint(0, 1200), microseconds=rng.randint(0, 1))
        rows.append(arrival(i, rng.choice(["C1"] * 6 + ["C2", "C3", None]), at,
                            rng.choice(["Completed", " FAILED", "failed ", None]), rng.choice([None, 0.0, 5.25, 80.5])))
    second = dt.timedelta(microseconds=1)
    rows += [arrival(900, "C9", START, "Failed"), arrival(901, "C9", START, "Failed"),  # one instant
             arrival(902, "C9", START + dt.timedelta(hours=24)), arrival(903, "C9", START + dt.timedelta(hours=24) + second),
             arrival(904, "C9", START + dt.timedelta(hours=720)), arrival(905, "C9", START + dt.timedelta(hours=720) + second),
             arrival(906, "C8", dt.datetime(1969, 12, 31, 23, 59, 59)), arrival(907, "C8", dt.datetime(1970, 1, 1))]
    return rows + rows[:40]  # redelivered


@pytest.mark.parametrize("cell", [velocity.HOUR, 17 * velocity.HOUR, 10**15])
def test_velocity_equals_comparing_all_pairs(spark, cell):
    rows = velocity_rows()
    got = {r[0]: tuple(r[3:]) for r in velocity.velocity_features(feed(spark, rows), cell).collect()}
    want = activity(rows)
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values), key


@pytest.mark.parametrize("cell", [velocity.HOUR, 17 * velocity.HOUR, 10**15])
def test_velocity_is_the_same_for_busy_customers(spark, cell):
    rows = velocity_rows()
    got = {r[0]: tuple(r[3:]) for r in velocity.velocity_features(feed(spark, rows), cell, busy=["C1", "C9"]).collect()}
    want = activity(rows)
    assert got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values), key


def test_an_ordinary_customer_is_brought_together_once(spark, capsys):
    rows = feed(spark, velocity_rows()).select("transaction_id", "customer_id", "ingested_at", "status", "total_amount")
    velocity._together(rows).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_one_busy_customer_is_spread_over_cells(spark):
    rows = [arrival(i, "C1", START + dt.timedelta(minutes=7 * i)) for i in range(2000)]
    instants = (feed(spark, rows).groupBy("customer_id", F.unix_micros("ingested_at").alias("at"))
                .agg(F.count("*").alias("n"), F.lit(0).alias("failed"), F.lit(0).alias("amount"), F.lit(0).alias("amounts")))
    sizes = velocity._time_lines(instants, velocity.HOUR).groupBy("customer_id", "cell").count()
    assert sizes.count() > 200 and sizes.agg(F.max("count")).first()[0] <= 3 * 9


def test_later_arrivals_change_no_velocity(spark):
    rows = [r for r in velocity_rows() if r[8] < START + dt.timedelta(days=20)]
    later = [arrival(5000 + i, "C1", START + dt.timedelta(days=21, minutes=i)) for i in range(50)]
    before = velocity.velocity_features(feed(spark, rows)).collect()
    after = {r[0]: r for r in velocity.velocity_features(feed(spark, rows + later)).collect()}
    assert all(after[r[0]] == r for r in before)


@pytest.mark.parametrize("block", [2, 5, 256])
def test_related_products_equal_comparing_all_baskets(spark, block):
    rng = random.Random(block)
    names = [f"P{i:02d}" for i in range(24)]
    sold = [(p, "Paper", 5.0, "North") for p in names[:22]]  # the last two are unknown
    bought = [("C000", p) for p in names]  # a house account that bought everything
    bought += [(f"C{rng.randint(1, 40):03d}", rng.choice(names[:rng.randint(2, 24)])) for _ in range(300)]
    bought += [(None, "P00"), (None, "P01"), ("C777", None)]
    rows = [(f"T{i}", c, p, START.date(), 1, "Credit Card", " completed" if i % 3 else "Completed", 5.0, START, 0)
            for i, (c, p) in enumerate(bought)]
    rows += [("X1", "C900", "P00", START.date(), 1, "Credit Card", "Failed", 5.0, START, 0)] + rows[:30]
    buyers = {p: {c for c, q in bought if q == p and c} for p in names[:22]}
    want = []
    for p in buyers:
        scored = sorted((-len(buyers[p] & buyers[q]) / len(buyers[p] | buyers[q]), q) for q in buyers
                        if q != p and buyers[p] & buyers[q])
        want += [(p, q, i, len(buyers[p] & buyers[q]), -s) for i, (s, q) in enumerate(scored[:10], 1)]
    got = related.related_products(feed(spark, rows), spark.createDataFrame(sold, PRODUCTS), block=block)
    assert sorted(map(tuple, got.collect())) == sorted(want)


def detector_rows(months):
    rng = random.Random(1)
    rows = []
    for month in range(months):
        for i in range(60):
            day = dt.date(2022 + month // 12, month % 12 + 1, rng.randint(1, 28))
            spike = rng.random() < 0.05
            at = dt.datetime.combine(day, dt.time(12))
            rows.append((f"T{month:02d}{i:03d}", f"C{rng.randint(1, 9)}" if i else None, "P1", day, 40 if spike else rng.randint(1, 5),
                         "Credit Card", "Completed" if i % 9 else "Pending", rng.uniform(900, 2000) if spike else rng.uniform(5, 50),
                         at, int(spike)))
    return rows


def test_baselines_hold_what_was_known_before_each_month(spark):
    rows = detector_rows(5)
    frame = feed(spark, rows).withColumn("month", backtest.month_number("transaction_date"))
    baselines = backtest.running_baselines(frame).collect()
    first = min(r["since"] for r in baselines)
    for month in range(first, first + 7):
        for customer in {r[1] for r in rows if r[1]}:
            earlier = [r[7] for r in rows if r[1] == customer and r[3].year * 12 + r[3].month - 1 < month]
            holding = [b for b in baselines if b["customer_id"] == customer and b["since"] < month <= b["until"]]
            assert len(holding) == bool(earlier)
            if earlier:
                assert holding[0]["customer_txn_count"] == len(earlier)
                assert holding[0]["customer_avg_amount"] == pytest.approx(sum(earlier) / len(earlier))


def test_later_months_never_change_an_earlier_backtest(spark):
    settings = {"n_estimators": 20, "max_samples": 32}  # pools of 640 rows, fewer than the history holds
    rows = detector_rows(16)
    short = backtest.backtest_detector(feed(spark, [r for r in rows if r[0] < "T14"]), **settings).collect()
    whole = backtest.backtest_detector(feed(spark, rows + rows[:50]).repartition(7), **settings).collect()
    assert len(short) == 2 and len(whole) == 4
    assert {tuple(r) for r in short} <= {tuple(r) for r in whole}
    for r in whole:
        month = [x for x in rows if (x[3].year, x[3].month) == (r["year"], r["month"]) and x[6] == "Completed"]
        assert (r["scored"], r["injected"]) == (len(month), sum(x[9] for x in month))
    scored, injected, flagged, caught = (sum(r[c] for r in whole) for c in ("scored", "injected", "flagged", "caught"))
    assert caught / injected > 5 * flagged / scored  # far more than chance would catch


def test_a_backtest_needs_a_year_of_history(spark):
    assert backtest.backtest_detector(feed(spark, detector_rows(3))).count() == 0
    assert backtest.backtest_detector(spark.createDataFrame([], PAYMENT_TXNS)).count() == 0
