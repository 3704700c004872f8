"""Account history, refund reconciliation and payment recovery on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from ledgerlens.plans import accounts, linked, recovery
from ledgerlens.sources.schemas import ACCOUNT_CHANGES, SAVED_CARDS
from tests.fixtures import feed

NOON = dt.datetime(2024, 3, 1, 12, 0)


def day(n: int) -> dt.date:
    return dt.date(2024, 3, n)


def purchase(i, customer="C1", on=1, status="Completed", amount=10.0, method="Card", product="P1"):
    return (f"T{i}", customer, product, day(on), 1, method, status, amount, NOON, 0)


def found(df, *columns):
    return sorted((tuple(r) for r in df.select(*columns).collect()), key=repr)


CHANGES = [
    (1, "C1", day(2), "guest", None, NOON),
    (2, "C1", day(5), "guest", None, NOON),       # nothing new: the period goes on
    (3, "C1", day(8), "ordinary", "Gold", NOON),
    (4, "C1", day(8), None, None, NOON),          # the same day's last word, null in both
    (4, "C1", day(8), None, None, NOON + dt.timedelta(days=3)),  # delivered again
    (5, None, day(1), "guest", None, NOON),
]


def test_history_joins_equal_neighbours_and_keeps_null_states(spark):
    for rows in (CHANGES, CHANGES[::-1]):
        history = accounts.customer_history(spark.createDataFrame(rows, ACCOUNT_CHANGES))
        assert found(history, "customer_id", "valid_from", "valid_to", "account_type", "customer_tier") == [
            ("C1", day(2), day(8), "guest", None), ("C1", day(8), None, None, None)]
    assert accounts.customer_history(spark.createDataFrame([], ACCOUNT_CHANGES)).isEmpty()


def test_purchases_see_only_changes_up_to_their_day(spark):
    txns = feed(spark, [purchase(1, on=1), purchase(2, on=2), purchase(2, on=2), purchase(3, on=7), purchase(4, on=9),
                        purchase(5, customer=None, on=9), purchase(6, customer="C2", on=9)])
    states = accounts.purchase_account_state(txns, spark.createDataFrame(CHANGES, ACCOUNT_CHANGES))
    assert found(states, "transaction_id", "account_type", "state_since") == [
        ("T1", None, None), ("T2", "guest", day(2)), ("T3", "guest", day(5)), ("T4", None, day(8)), ("T5", None, None),
        ("T6", None, None)]


def test_recovery_within_a_week_by_the_same_or_another_method(spark):
    txns = feed(spark, [
        purchase(1, on=1, status="Failed"), purchase(2, on=8),                                       # on the last day
        purchase(3, on=1, status="Failed", product="P2"), purchase(4, on=9, product="P2"),           # a day late
        purchase(5, on=5, status="Failed", method=None, product="P3"), purchase(6, on=5, product="P3"),
        purchase(7, on=5, status="Failed", method=None, product="P4"), purchase(8, on=6, method=None, product="P4"),
        purchase(9, on=5, status="Failed", customer=None), purchase(10, on=5, customer=None)])
    result = recovery.failed_payment_recovery(txns)
    assert found(result, "payment_method", "failed_count", "recovered_count", "switched_count", "lost_amount") == [
        ("Card", 3, 1, 0, 20.0), (None, 2, 2, 1, 0.0)]


def test_accounts_are_linked_along_chains_of_cards(spark):
    chain = [(f"C{i:02d}", card) for i in range(20) for card in (i, i + 1)]  # each account shares a card with the next
    saved = [*chain, ("C05", 5), ("D1", 100), ("D2", None), ("D3", None), (None, 100), ("E1", 200), ("E2", 200)]
    cards = spark.createDataFrame([(i, *row, NOON) for i, row in enumerate(saved)], SAVED_CARDS)
    txns = feed(spark, [purchase(1, "C03"), purchase(1, "C03"), purchase(2, "C19", status="failed "), purchase(3, "D1")])
    rows = found(linked.linked_accounts(cards, txns), "*")
    assert rows == [*((f"C{i:02d}", "C00", 20, 19, 2, 1, 10.0) for i in range(20)),
                    ("E1", "E1", 2, 1, 0, 0, 0.0), ("E2", "E1", 2, 1, 0, 0, 0.0)]
