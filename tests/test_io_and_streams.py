"""CSV round trips, base-table writes, the incremental keyed load and the streaming jobs."""

from __future__ import annotations

import datetime as dt

import pytest
from ledgerlens.streaming.daily_revenue import run_daily_revenue
from ledgerlens.streaming.zscore_alerts import run_zscore_alerts, zscore_alerts_batch
from tests.fixtures import feed
from tests.helpers import rows_of


def _row(tid, day, ingested, amount, status="Completed", customer="C1"):
    return (tid, customer, "P1", day, 1, "Card", status, amount, ingested, 0)


def _feed_rows():
    base = dt.datetime(2024, 1, 1, 8)
    rows = []
    for i in range(60):
        ingested = base + dt.timedelta(days=i, hours=i % 5)
        rows.append(_row(f"T{i:04d}", ingested.date(), ingested, 10.0 + (i % 7)))
    rows.append(_row("T9000", dt.date(2023, 12, 1), base + dt.timedelta(days=45), 20.0))  # late arrival
    rows.append(_row("T9001", dt.date(2024, 2, 1), base + dt.timedelta(days=50), 500.0))  # spike
    rows.append(_row("T9002", dt.date(2024, 2, 2), base + dt.timedelta(days=51), 7.0, status=" refunded"))
    return rows + [rows[3], rows[40], rows[-3]]  # redelivered copies


def test_equal_amounts_raise_no_alert(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [_row(f"E{i:03d}", dt.date(2024, 1, 1), start + dt.timedelta(hours=i), 0.1) for i in range(30)]
    rows.append(_row("E999", dt.date(2024, 1, 2), start + dt.timedelta(days=9), 0.3))
    assert rows_of(zscore_alerts_batch(feed(spark, rows), min_history=5)) == []


def test_ids_without_a_number_format_as_null(spark):
    from ledgerlens.operators.prepare import format_ids

    ids = spark.createDataFrame([("C0000000012",), ("GUEST",)], "customer_id string")
    assert [r["formatted_id"] for r in format_ids(ids).orderBy("customer_id").collect()] == ["C00012", None]
