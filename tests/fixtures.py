"""A small hand-built payments data set with known report results.

It holds a customer with no completed purchase, an orphan transaction
(unknown customer and product), tied totals and every status.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from ledgerlens.sources.schemas import CUSTOMERS, PAYMENT_TXNS, PRODUCTS
from ledgerlens.sources.tables import Tables

CUSTOMER_ROWS = [
    ("C00001", "United States", "Gold", dt.date(2022, 1, 5)),
    ("C00002", "Canada", "Silver", dt.date(2022, 3, 1)),
    ("C00003", "Canada", "Bronze", dt.date(2022, 6, 10)),
]

PRODUCT_ROWS = [
    ("P9001", "Audio", 10.0, "North"),
    ("P9002", "Paper", 5.0, "South"),
]


def _t(tid, cust, prod, day, qty, method, status, amount):
    ingested = dt.datetime.combine(day, dt.time(12, 0))
    return (tid, cust, prod, day, qty, method, status, amount, ingested, 0)


TXN_ROWS = [
    _t("T0000001", "C00001", "P9001", dt.date(2023, 1, 2), 1, "Credit Card", "Completed", 10.0),
    _t("T0000002", "C00001", "P9002", dt.date(2023, 1, 3), 4, "Credit Card", "Completed", 20.0),
    _t("T0000003", "C00002", "P9001", dt.date(2024, 1, 1), 3, "Debit Card", "Completed", 30.0),
    _t("T0000004", "C00002", "P9001", dt.date(2024, 1, 2), 1, "Debit Card", "Refunded", 10.0),
    _t("T0000005", "C00003", "P9002", dt.date(2024, 1, 3), 2, "Credit Card", "Failed", 10.0),
    _t("T0000006", "C00003", "P9002", dt.date(2024, 1, 3), 1, "Prepaid Card", "Pending", 5.0),
    _t("T0000007", "C00009", "P9009", dt.date(2024, 1, 5), 1, "Credit Card", "Completed", 40.0),
]


def golden_tables(spark: SparkSession, redelivered: bool = True) -> Tables:
    """The fixture; with ``redelivered`` the first transaction is stored twice."""
    rows = TXN_ROWS + ([TXN_ROWS[0]] if redelivered else [])
    return Tables(spark.createDataFrame(rows, PAYMENT_TXNS), spark.createDataFrame(CUSTOMER_ROWS, CUSTOMERS),
                  spark.createDataFrame(PRODUCT_ROWS, PRODUCTS))


def feed(spark: SparkSession, rows):
    return spark.createDataFrame(rows, PAYMENT_TXNS)
