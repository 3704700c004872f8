"""Declared schemas of the input and output tables."""

from __future__ import annotations

from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


PAYMENT_TXNS = _schema(
    ("transaction_id", StringType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("transaction_date", DateType()),
    ("quantity", LongType()),
    ("payment_method", StringType()),
    ("status", StringType()),
    ("total_amount", DoubleType()),
    ("ingested_at", TimestampType()),
    ("anomaly_injected", IntegerType()),
)

CUSTOMERS = _schema(
    ("customer_id", StringType()),
    ("country", StringType()),
    ("customer_tier", StringType()),
    ("join_date", DateType()),
)

PRODUCTS = _schema(
    ("product_id", StringType()),
    ("category", StringType()),
    ("unit_price", DoubleType()),
    ("merchant", StringType()),
)

REFUNDS = _schema(
    ("refund_id", StringType()),
    ("original_transaction_id", StringType()),
    ("refund_date", DateType()),
    ("refund_amount", DoubleType()),
    ("ingested_at", TimestampType()),
)

ACCOUNT_CHANGES = _schema(
    ("change_id", LongType()),
    ("customer_id", StringType()),
    ("effective_date", DateType()),
    ("account_type", StringType()),
    ("customer_tier", StringType()),
    ("ingested_at", TimestampType()),
)

SAVED_CARDS = _schema(
    ("saved_card_id", LongType()),
    ("customer_id", StringType()),
    ("card_token", LongType()),
    ("saved_at", TimestampType()),
)

# The analysis table: one row per transaction, canonical status, product
# columns attached and calendar columns derived.
TRANSACTIONS = _schema(
    ("transaction_id", StringType()),
    ("customer_id", StringType()),
    ("product_id", StringType()),
    ("transaction_date", DateType()),
    ("quantity", LongType()),
    ("payment_method", StringType()),
    ("status", StringType()),
    ("unit_price", DoubleType()),
    ("category", StringType()),
    ("merchant", StringType()),
    ("total_amount", DoubleType()),
    ("anomaly_injected", IntegerType()),
    ("year", IntegerType()),
    ("month", IntegerType()),
    ("day_of_week", StringType()),
)

TABLE_SCHEMAS = {
    "payment_txns": PAYMENT_TXNS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "refunds": REFUNDS,
    "account_changes": ACCOUNT_CHANGES,
    "saved_cards": SAVED_CARDS,
    "transactions": TRANSACTIONS,
}
