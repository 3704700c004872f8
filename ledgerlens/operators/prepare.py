"""Preparation of the raw transaction feed.

The feed redelivers some transactions: every copy of a transaction_id is
identical in every column.  Hence one row per transaction is the distinct
set over any projection that contains transaction_id, and any filter on the
row's own values may run before that distinct.  Jobs therefore filter and
project first and deduplicate last, so the dedup shuffle carries only the
columns a job needs and the partial (map-side) distinct removes most copies
before the exchange.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import round_half_even_binary, seeded_bits, seeded_unit
from ledgerlens.functions.sqltext import (canonical_status_sql, completed_sql, rint_sql, seeded_bits_sql,
                                          status_key_sql)
from ledgerlens.functions.status import canonical_status, is_completed, status_key
from ledgerlens.operators.joins import bounded_broadcast, salted_join
from ledgerlens.operators.orderstats import at_or_before, cut_at_rank
from ledgerlens.sources.schemas import TRANSACTIONS

PRICE_FLOOR = 1.99
PRICE_CAP = 999.99


def unique_transactions(txns: DataFrame, *columns: str) -> DataFrame:
    """One row per transaction_id, carrying ``columns`` (all columns if none)."""
    cols = list(columns) if columns else [c for c in txns.columns if c != "transaction_id"]
    return txns.select("transaction_id", *[c for c in cols if c != "transaction_id"]).distinct()


def completed_transactions(txns: DataFrame, *columns: str) -> DataFrame:
    """One row per completed transaction (status matched after trim and case folding)."""
    return unique_transactions(txns.where(is_completed("status")), *columns)


def dedupe_transactions(txns: DataFrame) -> DataFrame:
    """One row per transaction_id with its stored values and ``copies``, the stored row count."""
    others = [c for c in txns.columns if c != "transaction_id"]
    return (txns.groupBy("transaction_id")
            .agg(*[F.any_value(c).alias(c) for c in others], F.count(F.lit(1)).alias("copies"))
            .select("transaction_id", *others, "copies"))


def clip_prices(products: DataFrame, lo: float = PRICE_FLOOR, hi: float = PRICE_CAP) -> DataFrame:
    """Round list prices half to even to cents, then clamp to [lo, hi]; null stays null."""
    price = round_half_even_binary(F.col("unit_price"), 2)
    clamped = F.when(price < F.lit(lo), F.lit(lo)).when(price > F.lit(hi), F.lit(hi)).otherwise(price)
    return products.withColumn("unit_price", clamped)


def product_lookup(products: DataFrame) -> DataFrame:
    """Clamped price, category and merchant per product, broadcast when small."""
    return bounded_broadcast(clip_prices(products).select("product_id", "unit_price", "category", "merchant"))


def enrich_transactions(txns: DataFrame, products: DataFrame) -> DataFrame:
    """Every feed row with its product's clamped price, category, merchant and list amount."""
    joined = txns.join(product_lookup(products), "product_id", "left")
    list_amount = round_half_even_binary(F.col("quantity") * F.col("unit_price"), 2)
    return joined.select("transaction_id", "customer_id", "product_id", "transaction_date", "quantity",
                         "payment_method", "status", "total_amount", "unit_price", "category",
                         "merchant", list_amount.alias("list_amount"))


def weekday_name(date: Column) -> Column:
    """Full English weekday name, 'Monday' to 'Sunday'."""
    return F.date_format(date, "EEEE")


def add_calendar(tx: DataFrame, date_col: str = "transaction_date") -> DataFrame:
    """Add ``year``, ``month`` and ``day_of_week`` derived from the business date."""
    date = F.col(date_col)
    return (tx.withColumn("year", F.year(date).cast("int"))
            .withColumn("month", F.month(date).cast("int"))
            .withColumn("day_of_week", weekday_name(date)))


def prepare_transactions(txns: DataFrame, products: DataFrame) -> DataFrame:
    """The analysis table: one row per transaction, canonical status, product and calendar columns."""
    tx = unique_transactions(txns.drop("ingested_at")).withColumn("status", canonical_status("status"))
    joined = tx.join(product_lookup(products), "product_id", "left")
    return add_calendar(joined).select(*TRANSACTIONS.fieldNames())


def format_ids(customers: DataFrame, prefix: str = "C", width: int = 5,
               id_col: str = "customer_id") -> DataFrame:
    """Prefix plus the id's number zero-padded to ``width`` digits, never truncated; null for an id without one."""
    number = F.substring(F.col(id_col), 2, 1 << 20).try_cast("bigint")
    formatted = F.concat(F.lit(prefix), F.format_string(f"%0{width}d", number))
    return customers.select(id_col, F.when(number.isNull(), None).otherwise(formatted).alias("formatted_id"))


# ---------------------------------------------------------------- injection

def _pick_order(tx: DataFrame, seed: int) -> DataFrame:
    return tx.withColumn("_pick", seeded_bits(seed, "pick", F.col("transaction_id")))


def _pick_cuts(tx: DataFrame, rate: float, extra_ranks: int = 0):
    """Cuts of the pick order at ranks m, floor(m / 2) and floor(m / 2) + extra_ranks."""
    n = tx.count()
    m = int(math.floor(n * rate))
    half = m // 2

    def cut(rank):
        return cut_at_rank(tx, "_pick", "transaction_id", rank) if rank >= 1 else None

    return m, half, cut(m), cut(half), cut(min(half + extra_ranks, m)) if extra_ranks else None


def inject_value_spikes(txns: DataFrame, rate: float = 0.03, seed: int = 42) -> DataFrame:
    """Plant labelled value spikes in exactly floor(n * rate) / 2 transactions.

    Transactions are ordered by a seeded hash of their id (ties by id), so
    the pick does not depend on partitioning.  The first floor(m / 2) of the
    m picked rows get amount x U[8, 20) and quantity x {5..14}; the label is
    1 on them and 0 elsewhere.
    """
    tx = _pick_order(unique_transactions(txns, "quantity", "total_amount"), seed).persist()
    _, _, cut_m, cut_half, _ = _pick_cuts(tx, rate)
    picked = at_or_before(cut_m, "_pick", "transaction_id")
    spiked = at_or_before(cut_half, "_pick", "transaction_id")
    amount_factor = F.lit(8.0) + F.lit(12.0) * seeded_unit(seed, "amount", F.col("transaction_id"))
    quantity_factor = F.lit(5) + F.pmod(seeded_bits(seed, "quantity", F.col("transaction_id")), F.lit(10))
    return tx.select(
        "transaction_id",
        F.when(spiked, F.col("quantity") * quantity_factor).otherwise(F.col("quantity")).alias("quantity"),
        F.when(spiked, F.col("total_amount") * amount_factor).otherwise(F.col("total_amount")).alias("total_amount"),
        spiked.cast("int").alias("anomaly_injected"),
        picked.alias("picked"))


def inject_rapid_repeats(txns: DataFrame, rate: float = 0.03, rows: int = 20, seed: int = 42) -> DataFrame:
    """Move every purchase of a few picked customers onto one date (unlabelled bursts).

    Takes the second half of the value-spike pick, in pick order, and the
    distinct customers of its first ``rows`` rows; all their transactions get
    the date of the transaction with the smallest id in the table.
    """
    tx = _pick_order(unique_transactions(txns, "customer_id", "transaction_date"), seed).persist()
    m, half, _, cut_half, cut_end = _pick_cuts(tx, rate, extra_ranks=rows)
    window = ~at_or_before(cut_half, "_pick", "transaction_id") & at_or_before(cut_end, "_pick", "transaction_id")
    # At most ``rows`` customers: a bounded broadcast.
    taken = (tx.where(window & F.col("customer_id").isNotNull()).select("customer_id").distinct()
             .withColumn("moved", F.lit(True)))
    first_date = tx.agg(F.min_by("transaction_date", "transaction_id").alias("_first_date"))
    out = (tx.join(F.broadcast(taken), "customer_id", "left").crossJoin(F.broadcast(first_date))
           .withColumn("moved", F.coalesce(F.col("moved"), F.lit(False))))
    return out.select("transaction_id", "customer_id",
                      F.when(F.col("moved"), F.col("_first_date")).otherwise(F.col("transaction_date"))
                      .alias("transaction_date"), "moved")


# ---------------------------------------------------------------- checks

def quarantine_invalid_transactions(txns: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Transactions failing a basic check, each with the first reason it fails."""
    tx = unique_transactions(txns, "customer_id", "product_id", "status", "payment_method",
                             "quantity", "total_amount")
    known_customers = customers.select("customer_id").withColumn("_known_customer", F.lit(True))
    known_products = bounded_broadcast(products.select("product_id").withColumn("_known_product", F.lit(True)))
    checked = salted_join(tx, known_customers, "customer_id", "left").join(known_products, "product_id", "left")
    reason = (F.when(F.col("customer_id").isNull(), "missing_customer")
              .when(F.col("_known_customer").isNull(), "unknown_customer")
              .when(F.col("product_id").isNull(), "missing_product")
              .when(F.col("_known_product").isNull(), "unknown_product")
              .when(~F.coalesce(status_key("status").isin("completed", "refunded", "failed", "pending"),
                                F.lit(False)), "bad_status")
              .when(F.col("payment_method").isNull(), "missing_method")
              .when(F.col("quantity").isNull() | (F.col("quantity") < 1), "bad_quantity")
              .when(F.col("total_amount").isNull() | (F.col("total_amount") < 0), "bad_amount"))
    return checked.select("transaction_id", reason.alias("reason")).where(F.col("reason").isNotNull())


def dataset_summary(txns: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """One row of counts: transactions, completed, customers, products, injected, repeated rows."""
    per_id = unique_transactions(txns, "status", "anomaly_injected").agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(is_completed("status"), 1)).alias("completed"),
        F.count(F.when(F.col("anomaly_injected") == 1, 1)).alias("injected"))
    stored = txns.agg(F.count(F.lit(1)).alias("_rows"))
    n_customers = customers.agg(F.count(F.lit(1)).alias("customers"))
    n_products = products.agg(F.count(F.lit(1)).alias("products"))
    # Every input here is a one-row aggregate, so the cross joins are 1 x 1.
    out = per_id.crossJoin(stored).crossJoin(n_customers).crossJoin(n_products)
    return out.select(
        F.col("transactions").cast("bigint"), F.col("completed").cast("bigint"),
        F.col("customers").cast("bigint"), F.col("products").cast("bigint"),
        F.col("injected").cast("bigint"), (F.col("_rows") - F.col("transactions")).cast("bigint").alias("repeated_rows"))


def column_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows of the table, nulls and distinct values, counted exactly in one pass."""
    counts = [F.struct(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"),
                       F.col("rows").alias("row_count"), (F.col("rows") - F.col(f"c{i}_known")).alias("null_count"),
                       F.col(f"c{i}_distinct").alias("distinct_count")) for i, c in enumerate(df.columns)]
    totals = df.agg(F.count(F.lit(1)).alias("rows"), *[
        f(c).alias(f"c{i}_{kind}") for i, c in enumerate(df.columns)
        for kind, f in (("known", F.count), ("distinct", F.count_distinct))])
    return totals.select(F.explode(F.array(*counts)).alias("p")).select("p.*")



# ------------------------------------------------------------ reference SQL

_CLIPPED_PRODUCTS_SQL = f"""SELECT product_id, category,
         CASE WHEN {rint_sql("unit_price")} < 1.99 THEN 1.99 WHEN {rint_sql("unit_price")} > 999.99 THEN 999.99
              ELSE {rint_sql("unit_price")} END AS unit_price, merchant
  FROM products"""

DEDUPE_TRANSACTIONS_SQL = """
SELECT transaction_id, customer_id, product_id, transaction_date, quantity, payment_method, status, total_amount,
       ingested_at, anomaly_injected, count(*)::BIGINT AS copies
FROM payment_txns
GROUP BY ALL
"""

CLIP_PRICES_SQL = f"""
{_CLIPPED_PRODUCTS_SQL}
"""

ENRICH_TRANSACTIONS_SQL = f"""
WITH p AS ({_CLIPPED_PRODUCTS_SQL})
SELECT t.transaction_id, t.customer_id, t.product_id, t.transaction_date, t.quantity, t.payment_method, t.status,
       t.total_amount, p.unit_price, p.category, p.merchant, {rint_sql("t.quantity * p.unit_price")} AS list_amount
FROM payment_txns t LEFT JOIN p ON t.product_id = p.product_id
"""

ADD_CALENDAR_SQL = """
SELECT DISTINCT transaction_id, transaction_date, year(transaction_date)::INTEGER AS year,
       month(transaction_date)::INTEGER AS month, dayname(transaction_date) AS day_of_week
FROM payment_txns
"""

PREPARE_TRANSACTIONS_SQL = f"""
WITH p AS ({_CLIPPED_PRODUCTS_SQL}),
t AS (SELECT DISTINCT transaction_id, customer_id, product_id, transaction_date, quantity, payment_method, status,
             total_amount, anomaly_injected FROM payment_txns)
SELECT t.transaction_id, t.customer_id, t.product_id, t.transaction_date, t.quantity, t.payment_method,
       {canonical_status_sql("t.status")} AS status, p.unit_price, p.category, p.merchant, t.total_amount,
       t.anomaly_injected, year(t.transaction_date)::INTEGER AS year, month(t.transaction_date)::INTEGER AS month,
       dayname(t.transaction_date) AS day_of_week
FROM t LEFT JOIN p ON t.product_id = p.product_id
"""

FORMAT_IDS_SQL = """
SELECT customer_id, 'C' || lpad(n::VARCHAR, greatest(5, length(n::VARCHAR))::INTEGER, '0') AS formatted_id
FROM (SELECT customer_id, TRY_CAST(substr(customer_id, 2) AS BIGINT) AS n FROM customers)
"""

_PICK_SQL = f"""t AS (SELECT DISTINCT transaction_id, customer_id, transaction_date, quantity, total_amount FROM payment_txns),
r AS (SELECT *, row_number() OVER (ORDER BY {seeded_bits_sql(42, "pick", "transaction_id")}, transaction_id) AS rk,
             count(*) OVER () AS n FROM t),
k AS (SELECT *, floor(n * 0.03)::BIGINT AS m, (floor(n * 0.03)::BIGINT // 2) AS half FROM r)"""

INJECT_VALUE_SPIKES_SQL = f"""
WITH {_PICK_SQL}
SELECT transaction_id,
       CASE WHEN rk <= half THEN quantity * (5 + {seeded_bits_sql(42, "quantity", "transaction_id")} % 10)
            ELSE quantity END AS quantity,
       CASE WHEN rk <= half THEN total_amount * (8.0 + 12.0 * ({seeded_bits_sql(42, "amount", "transaction_id")}::DOUBLE
                                                               / 4503599627370496.0))
            ELSE total_amount END AS total_amount,
       CASE WHEN rk <= half THEN 1 ELSE 0 END::INTEGER AS anomaly_injected,
       rk <= m AS picked
FROM k
"""

INJECT_RAPID_REPEATS_SQL = f"""
WITH {_PICK_SQL},
taken AS (SELECT DISTINCT customer_id FROM k WHERE rk > half AND rk <= least(half + 20, m) AND customer_id IS NOT NULL),
first_date AS (SELECT arg_min(transaction_date, transaction_id) AS d FROM t)
SELECT k.transaction_id, k.customer_id,
       CASE WHEN taken.customer_id IS NOT NULL THEN first_date.d ELSE k.transaction_date END AS transaction_date,
       taken.customer_id IS NOT NULL AS moved
FROM k CROSS JOIN first_date LEFT JOIN taken ON k.customer_id = taken.customer_id
"""

QUARANTINE_INVALID_TRANSACTIONS_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, customer_id, product_id, status, payment_method, quantity, total_amount
           FROM payment_txns),
r AS (
  SELECT t.transaction_id,
         CASE WHEN t.customer_id IS NULL THEN 'missing_customer'
              WHEN c.customer_id IS NULL THEN 'unknown_customer'
              WHEN t.product_id IS NULL THEN 'missing_product'
              WHEN p.product_id IS NULL THEN 'unknown_product'
              WHEN coalesce({status_key_sql("t.status")} NOT IN ('completed', 'refunded', 'failed', 'pending'), TRUE)
                THEN 'bad_status'
              WHEN t.payment_method IS NULL THEN 'missing_method'
              WHEN t.quantity IS NULL OR t.quantity < 1 THEN 'bad_quantity'
              WHEN t.total_amount IS NULL OR t.total_amount < 0 THEN 'bad_amount' END AS reason
  FROM t LEFT JOIN customers c ON t.customer_id = c.customer_id LEFT JOIN products p ON t.product_id = p.product_id)
SELECT transaction_id, reason FROM r WHERE reason IS NOT NULL
"""

DATASET_SUMMARY_SQL = f"""
WITH t AS (SELECT DISTINCT transaction_id, status, anomaly_injected FROM payment_txns)
SELECT (SELECT count(*) FROM t)::BIGINT AS transactions,
       (SELECT count(*) FROM t WHERE {completed_sql()})::BIGINT AS completed,
       (SELECT count(*) FROM customers)::BIGINT AS customers,
       (SELECT count(*) FROM products)::BIGINT AS products,
       (SELECT count(*) FROM t WHERE anomaly_injected = 1)::BIGINT AS injected,
       ((SELECT count(*) FROM payment_txns) - (SELECT count(*) FROM t))::BIGINT AS repeated_rows
"""

READ_TABLE_SQL = """
SELECT transaction_id, customer_id, product_id, transaction_date, quantity, payment_method, status, total_amount,
       ingested_at, anomaly_injected FROM payment_txns
"""
