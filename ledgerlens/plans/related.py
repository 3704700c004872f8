"""Products that the same customers buy, for cross-selling offers.

Two products are as similar as their buyers' sets: customers who bought both,
divided by those who bought either.  Shared buyers are counted from each
customer's basket of distinct products, and the counts are added up before
they are shuffled.  A very large basket is dealt into blocks; every pair of
its blocks is a row of its own that any task can take.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions.sqltext import status_key_sql
from ledgerlens.functions.status import is_completed

BLOCK = 256  # products of a basket that one row compares with as many others


def baskets(txns: DataFrame, products: DataFrame) -> DataFrame:
    """The distinct known products that each customer completed a purchase of, sorted."""
    bought = (txns.where(is_completed() & F.col("customer_id").isNotNull()).select("customer_id", "product_id")
              .distinct().join(products.select("product_id"), "product_id", "left_semi"))
    return bought.groupBy("customer_id").agg(F.array_sort(F.collect_list("product_id")).alias("items"))


def shared_buyers(bought: DataFrame, block: int = BLOCK) -> DataFrame:
    """Customers who bought both ``a`` and ``b``, for every two products that have any; ``a`` sorts first."""
    small = bought.where(F.size("items") <= block).select(F.col("items").alias("left"), F.col("items").alias("right"))

    def part(number: str) -> Column:
        return F.slice("items", F.col(number) * block + 1, F.lit(block))

    blocks = F.sequence(F.lit(0), F.ceil(F.size("items") / block).cast("int") - 1)
    large = (bought.where(F.size("items") > block).withColumn("i", F.explode(blocks))
             .withColumn("j", F.explode(F.filter(blocks, lambda j: j >= F.col("i"))))
             .select("customer_id", "i", "j", part("i").alias("left"), part("j").alias("right"))
             .repartition("customer_id", "i", "j").select("left", "right"))
    return (small.unionAll(large).select(F.explode("left").alias("a"), "right").select("a", F.explode("right").alias("b"))
            .where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared_buyers")))


def related_products(txns: DataFrame, products: DataFrame, n: int = 10, block: int = BLOCK) -> DataFrame:
    """For every product the ``n`` others whose buyers overlap most with its own, ties by product id.

    Each customer counts once however often they bought.  Products that
    share no buyer are never related, so a product may have fewer than ``n``
    rows or none.
    """
    bought = baskets(txns, products)
    buyers = bought.select(F.explode("items").alias("id")).groupBy("id").agg(F.count("*").alias("buyers"))
    pairs = (shared_buyers(bought, block)
             .join(buyers.select(F.col("id").alias("a"), F.col("buyers").alias("buyers_a")), "a")
             .join(buyers.select(F.col("id").alias("b"), F.col("buyers").alias("buyers_b")), "b")
             .withColumn("similarity", F.col("shared_buyers")
                         / (F.col("buyers_a") + F.col("buyers_b") - F.col("shared_buyers"))))
    ways = F.explode(F.array(F.struct(F.col("a").alias("product_id"), F.col("b").alias("related_product_id")),
                             F.struct(F.col("b").alias("product_id"), F.col("a").alias("related_product_id"))))
    best = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "related_product_id")
    return (pairs.select(ways.alias("way"), "shared_buyers", "similarity").select("way.*", "shared_buyers", "similarity")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= n)
            .select("product_id", "related_product_id", "rank", "shared_buyers", "similarity"))


RELATED_PRODUCTS_SQL = f"""
WITH bought AS (
  SELECT DISTINCT customer_id, product_id FROM payment_txns
  WHERE {status_key_sql()} = 'completed' AND customer_id IS NOT NULL
    AND product_id IN (SELECT product_id FROM products)),
buyers AS (SELECT product_id, count(*) AS n FROM bought GROUP BY 1),
pairs AS (
  SELECT a.product_id, b.product_id AS related_product_id, count(*) AS shared_buyers
  FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.product_id <> b.product_id GROUP BY 1, 2),
scored AS (
  SELECT p.*, shared_buyers::DOUBLE / (x.n + y.n - shared_buyers) AS similarity
  FROM pairs p JOIN buyers x ON x.product_id = p.product_id JOIN buyers y ON y.product_id = p.related_product_id),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY similarity DESC, related_product_id)::INT AS rank
  FROM scored)
SELECT product_id, related_product_id, rank, shared_buyers, similarity FROM ranked WHERE rank <= 10
"""
