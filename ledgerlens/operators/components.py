"""Connected components of a link table, by alternating large-star and small-star steps.

Each step rewires links towards the smallest id of a neighbourhood, so the
table shrinks to stars in a logarithmic number of steps.  Everything stays
in distributed tables; a vertex with very many neighbours is a skewed join
key, which adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import fresh_folder


def _stored(links: DataFrame) -> DataFrame:
    """Write the links and read them back, so that neither a retry nor the next step repeats earlier steps."""
    path = fresh_folder(links.sparkSession, "links")
    links.write.parquet(path)
    return links.sparkSession.read.schema(links.schema).parquet(path)


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(links: DataFrame) -> DataFrame:
    near = _both_ways(links)
    low = near.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("low"))
    return near.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    low = down.groupBy("a").agg(F.min("b").alias("low"))
    rewired = down.join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return rewired.unionAll(low.withColumnRenamed("low", "b")).where("a != b")


def connected_components(links: DataFrame) -> DataFrame:
    """Columns ``id`` and ``component_id`` (smallest reachable id) for every id in ``links(a, b)``.

    Rows with a null end or with equal ends link nothing.  An empty table
    gives an empty result.
    """
    links = links.select("a", "b").where("a != b")
    before = None
    while True:
        links = _stored(_small_star(_large_star(links)).distinct())
        state = tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if state == before:
            break
        before = state
    return links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), "b")).distinct().select(
        F.col("a").alias("id"), F.col("b").alias("component_id"))
