"""Readers for the base tables.

Tables are stored as Parquet, one ``<name>.parquet`` file or folder per table
under a source folder.  Parquet tables are read with their declared schema
(no footer inference pass); catalog tables are cast to it.  Either way the
columns, their order and their types (dates, timestamps) are fixed, and
column pruning and filter pushdown stay intact.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.sources.schemas import TABLE_SCHEMAS


class Tables(NamedTuple):
    txns: DataFrame
    customers: DataFrame
    products: DataFrame


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the declared columns in order, cast to their declared types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str | None, name: str) -> DataFrame:
    """Scan a whole named table with its declared schema.

    ``source`` is a folder of Parquet tables; with ``None`` the table is
    read from the session catalog instead.  Nothing is filtered, trimmed or
    deduplicated.
    """
    schema = TABLE_SCHEMAS[name]
    if source is None:
        return conform(spark.table(name), schema)
    return spark.read.schema(schema).parquet(table_path(source, name))


def load_tables(spark: SparkSession, source: str | None) -> Tables:
    """The transaction feed and its two dimensions."""
    return Tables(read_table(spark, source, "payment_txns"),
                  read_table(spark, source, "customers"),
                  read_table(spark, source, "products"))


def read_csv(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a headed CSV folder written by ``sinks.write_csv`` with the declared schema."""
    from ledgerlens.sources.sinks import CSV_READ_OPTIONS

    return (spark.read.schema(TABLE_SCHEMAS[name]).options(**CSV_READ_OPTIONS)
            .option("mode", "FAILFAST").csv(path))


def load_csv_tables(spark: SparkSession, folder: str) -> Tables:
    """The feed and its dimensions from headed CSV folders (or files) named after the tables."""
    return Tables(*(read_csv(spark, f"{folder.rstrip('/')}/{name}", name)
                    for name in ("payment_txns", "customers", "products")))
