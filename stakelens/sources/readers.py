"""Readers for the input tables.

Each reader applies the declared schema, so Parquet scans get pushed filters and pruned
columns. Repeated deliveries are removed with :func:`dedupe`, which callers apply *after*
their row filters: copies are identical rows, so filtering first keeps the result and
lets the filter reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakelens.session import ensure_utc
from stakelens.sources.schemas import TABLES


def table_path(source: str, name: str) -> str:
    """Location of table ``name`` in the folder ``source`` (one Parquet dataset each)."""
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Scan one input table with its declared schema."""
    ensure_utc(spark)
    schema, _ = TABLES[name]
    return spark.read.schema(schema).parquet(table_path(source, name))


def read_deposits(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "deposits")


def read_withdrawals(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "withdrawals")


def read_transactions(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "eth_transactions")


def read_watchlist(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "watchlist")


def dedupe(df: DataFrame, key: str) -> DataFrame:
    """Drop repeated deliveries, given that rows equal in ``key`` are identical copies.

    Planned as a hash aggregate over the columns of ``df`` (which must include ``key``):
    copies that share a partition collapse map-side, then one shuffle spread by the
    natural key whatever the skew of the addresses. Narrow ``df`` to the columns a
    report needs first, since grouping columns cannot be pruned later.
    ``dropDuplicates([key])`` would keep an arbitrary row per key instead, but plans as
    a sort-based aggregate because ``first`` cannot buffer binary columns in a hash map.
    """
    if key not in df.columns:
        raise ValueError(f"{key} must be among the columns to de-duplicate")
    return df.distinct()


def dedupe_by_key(df: DataFrame, key: str) -> DataFrame:
    """Exactly one row per ``key`` even if two deliveries of a key disagree."""
    return df.dropDuplicates([key])


def clean_deposits(deposits: DataFrame) -> DataFrame:
    return dedupe(deposits, "deposit_index")


def clean_withdrawals(withdrawals: DataFrame) -> DataFrame:
    return dedupe(withdrawals, "withdrawal_index")


def clean_transactions(transactions: DataFrame) -> DataFrame:
    return dedupe(transactions, "tx_hash")
