"""Scoped, de-duplicated inputs shared by the report plans.

Row filters and subject filters run first, so they reach the Parquet scan; the
de-duplicating shuffle on the natural key runs on what is left. Pass
``deduplicated=True`` for tables already cleaned by the load jobs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stakelens.operators.joins import semi_join_subjects
from stakelens.operators.scope import Addresses, address_list, transfer_legs, value_transfers
from stakelens.sources.readers import clean_deposits, clean_transactions, clean_withdrawals


def _scope(df: DataFrame, key: str, addresses: Addresses) -> DataFrame:
    lits = address_list(addresses)
    if lits is not None:
        return df.where(F.col(key).isin(*lits))
    if isinstance(addresses, DataFrame):
        return semi_join_subjects(df, key, addresses)
    return df


def _narrow(df: DataFrame, key: str, columns) -> DataFrame:
    if columns is None:
        return df
    keep = [key] + [c for c in columns if c != key]
    return df.select(*keep)


def deposits_of(
    deposits: DataFrame,
    addresses: Addresses = None,
    deduplicated: bool = False,
    where: Column | None = None,
    columns=None,
) -> DataFrame:
    """Deposits with ``subject`` = ``withdrawal_address``, narrowed to ``columns`` if given."""
    df = deposits if where is None else deposits.where(where)
    df = _scope(df, "withdrawal_address", addresses)
    df = _narrow(df, "deposit_index", None if columns is None else ["withdrawal_address", *columns])
    if not deduplicated:
        df = clean_deposits(df)
    return df.withColumn("subject", F.col("withdrawal_address"))


def withdrawals_of(
    withdrawals: DataFrame,
    addresses: Addresses = None,
    deduplicated: bool = False,
    where: Column | None = None,
    columns=None,
) -> DataFrame:
    """Withdrawals with ``subject`` = ``address``, narrowed to ``columns`` if given."""
    df = withdrawals if where is None else withdrawals.where(where)
    df = _scope(df, "address", addresses)
    df = _narrow(df, "withdrawal_index", None if columns is None else ["address", *columns])
    if not deduplicated:
        df = clean_withdrawals(df)
    return df.withColumn("subject", F.col("address"))


def legs_of(transactions: DataFrame, addresses: Addresses = None, deduplicated: bool = False) -> DataFrame:
    """Value-transfer legs (one per transfer and address at either end).

    For a DataFrame of addresses the legs are exploded first, semi-joined to the
    addresses and de-duplicated on ``(tx_hash, subject)``, so only the watched rows
    are shuffled.
    """
    if isinstance(addresses, DataFrame):
        tx = transactions.where(F.col("success") & (F.col("value") > F.lit(0).cast("decimal(38,0)")))
        legs = transfer_legs(tx.drop("success"), None, deduplicated=True)
        legs = semi_join_subjects(legs, "subject", addresses)
        # Legs of copies are identical rows, so a distinct over them removes repeats.
        return legs if deduplicated else legs.distinct()
    if deduplicated:
        tx = transactions.where(F.col("success") & (F.col("value") > F.lit(0).cast("decimal(38,0)")))
        return transfer_legs(tx, addresses, deduplicated=True)
    return transfer_legs(value_transfers(transactions, addresses), addresses, deduplicated=True)


def transactions_of(transactions: DataFrame, deduplicated: bool = False, where: Column | None = None) -> DataFrame:
    df = transactions if where is None else transactions.where(where)
    return df if deduplicated else clean_transactions(df)


def requested_subjects(spark: SparkSession, addresses: Addresses) -> DataFrame | None:
    """The requested subjects as a one-column DataFrame, or None for every subject."""
    lits = address_list(addresses)
    if lits is not None:
        schema = T.StructType([T.StructField("subject", T.BinaryType())])
        return spark.createDataFrame([(a,) for a in dict.fromkeys(lits)], schema)
    if isinstance(addresses, DataFrame):
        return addresses.select(F.col("address").alias("subject")).distinct()
    return None
