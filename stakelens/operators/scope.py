"""Choosing the rows a report works on: subjects, value transfers, rewards, time ranges."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from typing import Union

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.addresses import address
from stakelens.functions.classifiers import REWARD_LIMIT_GWEI, counterparty_type
from stakelens.functions.numeric import gas_fee_wei, ts_lit
from stakelens.sources.readers import clean_transactions

# One address, several, a DataFrame with an ``address`` column, or None for all.
Addresses = Union[None, str, bytes, Iterable, DataFrame]

SENT = "SENT"
RECEIVED = "RECEIVED"


def address_list(addresses: Addresses) -> list[bytes] | None:
    """Literal addresses as bytes, or None when ``addresses`` is None or a DataFrame."""
    if addresses is None or isinstance(addresses, DataFrame):
        return None
    if isinstance(addresses, (str, bytes)):
        return [address(addresses)]
    return [address(a) for a in addresses]


def subject_filter(c: Column, addresses: Addresses) -> Column | None:
    """A pushable ``isin`` predicate for literal addresses, else None."""
    lits = address_list(addresses)
    if lits is None:
        return None
    return c.isin(*lits)


def value_transfers(transactions: DataFrame, addresses: Addresses = None) -> DataFrame:
    """Successful transactions that moved value, each ``tx_hash`` once.

    With literal addresses, only transactions with one of them at either end; the
    filters run before the de-duplicating shuffle so that they reach the scan.
    """
    tx = transactions.where(F.col("success") & (F.col("value") > F.lit(0).cast("decimal(38,0)")))
    lits = address_list(addresses)
    if lits is not None:
        tx = tx.where(F.col("from_address").isin(*lits) | F.col("to_address").isin(*lits))
    # ``success`` is constant after the filter; leaving it out narrows the shuffle.
    return clean_transactions(tx.drop("success"))


def reward_withdrawals(withdrawals: DataFrame, limit_gwei: int = REWARD_LIMIT_GWEI) -> DataFrame:
    """Withdrawals strictly below ``limit_gwei`` (1 ETH): reward sweeps, not exits."""
    return withdrawals.where(F.col("amount") < F.lit(limit_gwei))


def trailing_days(df: DataFrame, as_of: dt.datetime, days: int, column: str = "block_time") -> DataFrame:
    """Rows from 00:00 UTC ``days`` days before ``as_of`` onward, with no upper bound."""
    start = as_of - dt.timedelta(days=days)
    return df.where(F.col(column) >= ts_lit(start))


def transfer_legs(transactions: DataFrame, addresses: Addresses = None, deduplicated: bool = False) -> DataFrame:
    """Each value transfer once per address at either end.

    A self-transfer gives one leg (subject is both sender and recipient) and a NULL
    recipient gives only the sender's leg. Columns: ``tx_hash, subject, block_time,
    from_address, to_address, value, gas_used, gas_price, is_in, is_out, direction,
    counterparty``. Legs come from one scan with ``explode``; an OR-join of the two
    ends would plan as a nested loop.
    """
    tx = transactions if deduplicated else value_transfers(transactions, addresses)
    lits = address_list(addresses)
    legs = tx.withColumn(
        "subject", F.explode(F.array_distinct(F.array(F.col("from_address"), F.col("to_address"))))
    ).where(F.col("subject").isNotNull())
    if lits is not None:
        legs = legs.where(F.col("subject").isin(*lits))
    elif isinstance(addresses, DataFrame):
        wanted = addresses.select(F.col("address").alias("subject")).distinct()
        legs = legs.join(wanted, "subject", "left_semi")
    is_out = F.col("from_address") == F.col("subject")
    is_in = F.coalesce(F.col("to_address") == F.col("subject"), F.lit(False))
    return (
        legs.withColumn("is_in", is_in)
        .withColumn("is_out", is_out)
        .withColumn("direction", F.when(is_out, F.lit(SENT)).otherwise(F.lit(RECEIVED)))
        .withColumn(
            "counterparty", F.when(is_out, F.col("to_address")).otherwise(F.col("from_address"))
        )
    )


def subject_transfer_legs(transactions: DataFrame, addresses: Addresses = None) -> DataFrame:
    """Transfer legs ready for flow reports, with exact signed value and gas in wei."""
    legs = transfer_legs(transactions, addresses)
    zero = F.lit(0).cast("decimal(38,0)")
    return legs.select(
        "tx_hash",
        "subject",
        "block_time",
        "direction",
        "counterparty",
        "value",
        F.when(F.col("is_in"), F.col("value")).otherwise(-F.col("value")).alias("signed_wei"),
        F.when(F.col("is_out"), gas_fee_wei()).otherwise(zero).alias("gas_wei"),
        counterparty_type("counterparty").alias("counterparty_type"),
    )
