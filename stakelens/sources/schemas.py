"""Declared schemas of the input tables.

Addresses are 20-byte binary values and transaction hashes 32 bytes. Times are UTC
instants. ``amount_staked`` is in ETH, withdrawal ``amount`` in gwei (10^9 per ETH) and
transaction ``value`` and ``gas_price`` in wei (10^18 per ETH), held as ``decimal(38,0)``
because a 64-bit integer ends at about 9.22 ETH.
"""

from __future__ import annotations

from pyspark.sql import types as T

WEI = T.DecimalType(38, 0)

DEPOSITS = T.StructType(
    [
        T.StructField("deposit_index", T.LongType()),
        T.StructField("block_time", T.TimestampType()),
        T.StructField("withdrawal_address", T.BinaryType()),
        T.StructField("tx_from", T.BinaryType()),
        T.StructField("amount_staked", T.DoubleType()),
        T.StructField("entity", T.StringType()),
        T.StructField("entity_category", T.StringType()),
    ]
)

WITHDRAWALS = T.StructType(
    [
        T.StructField("withdrawal_index", T.LongType()),
        T.StructField("block_time", T.TimestampType()),
        T.StructField("address", T.BinaryType()),
        T.StructField("validator_index", T.LongType()),
        T.StructField("amount", T.LongType()),
    ]
)

TRANSACTIONS = T.StructType(
    [
        T.StructField("tx_hash", T.BinaryType()),
        T.StructField("block_time", T.TimestampType()),
        T.StructField("from_address", T.BinaryType()),
        T.StructField("to_address", T.BinaryType()),
        T.StructField("value", WEI),
        T.StructField("gas_used", T.LongType()),
        T.StructField("gas_price", WEI),
        T.StructField("success", T.BooleanType()),
    ]
)

WATCHLIST = T.StructType(
    [
        T.StructField("address", T.BinaryType()),
        T.StructField("label", T.StringType()),
        T.StructField("added_at", T.TimestampType()),
    ]
)

# Table name -> (schema, natural key). Rows equal in the key are repeated deliveries.
TABLES = {
    "deposits": (DEPOSITS, "deposit_index"),
    "withdrawals": (WITHDRAWALS, "withdrawal_index"),
    "eth_transactions": (TRANSACTIONS, "tx_hash"),
    "watchlist": (WATCHLIST, "address"),
}
