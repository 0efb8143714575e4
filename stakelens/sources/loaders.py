"""Ingest jobs: declared schema, validation with quarantine, de-duplication, atomic write.

Each loader reads the raw table with its declared schema, tags every row with the first
rule it breaks, writes rejected rows with their reason to a quarantine table, keeps one
row per natural key among the valid rows and publishes the clean table. Both outputs
are published as whole versions (see :mod:`stakelens.sources.publish`), so a rerun, or
a run resumed after a stop, yields the same tables and readers never see a partial one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.sources.publish import Published, publish, read_published
from stakelens.sources.readers import dedupe_by_key, read_table
from stakelens.sources.schemas import TABLES

ADDRESS_BYTES = 20
HASH_BYTES = 32


def _rules(name: str) -> list[tuple[Column, str]]:
    """(broken-rule predicate, reason) pairs in the order they are checked."""
    c = F.col
    if name == "deposits":
        amount = c("amount_staked")
        return [
            (c("deposit_index").isNull(), "deposit_index is NULL"),
            (c("block_time").isNull(), "block_time is NULL"),
            (c("withdrawal_address").isNull(), "withdrawal_address is NULL"),
            (c("tx_from").isNull(), "tx_from is NULL"),
            (F.length("withdrawal_address") != ADDRESS_BYTES, "withdrawal_address is not 20 bytes"),
            (F.length("tx_from") != ADDRESS_BYTES, "tx_from is not 20 bytes"),
            (amount.isNotNull() & (F.isnan(amount) | amount.isin(float("inf"), float("-inf"))), "amount_staked is not finite"),
            (amount.isNotNull() & (amount < 0), "amount_staked is negative"),
        ]
    if name == "withdrawals":
        return [
            (c("withdrawal_index").isNull(), "withdrawal_index is NULL"),
            (c("block_time").isNull(), "block_time is NULL"),
            (c("address").isNull(), "address is NULL"),
            (c("validator_index").isNull(), "validator_index is NULL"),
            (c("amount").isNull(), "amount is NULL"),
            (F.length("address") != ADDRESS_BYTES, "address is not 20 bytes"),
            (c("amount") < 0, "amount is negative"),
        ]
    if name == "eth_transactions":
        zero = F.lit(0).cast("decimal(38,0)")
        return [
            (c("tx_hash").isNull(), "tx_hash is NULL"),
            (c("block_time").isNull(), "block_time is NULL"),
            (c("from_address").isNull(), "from_address is NULL"),
            (c("value").isNull(), "value is NULL"),
            (c("gas_used").isNull(), "gas_used is NULL"),
            (c("gas_price").isNull(), "gas_price is NULL"),
            (c("success").isNull(), "success is NULL"),
            (F.length("tx_hash") != HASH_BYTES, "tx_hash is not 32 bytes"),
            (F.length("from_address") != ADDRESS_BYTES, "from_address is not 20 bytes"),
            (c("to_address").isNotNull() & (F.length("to_address") != ADDRESS_BYTES), "to_address is not 20 bytes"),
            (c("value") < zero, "value is negative"),
            (c("gas_used") < 0, "gas_used is negative"),
            (c("gas_price") < zero, "gas_price is negative"),
        ]
    raise ValueError(f"no validation rules for {name}")


def rejection_reason(name: str) -> Column:
    """The first rule a row of table ``name`` breaks, or NULL for a valid row."""
    expr = None
    for broken, reason in _rules(name):
        expr = F.when(broken, F.lit(reason)) if expr is None else expr.when(broken, F.lit(reason))
    return expr


def checked(raw: DataFrame, name: str) -> DataFrame:
    """``raw`` with a ``reject_reason`` column (NULL for valid rows)."""
    return raw.withColumn("reject_reason", rejection_reason(name))


def valid_rows(raw: DataFrame, name: str) -> DataFrame:
    return raw.where(rejection_reason(name).isNull())


def clean_table(raw: DataFrame, name: str) -> DataFrame:
    """Valid rows, one per natural key, values unchanged."""
    _, key = TABLES[name]
    return dedupe_by_key(valid_rows(raw, name), key)


@dataclass(frozen=True)
class LoadResult:
    clean: Published
    quarantine: Published


def load(spark: SparkSession, source: str, name: str, root: str) -> LoadResult:
    """Load table ``name`` from ``source`` into ``{root}/clean/{name}``.

    Rejected rows go to ``{root}/quarantine/{name}`` with their ``reject_reason``.
    """
    raw = read_table(spark, source, name)
    quarantine = publish(checked(raw, name).where(F.col("reject_reason").isNotNull()), root, f"quarantine/{name}")
    clean = publish(clean_table(raw, name), root, f"clean/{name}")
    return LoadResult(clean, quarantine)


def load_and_read(spark: SparkSession, source: str, name: str, root: str) -> DataFrame:
    load(spark, source, name, root)
    return read_published(spark, root, f"clean/{name}")


def data_quality_summary(deposits: DataFrame, withdrawals: DataFrame, transactions: DataFrame) -> DataFrame:
    """Per table: rows read, rejected, repeated deliveries dropped and rows kept.

    One aggregation per table; ``rows_read = rows_rejected + duplicates + rows_kept`` and
    ``rows_kept`` is the row count of the matching clean table.
    """
    parts = []
    for name, df in (("deposits", deposits), ("withdrawals", withdrawals), ("eth_transactions", transactions)):
        _, key = TABLES[name]
        ok = rejection_reason(name).isNull()
        s = df.agg(
            F.count(F.lit(1)).alias("rows_read"),
            F.count(F.when(~ok, 1)).alias("rows_rejected"),
            F.count(F.when(ok, 1)).alias("_valid"),
            F.countDistinct(F.when(ok, F.col(key))).alias("rows_kept"),
        )
        parts.append(
            s.select(
                F.lit(name).alias("table_name"),
                "rows_read",
                "rows_rejected",
                (F.col("_valid") - F.col("rows_kept")).alias("duplicates"),
                "rows_kept",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
