"""Stored tables kept current by merging batches: the validator rollup and daily deposits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions.numeric import day_start, eth_sum
from stakelens.operators.incremental import IncrementalTable
from stakelens.operators.rollups import combined_rollups, validator_rollup

ROLLUP_KEYS = ["subject", "validator_index"]
DAILY_KEYS = ["subject", "day"]


def validator_rollup_store(spark: SparkSession, root: str) -> IncrementalTable:
    """The per-validator rollup, merged batch by batch without rereading old withdrawals."""
    return IncrementalTable(
        spark,
        root,
        key="withdrawal_index",
        output_keys=ROLLUP_KEYS,
        keys_of=lambda df: df.withColumn("subject", F.col("address")),
        derive=validator_rollup,
        merge=lambda old, delta: combined_rollups(old.unionByName(delta)),
    )


def _daily(df: DataFrame) -> DataFrame:
    return df.groupBy(*DAILY_KEYS).agg(
        F.count(F.lit(1)).alias("deposits"),
        eth_sum("amount_staked").alias("staked_eth"),
        F.countDistinct("tx_from").alias("depositors"),
    )


def daily_deposits_store(spark: SparkSession, root: str) -> IncrementalTable:
    """Daily deposits per subject (unrounded). Distinct depositors are not additive, so
    the days a batch touches are recomputed from the stored deposits."""
    return IncrementalTable(
        spark,
        root,
        key="deposit_index",
        output_keys=DAILY_KEYS,
        keys_of=lambda df: df.withColumn("subject", F.col("withdrawal_address")).withColumn("day", day_start()),
        derive=_daily,
        day_of="block_time",
    )
