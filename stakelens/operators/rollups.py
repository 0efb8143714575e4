"""Grouped rollups shared by several reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.classifiers import EXIT_THRESHOLD_GWEI, REWARD_LIMIT_GWEI


def validator_rollup(withdrawals: DataFrame, *more: Column) -> DataFrame:
    """One row per ``(subject, validator_index)`` of de-duplicated, subject-keyed withdrawals.

    ``withdrawals``: count; ``withdrawn_gwei``: sum; ``rewards_gwei``: sum of amounts under
    1 ETH, 0 if none; ``peak_gwei``: largest amount; ``first_activity`` / ``last_activity``.
    All amounts stay exact gwei. Grouping on the validator as well as the address keeps a
    hot address spread over many tasks; partial aggregation runs before the shuffle.
    ``more`` adds measures.
    """
    amount = F.col("amount")
    return withdrawals.groupBy("subject", "validator_index").agg(
        F.count(F.lit(1)).alias("withdrawals"),
        F.sum(amount).alias("withdrawn_gwei"),
        F.sum(F.when(amount < REWARD_LIMIT_GWEI, amount).otherwise(F.lit(0).cast("long"))).alias(
            "rewards_gwei"
        ),
        F.max(amount).alias("peak_gwei"),
        F.min("block_time").alias("first_activity"),
        F.max("block_time").alias("last_activity"),
        *more,
    )


def reward_rollup(withdrawals: DataFrame) -> DataFrame:
    """:func:`validator_rollup` that also counts and dates each validator's rewards.

    ``reward_events``: withdrawals under 1 ETH; ``first_reward`` / ``last_reward``: NULL if none.
    """
    reward = F.col("amount") < REWARD_LIMIT_GWEI
    at = F.when(reward, F.col("block_time"))
    return validator_rollup(
        withdrawals, F.count(F.when(reward, 1)).alias("reward_events"), F.min(at).alias("first_reward"), F.max(at).alias("last_reward")
    )


def combined_rollups(rollups: DataFrame) -> DataFrame:
    """One rollup from those of disjoint withdrawals: counts and sums add, extremes widen."""
    return rollups.groupBy("subject", "validator_index").agg(
        F.sum("withdrawals").alias("withdrawals"),
        F.sum("withdrawn_gwei").alias("withdrawn_gwei"),
        F.sum("rewards_gwei").alias("rewards_gwei"),
        F.max("peak_gwei").alias("peak_gwei"),
        F.min("first_activity").alias("first_activity"),
        F.max("last_activity").alias("last_activity"),
    )


def period_rollup(df: DataFrame, grain: str, *measures, keys=("subject",), column: str = "block_time", name: str | None = None) -> DataFrame:
    """Measures per key and calendar ``grain`` ("day", "month", "quarter") of ``column``.

    The period is the UTC start of the grain, as a timestamp, in a column named after
    the grain unless ``name`` says otherwise.
    """
    period = F.date_trunc(grain, F.col(column)).alias(name or grain)
    return df.groupBy(*keys, period).agg(*measures)


def net_flow(value: str = "value", inbound: str = "is_in"):
    """Signed value: plus when the subject received it, minus otherwise (self-transfers add)."""
    return F.when(F.col(inbound), F.col(value)).otherwise(-F.col(value))


def exited_flag(peak_col: str = "peak_gwei"):
    """1 when the largest withdrawal reaches the exit threshold, 0 below it, NULL on NULL."""
    peak = F.col(peak_col)
    return F.when(peak >= EXIT_THRESHOLD_GWEI, 1).when(peak < EXIT_THRESHOLD_GWEI, 0)


def active_flag(peak_col: str = "peak_gwei"):
    peak = F.col(peak_col)
    return F.when(peak < EXIT_THRESHOLD_GWEI, 1).when(peak >= EXIT_THRESHOLD_GWEI, 0)
