"""Reports for the addresses of a watchlist, one row per watched address.

Every watched address gets its row, also one with no activity at all: counts are 0 and
sums, means and dates NULL. The inputs are narrowed to the watched addresses with a
semi-join whose address side is broadcast only after its size has been checked.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.plans.overview import overview_measures, present_overview
from stakelens.plans.rewards import present_reward_summary, reward_measures
from stakelens.plans.transfers import flow_measures, present_flow_summary
from stakelens.plans.validators import present_validator_summary, validator_measures, validator_rollup


def _attach(watchlist: DataFrame, measures: DataFrame) -> DataFrame:
    watched = watchlist.select("address", "label")
    return watched.join(measures.withColumnRenamed("subject", "address"), "address", "left")


def watchlist_overview(
    watchlist: DataFrame,
    deposits: DataFrame,
    withdrawals: DataFrame,
    transactions: DataFrame,
    *,
    deduplicated: bool = False,
) -> DataFrame:
    """Lifetime staking overview of each watched address."""
    m = overview_measures(deposits, withdrawals, transactions, watchlist, deduplicated=deduplicated)
    out = _attach(watchlist, m).fillna(0, subset=["deposits", "validators", "withdrawals", "transfers"])
    return present_overview(out, "address", "label")


def watchlist_reward_summary(
    watchlist: DataFrame,
    deposits: DataFrame,
    withdrawals: DataFrame,
    as_of: dt.date | str | None = None,
    *,
    deduplicated: bool = False,
) -> DataFrame:
    """Reward summary and APR rating of each watched address."""
    m = reward_measures(deposits, withdrawals, watchlist, as_of, deduplicated=deduplicated)
    out = _attach(watchlist, m).fillna(0, subset=["reward_events", "earning_validators"])
    return present_reward_summary(out, "address", "label")


def watchlist_validator_summary(watchlist: DataFrame, withdrawals: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Validator summary of each watched address."""
    m = validator_measures(validator_rollup(withdrawals, watchlist, deduplicated=deduplicated))
    out = _attach(watchlist, m).fillna(0, subset=["validators"])
    return present_validator_summary(out, "address", "label")


def watchlist_flow_summary(watchlist: DataFrame, transactions: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Transfer flow summary of each watched address.

    Without transfers, ``transfers`` is 0 and every other column NULL, inbound and
    outbound counts included.
    """
    m = flow_measures(transactions, watchlist, deduplicated=deduplicated)
    out = _attach(watchlist, m).withColumn("transfers", F.coalesce(F.col("transfers"), F.lit(0).cast("long")))
    return present_flow_summary(out, "address", "label")
