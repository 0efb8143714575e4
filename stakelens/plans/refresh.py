"""Recompute the fourteen dashboard reports for every address and publish each one.

The three inputs are de-duplicated once and written to the work folder; all reports
read those copies, which cuts the lineage and saves a de-duplicating shuffle per report.
Withdrawals are also added up by validator once, and transfers by address: eight reports
read these fewer rows instead.
Each report is then published as a whole new version of the table of its name, so a
reader sees either the previous or the new version, and a rerun after a stop rewrites
the same rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from stakelens.operators.rollups import reward_rollup
from stakelens.plans import deposits as dep
from stakelens.plans import overview as ov
from stakelens.plans import rewards as rew
from stakelens.plans import transfers as tr
from stakelens.plans import validators as val
from stakelens.plans._inputs import withdrawals_of
from stakelens.session import new_run_id
from stakelens.sources.publish import publish
from stakelens.sources.readers import clean_deposits, clean_transactions, clean_withdrawals

REPORTS = (
    "staking_overview",
    "daily_deposits",
    "monthly_deposit_growth",
    "reward_summary",
    "daily_rewards",
    "flow_summary",
    "monthly_flows",
    "top_counterparties",
    "transfer_size_distribution",
    "validator_summary",
    "staking_services",
    "validator_status_breakdown",
    "top_validators",
    "validator_cohorts",
)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def build_reports(
    d: DataFrame, w: DataFrame, t: DataFrame, root: str, as_of: dt.date | str | None = None, rank_col: str | None = None
) -> dict[str, DataFrame]:
    """The fourteen reports over de-duplicated inputs, by table name.

    What several reports share is stored under ``root``. With ``rank_col`` the two top lists
    also tell each row's rank, in a column of that name.
    """
    kw = {"deduplicated": True}
    stage = f"{root.rstrip('/')}/refresh-totals/{new_run_id()}"
    rollup = _stored(reward_rollup(withdrawals_of(w, **kw)), f"{stage}/validators")
    flows = _stored(tr.flow_measures(t, **kw), f"{stage}/flows")
    by_validator = {"rollup": rollup, **kw}
    return {
        "staking_overview": ov.staking_overview(d, w, t, flows=flows, **by_validator),
        "daily_deposits": dep.daily_deposits(d, **kw),
        "monthly_deposit_growth": dep.monthly_deposit_growth(d, **kw),
        "reward_summary": rew.reward_summary(d, w, None, as_of, **by_validator),
        "daily_rewards": rew.daily_rewards(w, None, as_of, **kw),
        "flow_summary": tr.flow_summary(t, flows=flows, **kw),
        "monthly_flows": tr.monthly_flows(t, **kw),
        "top_counterparties": tr.top_counterparties(t, rank_col=rank_col, **kw),
        "transfer_size_distribution": tr.transfer_size_distribution(t, **kw),
        "validator_summary": val.validator_summary(w, **by_validator),
        "staking_services": dep.staking_services(d, **kw),
        "validator_status_breakdown": val.validator_status_breakdown(w, **by_validator),
        "top_validators": val.top_validators(w, rank_col=rank_col, **by_validator),
        "validator_cohorts": val.validator_cohorts(w, **by_validator),
    }


def stage_inputs(deposits: DataFrame, withdrawals: DataFrame, transactions: DataFrame, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The three inputs without repeated deliveries, written once for all reports."""
    stage = f"{root.rstrip('/')}/refresh-inputs/{new_run_id()}"
    staged = []
    # Rows of one validator or one pair of addresses lie together, so that tasks add them up
    # before a shuffle. Copies are equal in these columns too. Deposits stay spread by all
    # columns, as a staking pool can send a large part of them to one address.
    for name, df in (
        ("deposits", clean_deposits(deposits)),
        ("withdrawals", clean_withdrawals(withdrawals.repartition("address", "validator_index"))),
        ("eth_transactions", clean_transactions(transactions.repartition("from_address", "to_address"))),
    ):
        staged.append(_stored(df, f"{stage}/{name}"))
    return tuple(staged)


def refresh_report_tables(
    deposits: DataFrame,
    withdrawals: DataFrame,
    transactions: DataFrame,
    root: str,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """Publish the fourteen reports under ``{root}/reports/{name}``; one row per report."""
    spark: SparkSession = deposits.sparkSession
    reports = build_reports(*stage_inputs(deposits, withdrawals, transactions, root), root, as_of)
    written = [(name, publish(reports[name], root, f"reports/{name}").rows) for name in REPORTS]
    schema = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])
    return spark.createDataFrame(written, schema)
