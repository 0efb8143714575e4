"""Entry points: each reads a folder of input tables and returns one report.

Every function takes ``(spark, source)``, where ``source`` is a folder holding
``deposits.parquet``, ``withdrawals.parquet``, ``eth_transactions.parquet`` and
``watchlist.parquet``, and returns a lazy DataFrame over every address at once. Reports
that depend on a date use the default ``as_of`` (2026-07-01, the end of the ledger).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stakelens.operators.scope import subject_transfer_legs as _legs
from stakelens.plans import approx as apx
from stakelens.plans import clusters as cl
from stakelens.plans import counterparties as cp
from stakelens.plans import deposits as dep
from stakelens.plans import exits as ex
from stakelens.plans import exposure as xp
from stakelens.plans import forecast as fc
from stakelens.plans import laggards as lg
from stakelens.plans import labels as lb
from stakelens.plans import ledger as ld
from stakelens.plans import lots as lt
from stakelens.plans import origins as og
from stakelens.plans import overview as ov
from stakelens.plans import periods as per
from stakelens.plans import rewards as rew
from stakelens.plans import services as svc
from stakelens.plans import shifts as sh
from stakelens.plans import transfers as tr
from stakelens.plans import validators as val
from stakelens.plans import watchlist as wl
from stakelens.plans.presentation import watchlist_dashboard as _dashboard
from stakelens.plans.refresh import refresh_report_tables as _refresh
from stakelens.session import new_run_id, work_root
from stakelens.sources import loaders
from stakelens.sources.readers import read_deposits, read_transactions, read_watchlist, read_withdrawals


def output_root(spark: SparkSession) -> str:
    """Where jobs that write tables keep them: below the session's checkpoint folder."""
    return f"{work_root(spark)}/stakelens"


# Ingest.
def load_deposits(spark: SparkSession, source: str) -> DataFrame:
    return loaders.load_and_read(spark, source, "deposits", output_root(spark))


def load_withdrawals(spark: SparkSession, source: str) -> DataFrame:
    return loaders.load_and_read(spark, source, "withdrawals", output_root(spark))


def load_transactions(spark: SparkSession, source: str) -> DataFrame:
    return loaders.load_and_read(spark, source, "eth_transactions", output_root(spark))


def data_quality_summary(spark: SparkSession, source: str) -> DataFrame:
    return loaders.data_quality_summary(
        read_deposits(spark, source), read_withdrawals(spark, source), read_transactions(spark, source)
    )


def refresh_report_tables(spark: SparkSession, source: str) -> DataFrame:
    return _refresh(
        read_deposits(spark, source), read_withdrawals(spark, source), read_transactions(spark, source), output_root(spark)
    )


# Deposit reports.
def daily_deposits(spark: SparkSession, source: str) -> DataFrame:
    return dep.daily_deposits(read_deposits(spark, source))


def monthly_deposit_growth(spark: SparkSession, source: str) -> DataFrame:
    return dep.monthly_deposit_growth(read_deposits(spark, source))


def calendar_month_growth(spark: SparkSession, source: str) -> DataFrame:
    return dep.calendar_month_growth(read_deposits(spark, source))


def staking_services(spark: SparkSession, source: str) -> DataFrame:
    return dep.staking_services(read_deposits(spark, source))


def network_daily_deposits(spark: SparkSession, source: str) -> DataFrame:
    return dep.network_daily_deposits(read_deposits(spark, source))


def network_staking_services(spark: SparkSession, source: str) -> DataFrame:
    return dep.network_staking_services(read_deposits(spark, source))


def entity_monthly_share(spark: SparkSession, source: str) -> DataFrame:
    return dep.entity_monthly_share(read_deposits(spark, source))


def top_depositors(spark: SparkSession, source: str) -> DataFrame:
    return dep.top_depositors(read_deposits(spark, source))


# Reward reports.
def reward_summary(spark: SparkSession, source: str) -> DataFrame:
    return rew.reward_summary(read_deposits(spark, source), read_withdrawals(spark, source))


def daily_rewards(spark: SparkSession, source: str) -> DataFrame:
    return rew.daily_rewards(read_withdrawals(spark, source))


def monthly_rewards(spark: SparkSession, source: str) -> DataFrame:
    return rew.monthly_rewards(read_withdrawals(spark, source))


def calendar_moving_rewards(spark: SparkSession, source: str) -> DataFrame:
    return rew.calendar_moving_rewards(read_withdrawals(spark, source))


def network_daily_rewards(spark: SparkSession, source: str) -> DataFrame:
    return rew.network_daily_rewards(read_withdrawals(spark, source))


def monthly_apr_history(spark: SparkSession, source: str) -> DataFrame:
    return rew.monthly_apr_history(read_deposits(spark, source), read_withdrawals(spark, source))


def apr_rating_distribution(spark: SparkSession, source: str) -> DataFrame:
    return rew.apr_rating_distribution(read_deposits(spark, source), read_withdrawals(spark, source))


def top_subjects_by_apr(spark: SparkSession, source: str) -> DataFrame:
    return rew.top_subjects_by_apr(read_deposits(spark, source), read_withdrawals(spark, source))


def network_reward_rate(spark: SparkSession, source: str) -> DataFrame:
    return val.network_reward_rate(read_withdrawals(spark, source))


def activation_latency(spark: SparkSession, source: str) -> DataFrame:
    return rew.activation_latency(read_deposits(spark, source), read_withdrawals(spark, source))


def service_reward_yield(spark: SparkSession, source: str) -> DataFrame:
    return svc.service_reward_yield(read_deposits(spark, source), read_withdrawals(spark, source))


def service_concentration(spark: SparkSession, source: str) -> DataFrame:
    return svc.service_concentration(read_deposits(spark, source))


# Validator reports.
def validator_rollup(spark: SparkSession, source: str) -> DataFrame:
    return val.validator_rollup(read_withdrawals(spark, source))


def validator_summary(spark: SparkSession, source: str) -> DataFrame:
    return val.validator_summary(read_withdrawals(spark, source))


def validator_status_breakdown(spark: SparkSession, source: str) -> DataFrame:
    return val.validator_status_breakdown(read_withdrawals(spark, source))


def top_validators(spark: SparkSession, source: str) -> DataFrame:
    return val.top_validators(read_withdrawals(spark, source))


def validator_cohorts(spark: SparkSession, source: str) -> DataFrame:
    return val.validator_cohorts(read_withdrawals(spark, source))


def validator_lifecycle(spark: SparkSession, source: str) -> DataFrame:
    return val.validator_lifecycle(read_withdrawals(spark, source))


def reward_gaps(spark: SparkSession, source: str) -> DataFrame:
    return val.reward_gaps(read_withdrawals(spark, source))


def idle_validators(spark: SparkSession, source: str) -> DataFrame:
    return val.idle_validators(read_withdrawals(spark, source))


def network_top_validators(spark: SparkSession, source: str) -> DataFrame:
    return val.network_top_validators(read_withdrawals(spark, source))


def network_validator_cohorts(spark: SparkSession, source: str) -> DataFrame:
    return val.network_validator_cohorts(read_withdrawals(spark, source))


def network_monthly_exits(spark: SparkSession, source: str) -> DataFrame:
    return val.network_monthly_exits(read_withdrawals(spark, source))


def monthly_active_validators(spark: SparkSession, source: str) -> DataFrame:
    return val.monthly_active_validators(read_withdrawals(spark, source))


def validator_exit_latency(spark: SparkSession, source: str) -> DataFrame:
    return val.validator_exit_latency(read_withdrawals(spark, source))


def network_exit_latency(spark: SparkSession, source: str) -> DataFrame:
    return val.network_exit_latency(read_withdrawals(spark, source))


def validator_sweep_regularity(spark: SparkSession, source: str) -> DataFrame:
    return val.validator_sweep_regularity(read_withdrawals(spark, source))


# Transfer reports.
def subject_transfer_legs(spark: SparkSession, source: str) -> DataFrame:
    return _legs(read_transactions(spark, source))


def flow_summary(spark: SparkSession, source: str) -> DataFrame:
    return tr.flow_summary(read_transactions(spark, source))


def monthly_flows(spark: SparkSession, source: str) -> DataFrame:
    return tr.monthly_flows(read_transactions(spark, source))


def top_counterparties(spark: SparkSession, source: str) -> DataFrame:
    return tr.top_counterparties(read_transactions(spark, source))


def transfer_size_distribution(spark: SparkSession, source: str) -> DataFrame:
    return tr.transfer_size_distribution(read_transactions(spark, source))


def counterparty_counts(spark: SparkSession, source: str) -> DataFrame:
    return tr.counterparty_counts(read_transactions(spark, source))


def whale_transfers(spark: SparkSession, source: str) -> DataFrame:
    return tr.whale_transfers(read_transactions(spark, source))


def gas_spend_ranking(spark: SparkSession, source: str) -> DataFrame:
    return tr.gas_spend_ranking(read_transactions(spark, source))


def network_monthly_gas(spark: SparkSession, source: str) -> DataFrame:
    return tr.network_monthly_gas(read_transactions(spark, source))


def top_counterparty_pairs(spark: SparkSession, source: str) -> DataFrame:
    return tr.top_counterparty_pairs(read_transactions(spark, source))


def counterparty_type_totals(spark: SparkSession, source: str) -> DataFrame:
    return tr.counterparty_type_totals(read_transactions(spark, source))


def approx_daily_active_addresses(spark: SparkSession, source: str) -> DataFrame:
    return tr.approx_daily_active_addresses(read_transactions(spark, source))


def approx_heavy_counterparties(spark: SparkSession, source: str) -> DataFrame:
    return tr.approx_heavy_counterparties(read_transactions(spark, source))


# Whole-subject views.
def staking_overview(spark: SparkSession, source: str) -> DataFrame:
    return ov.staking_overview(
        read_deposits(spark, source), read_withdrawals(spark, source), read_transactions(spark, source)
    )


def subject_profile(spark: SparkSession, source: str) -> DataFrame:
    return ov.subject_profile(
        read_deposits(spark, source), read_withdrawals(spark, source), read_transactions(spark, source)
    )


def subject_activity_days(spark: SparkSession, source: str) -> DataFrame:
    return ov.subject_activity_days(
        read_deposits(spark, source), read_withdrawals(spark, source), read_transactions(spark, source)
    )


def subject_net_position_daily(spark: SparkSession, source: str) -> DataFrame:
    return ov.subject_net_position_daily(read_deposits(spark, source), read_withdrawals(spark, source))


def top_subjects_by_stake(spark: SparkSession, source: str) -> DataFrame:
    return ov.top_subjects_by_stake(read_deposits(spark, source), read_withdrawals(spark, source))


# Watchlist reports.
def watchlist_overview(spark: SparkSession, source: str) -> DataFrame:
    return wl.watchlist_overview(
        read_watchlist(spark, source),
        read_deposits(spark, source),
        read_withdrawals(spark, source),
        read_transactions(spark, source),
    )


def watchlist_reward_summary(spark: SparkSession, source: str) -> DataFrame:
    return wl.watchlist_reward_summary(
        read_watchlist(spark, source), read_deposits(spark, source), read_withdrawals(spark, source)
    )


def watchlist_validator_summary(spark: SparkSession, source: str) -> DataFrame:
    return wl.watchlist_validator_summary(read_watchlist(spark, source), read_withdrawals(spark, source))


def watchlist_flow_summary(spark: SparkSession, source: str) -> DataFrame:
    return wl.watchlist_flow_summary(read_watchlist(spark, source), read_transactions(spark, source))


def watchlist_dashboard(spark: SparkSession, source: str) -> DataFrame:
    return _dashboard(
        read_watchlist(spark, source),
        read_deposits(spark, source),
        read_withdrawals(spark, source),
        read_transactions(spark, source),
        output_root(spark),
    )


# Sketches, clusters and label guesses.
def approx_depositors_by_entity(spark: SparkSession, source: str) -> DataFrame:
    return apx.approx_depositors_by_entity(read_deposits(spark, source))


def approx_reward_quantiles(spark: SparkSession, source: str) -> DataFrame:
    return apx.approx_reward_quantiles(read_withdrawals(spark, source))


def depositor_clusters(spark: SparkSession, source: str) -> DataFrame:
    return cl.depositor_clusters(read_deposits(spark, source))


def entity_label_inference(spark: SparkSession, source: str) -> DataFrame:
    return lb.entity_label_inference(read_deposits(spark, source))


# Money trails, income levels and forecasts.
def funding_origins(spark: SparkSession, source: str) -> DataFrame:
    return og.funding_origins(read_deposits(spark, source), read_withdrawals(spark, source), read_transactions(spark, source))


def exit_proceeds(spark: SparkSession, source: str) -> DataFrame:
    return ex.exit_proceeds(read_withdrawals(spark, source), read_deposits(spark, source), read_transactions(spark, source))


def subject_counterparty_overlap(spark: SparkSession, source: str) -> DataFrame:
    return cp.subject_counterparty_overlap(read_watchlist(spark, source), read_transactions(spark, source))


def round_trip_transfers(spark: SparkSession, source: str) -> DataFrame:
    return cp.round_trip_transfers(read_transactions(spark, source))


def reward_forecast(spark: SparkSession, source: str) -> DataFrame:
    return fc.reward_forecast(read_withdrawals(spark, source))


def reward_rate_shifts(spark: SparkSession, source: str) -> DataFrame:
    return sh.reward_rate_shifts(read_withdrawals(spark, source))


def watchlist_exposure(spark: SparkSession, source: str) -> DataFrame:
    return xp.watchlist_exposure(read_watchlist(spark, source), read_transactions(spark, source))


# Statements, lots and stored summaries.
def complete_deposit_labels(spark: SparkSession, source: str) -> DataFrame:
    return lb.complete_deposit_labels(read_deposits(spark, source))


def address_balance_history(spark: SparkSession, source: str) -> DataFrame:
    return ld.address_balance_history(read_withdrawals(spark, source), read_transactions(spark, source))


def address_ledger(spark: SparkSession, source: str) -> DataFrame:
    entries = ld.ledger_entries(read_deposits(spark, source), read_withdrawals(spark, source), read_transactions(spark, source))
    return ld.write_address_ledger(entries, output_root(spark))


def stake_lots(spark: SparkSession, source: str) -> DataFrame:
    return lt.stake_lots(read_deposits(spark, source), read_withdrawals(spark, source))


def underperforming_validators(spark: SparkSession, source: str) -> DataFrame:
    return lg.underperforming_validators(read_withdrawals(spark, source))


def depositors_in_any_period(spark: SparkSession, source: str) -> DataFrame:
    """Summaries of this source's deposits, stored in a folder of their own, then all ranges of months."""
    store = per.depositor_days_store(spark, f"{output_root(spark)}/depositor_days/{new_run_id()}")
    store.merge(read_deposits(spark, source).select("deposit_index", "block_time", "tx_from"), "all")
    return per.depositors_in(store.table())
