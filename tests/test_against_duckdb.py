"""Each report equals its DuckDB statement on the sample tables.

The statements are written from the report definitions, independently of the Spark
plans; rows are matched on the report's key columns.
"""

from __future__ import annotations

import pytest

from stakelens import jobs
from stakelens.plans.expected_sql import names, expected_sql
from tests.compare import compare, duckdb_result, rows_of

KEYS = {
    "daily_deposits": ["subject", "day"],
    "monthly_deposit_growth": ["subject", "month"],
    "calendar_month_growth": ["subject", "month"],
    "staking_services": ["subject", "entity", "category"],
    "network_daily_deposits": ["day"],
    "network_staking_services": ["entity", "category"],
    "entity_monthly_share": ["month", "entity"],
    "top_depositors": ["depositor"],
    "reward_summary": ["subject"],
    "daily_rewards": ["subject", "day"],
    "monthly_rewards": ["subject", "month"],
    "calendar_moving_rewards": ["subject", "day"],
    "network_daily_rewards": ["day"],
    "monthly_apr_history": ["subject", "month"],
    "apr_rating_distribution": ["rating"],
    "top_subjects_by_apr": ["subject"],
    "activation_latency": ["month"],
    "network_reward_rate": ["month"],
    "service_reward_yield": ["service", "month"],
    "service_concentration": ["month"],
    "validator_rollup": ["subject", "validator_index"],
    "validator_summary": ["subject"],
    "validator_status_breakdown": ["subject", "status"],
    "top_validators": ["subject", "validator_index"],
    "validator_cohorts": ["subject", "cohort"],
    "validator_lifecycle": ["subject", "validator_index"],
    "reward_gaps": ["validator_index", "gap_start"],
    "idle_validators": ["validator_index"],
    "network_top_validators": ["validator_index"],
    "network_validator_cohorts": ["cohort"],
    "network_monthly_exits": ["month"],
    "monthly_active_validators": ["month"],
    "validator_exit_latency": ["subject", "validator_index"],
    "network_exit_latency": ["month"],
    "validator_sweep_regularity": ["subject", "validator_index"],
    "subject_transfer_legs": ["tx_hash", "subject"],
    "flow_summary": ["subject"],
    "monthly_flows": ["subject", "month"],
    "top_counterparties": ["subject", "counterparty", "direction"],
    "transfer_size_distribution": ["subject", "size_band"],
    "counterparty_counts": ["subject"],
    "whale_transfers": ["tx_hash"],
    "gas_spend_ranking": ["sender"],
    "network_monthly_gas": ["month"],
    "top_counterparty_pairs": ["from_address", "to_address"],
    "counterparty_type_totals": ["counterparty_type"],
    "approx_daily_active_addresses": ["day"],
    "staking_overview": ["subject"],
    "subject_profile": ["subject"],
    "subject_activity_days": ["subject"],
    "subject_net_position_daily": ["subject", "day"],
    "top_subjects_by_stake": ["subject"],
    "watchlist_overview": ["address"],
    "watchlist_reward_summary": ["address"],
    "watchlist_validator_summary": ["address"],
    "watchlist_flow_summary": ["address"],
    "funding_origins": ["subject"],
    "exit_proceeds": ["address", "first_exit"],
    "subject_counterparty_overlap": ["address_a", "address_b"],
    "round_trip_transfers": ["tx_hash"],
    "complete_deposit_labels": ["deposit_index"],
    "address_balance_history": ["address", "day"],
    "address_ledger": ["address", "kind", "reference"],
    "underperforming_validators": ["subject", "validator_index"],
    "data_quality_summary": ["table_name"],
    "load_deposits": ["deposit_index"],
    "load_withdrawals": ["withdrawal_index"],
    "load_transactions": ["tx_hash"],
}

SAMPLES = ["sf0.01", "odd"]


def run_and_compare(spark, folder: str, name: str) -> list[str]:
    result = getattr(jobs, name)(spark, folder)
    columns = result.columns
    expected = duckdb_result(folder, expected_sql(name))
    assert list(expected.column_names) == columns
    key_idx = [columns.index(k) for k in KEYS[name]]
    return compare(rows_of(result.toArrow(), columns), rows_of(expected, columns), key_idx)


@pytest.mark.parametrize("sample", SAMPLES)
@pytest.mark.parametrize("name", [n for n in names() if hasattr(jobs, n)])
def test_matches_duckdb(spark, data_dir, sample, name):
    problems = run_and_compare(spark, f"{data_dir}/{sample}", name)
    assert not problems, "\n".join(problems[:10])


def test_every_statement_has_keys():
    assert set(names()) <= set(KEYS)
