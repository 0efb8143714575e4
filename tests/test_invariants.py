"""Laws that tie the reports together, checked on the sample tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from stakelens import jobs
from stakelens.plans import transfers as tr
from stakelens.sources.readers import read_transactions


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def by_subject(df, col):
    return {bytes(r.subject): r[col] for r in df.collect()}


def test_deposit_series_end_at_lifetime_stake(spark, folder):
    overview = jobs.staking_overview(spark, folder).select("subject", F.col("staked_eth").alias("s"))
    stake = by_subject(overview, "s")
    daily = jobs.daily_deposits(spark, folder)
    last = daily.groupBy("subject").agg(F.max_by("cumulative_eth", "day").alias("c"))
    for subject, c in by_subject(last, "c").items():
        if stake[subject] is not None:
            assert abs(c - stake[subject]) <= 0.01


def test_period_counts_add_up_to_totals(spark, folder):
    flows = by_subject(jobs.flow_summary(spark, folder), "transfers")
    months = jobs.monthly_flows(spark, folder).groupBy("subject").agg(F.sum("transfers").alias("n"))
    bands = jobs.transfer_size_distribution(spark, folder).groupBy("subject").agg(F.sum("transfers").alias("n"))
    assert by_subject(months, "n") == flows
    assert by_subject(bands, "n") == flows


def test_validator_counts_add_up(spark, folder):
    summary = jobs.validator_summary(spark, folder)
    validators = by_subject(summary, "validators")
    assert all(r.exited + r.active == r.validators for r in summary.collect())
    status = jobs.validator_status_breakdown(spark, folder).groupBy("subject").agg(F.sum("validators").alias("n"))
    cohorts = jobs.validator_cohorts(spark, folder).groupBy("subject").agg(F.sum("validators").alias("n"))
    assert by_subject(status, "n") == validators
    assert by_subject(cohorts, "n") == validators
    withdrawals = by_subject(jobs.staking_overview(spark, folder), "withdrawals")
    rollup = jobs.validator_rollup(spark, folder).groupBy("subject").agg(F.sum("withdrawals").alias("n"))
    assert all(withdrawals[s] == n for s, n in by_subject(rollup, "n").items())


def test_shares_add_to_one_hundred(spark, folder):
    for name, col, keys in (
        ("staking_services", "stake_pct", ["subject"]),
        ("transfer_size_distribution", "volume_pct", ["subject"]),
        ("entity_monthly_share", "month_share_pct", ["month"]),
    ):
        sums = getattr(jobs, name)(spark, folder).groupBy(*keys).agg(
            F.sum(col).alias("t"), F.count(col).alias("n")
        ).collect()
        for r in sums:
            if r.t is not None:
                # Each share is rounded to 2 decimals, so the sum may be off by 0.005 per row.
                assert abs(r.t - 100) <= 0.005 * r.n + 1e-9, (name, r)


def test_net_flow_adds_self_transfers(spark, folder):
    t = read_transactions(spark, folder)
    m = tr.flow_measures(t).collect()
    legs = jobs.subject_transfer_legs(spark, folder)
    self_value = legs.where(F.col("counterparty") == F.col("subject")).groupBy("subject").agg(F.sum("value").alias("v"))
    selfs = {bytes(r.subject): r.v for r in self_value.collect()}
    for r in m:
        assert r.net_wei == r.received_wei - r.sent_wei + selfs.get(bytes(r.subject), 0)


def test_net_position_timeline_ends_at_overview(spark, folder):
    overview = {bytes(r.subject): r for r in jobs.staking_overview(spark, folder).collect()}
    timeline = jobs.subject_net_position_daily(spark, folder)
    last = timeline.groupBy("subject").agg(F.max_by("net_position_eth", "day").alias("n")).collect()
    for r in last:
        o = overview[bytes(r.subject)]
        expected = (o.withdrawn_eth or 0.0) - (o.staked_eth or 0.0)
        assert abs(r.n - expected) <= 1e-3
