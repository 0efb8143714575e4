"""Reports on small hand-built tables that sit on every threshold and quirk.

The addresses, amounts and times below are made up for the test. A is the subject, B
and C are other addresses and Z has no rows anywhere. The report date is 2024-04-30.
"""

from __future__ import annotations

import datetime as dt

import pytest

from stakelens.functions.classifiers import BEACON_DEPOSIT_CONTRACT, BURN_ADDRESS, apr_rating
from stakelens.plans import rewards as rew
from stakelens.plans import services as svc
from stakelens.plans import transfers as tr
from stakelens.plans import validators as val
from stakelens.sources.schemas import DEPOSITS, TRANSACTIONS, WITHDRAWALS

A, B, C, Z = b"\xaa" * 20, b"\xbb" * 20, b"\xcc" * 20, b"\x11" * 20
AS_OF = "2024-04-30"
ETH, GWEI = 10**18, 10**9


def t(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def deposits(spark):
    rows = [
        (1, t("2023-01-10 10:00"), A, B, 32.0, "pool_a", "liquid"),
        (2, t("2023-01-10 18:00"), A, C, 32.0, None, None),
        (3, t("2023-02-05 00:00"), A, B, 64.0, "pool_a", "liquid"),
        (4, t("2023-04-01 00:00"), A, B, 32.0, "pool_b", None),
        (5, t("2023-05-20 00:00"), A, C, 96.0, None, None),
        (6, t("2023-05-20 00:00"), B, C, 32.0, "pool_a", "liquid"),
        # A repeated delivery of deposit 3: must count once.
        (3, t("2023-02-05 00:00"), A, B, 64.0, "pool_a", "liquid"),
    ]
    return spark.createDataFrame(rows, DEPOSITS)


@pytest.fixture(scope="module")
def withdrawals(spark):
    rows = [
        (1, t("2023-12-31 23:00"), A, 1, 20_000_000),
        (2, t("2024-01-01 01:00"), A, 1, 30_000_000),
        (3, t("2024-01-30 23:59:59"), A, 2, 10_000_000),
        (4, t("2024-01-31 00:00"), A, 2, 999_999_999),
        (5, t("2024-03-01 00:00"), A, 2, 32_000_000_000),
        (6, t("2024-03-01 00:00"), A, 3, 32_500_000_000),
        (7, t("2024-04-01 00:00"), A, 4, 30_000_000_000),
        (8, t("2024-04-01 00:00"), A, 5, 16_000_000_000),
        (9, t("2024-04-02 00:00"), A, 6, 1_000_000_000),
        (10, t("2024-04-10 00:00"), A, 7, 40_000_001),
        (11, t("2024-04-10 00:00"), B, 8, 32_000_000_000),
        # A repeated delivery of withdrawal 4.
        (4, t("2024-01-31 00:00"), A, 2, 999_999_999),
    ]
    return spark.createDataFrame(rows, WITHDRAWALS)


@pytest.fixture(scope="module")
def transactions(spark):
    from decimal import Decimal

    def tx(n, when, frm, to, value_eth, gas_used, price_gwei, ok):
        value = Decimal(int(value_eth * ETH)) if value_eth == int(value_eth) else Decimal(value_eth) * ETH
        return (bytes([n]) * 32, t(when), frm, to, Decimal(int(value)), gas_used, Decimal(price_gwei * GWEI), ok)

    rows = [
        tx(1, "2024-01-01 23:00", B, A, 10, 21_000, 20, True),
        tx(2, "2024-01-02 01:00", A, B, 100, 21_000, 20, True),
        tx(3, "2024-01-15 00:00", A, A, 500, 21_000, 20, True),
        tx(4, "2024-02-01 00:00", A, BEACON_DEPOSIT_CONTRACT, 1000, 21_000, 20, True),
        tx(5, "2024-02-02 00:00", A, BURN_ADDRESS, 5000, 30_000_000, 1000, True),
        tx(6, "2024-02-03 00:00", A, None, 1, 21_000, 20, True),
        tx(7, "2024-03-01 00:00", C, A, 10000, 21_000, 20, True),
        tx(8, "2024-03-02 00:00", A, B, 7, 21_000, 20, False),
        tx(9, "2024-03-03 00:00", A, B, 0, 21_000, 20, True),
        tx(10, "2024-03-04 00:00", B, C, 3, 21_000, 20, True),
        # A repeated delivery of transaction 7.
        tx(7, "2024-03-01 00:00", C, A, 10000, 21_000, 20, True),
    ]
    return spark.createDataFrame(rows, TRANSACTIONS)


def _hex(b: bytes) -> str:
    return "0x" + b.hex()


def one(df, **where):
    rows = df.collect()
    for k, v in where.items():
        rows = [r for r in rows if r[k] == v]
    assert len(rows) == 1, rows
    return rows[0]


def test_reward_summary(deposits, withdrawals):
    r = one(rew.reward_summary(deposits, withdrawals, [A], AS_OF))
    assert (r.reward_events, r.rewards_eth, r.avg_reward_eth, r.earning_validators) == (5, 1.1, 0.22, 3)
    assert (r.rewards_roi_pct, r.apr_pct, r.days_earning) == (0.43, 1.31, 100)
    assert r.rating == "Below Average (Under 3%)"
    b = one(rew.reward_summary(deposits, withdrawals, [B], AS_OF))
    assert (b.reward_events, b.rewards_eth, b.apr_pct, b.net_roi_pct) == (0, None, None, 0.0)


def test_daily_rewards(withdrawals):
    rows = sorted(rew.daily_rewards(withdrawals, [A], AS_OF).collect(), key=lambda r: r.day)
    assert [r.day.date() for r in rows] == [dt.date(2024, 1, 31), dt.date(2024, 4, 10)]
    assert rows[0].rewards_eth == 1.0
    assert (rows[1].rewards_eth, rows[1].moving_avg_7, rows[1].moving_avg_30) == (0.04, 0.52, 0.52)


def test_flows(transactions):
    f = one(tr.flow_summary(transactions, [A]))
    assert (f.transfers, f.inbound, f.received_eth, f.outbound, f.sent_eth) == (7, 3, 10510.0, 5, 6601.0)
    assert (f.net_flow_eth, f.gas_eth, f.days_active) == (4409.0, 30.0017, 59)
    months = {r.month.month: r for r in tr.monthly_flows(transactions, [A]).collect()}
    assert (months[1].net_flow_eth, months[2].net_flow_eth, months[3].net_flow_eth) == (410.0, -6001.0, 10000.0)
    assert months[3].avg_gas_price_gwei is None and months[3].gas_eth == 0.0


def test_counterparties(transactions):
    rows = tr.top_counterparties(transactions, [A]).collect()
    assert len(rows) == 7
    pairs = {(r.counterparty, r.direction) for r in rows}
    assert (_hex(B), "SENT") in pairs and (_hex(B), "RECEIVED") in pairs
    assert (_hex(A), "SENT") in pairs and (_hex(A), "RECEIVED") not in pairs
    assert (None, "SENT") in pairs
    assert {r.counterparty_type for r in rows} == {"Beacon Deposit Contract", "Burn Address", "Regular Address"}
    top = max(rows, key=lambda r: r.total_eth)
    assert top.counterparty == _hex(C)


def test_size_bands(transactions):
    rows = {r.size_band: r for r in tr.transfer_size_distribution(transactions, [A]).collect()}
    assert len(rows) == 6
    assert (rows["50 – 100 ETH"].transfers, rows["50 – 100 ETH"].total_eth) == (2, 11.0)
    assert rows["> 10,000 ETH"].transfers == 1


def test_validators(withdrawals):
    s = one(val.validator_summary(withdrawals, [A]))
    assert (s.validators, s.exited, s.active, s.avg_withdrawals) == (7, 3, 4, 1.4)
    assert (s.avg_rewards_eth, s.avg_days_active) == (0.157143, 4.0)
    status = {r.status: r.validators for r in val.validator_status_breakdown(withdrawals, [A]).collect()}
    assert status == {
        "Partial Exit (16-32 ETH)": 3,
        "Active (Earning Rewards)": 2,
        "Fully Exited (32+ ETH)": 1,
        "Other Status": 1,
    }
    top = val.top_validators(withdrawals, [A]).collect()
    top = sorted(top, key=lambda r: -r.rewards_eth)
    assert [r.validator_index for r in top] == [2, 1, 7]
    assert [r.rewards_eth for r in top] == [1.01, 0.05, 0.04]
    assert [r.days_active for r in top] == [31, 1, 1]
    cohorts = {(r.cohort.year, r.cohort.month): r.validators for r in val.validator_cohorts(withdrawals, [A]).collect()}
    assert cohorts == {(2024, 4): 4, (2024, 1): 2, (2023, 10): 1}


def test_apr_rating_thresholds(spark):
    df = spark.createDataFrame([(5.001,), (5.0,), (3.001,), (3.0,), (None,)], "apr double")
    got = [r.r for r in df.select(apr_rating("apr").alias("r")).collect()]
    assert got == ["Excellent (Above 5% APR)", "Good (3-5% APR)", "Good (3-5% APR)", "Below Average (Under 3%)",
                   "Below Average (Under 3%)"]


def test_zero_stake_gives_null_ratios(spark, withdrawals):
    zero = spark.createDataFrame([(99, t("2023-01-01 00:00"), A, B, 0.0, None, None)], DEPOSITS)
    r = one(rew.reward_summary(zero, withdrawals, [A], AS_OF))
    assert r.rewards_roi_pct is None and r.apr_pct is None and r.net_roi_pct is None


def test_top_validators_ties_go_to_lower_index(spark):
    rows = [(i, t("2024-01-01 00:00"), A, 100 - i, 5_000_000) for i in range(11)]
    top = val.top_validators(spark.createDataFrame(rows, WITHDRAWALS), [A]).collect()
    assert sorted(r.validator_index for r in top) == list(range(90, 100))


def test_service_reward_yield_splits_rewards_by_stake_share(deposits, withdrawals):
    # A holds 96 ETH from pool_a, 128 ETH without a service and 32 ETH from pool_b;
    # B holds 32 ETH from pool_a but earns no rewards (its only withdrawal is an exit).
    rows = {(r.service, r.month.date().isoformat()): r for r in svc.service_reward_yield(deposits, withdrawals).collect()}
    assert set(rows) == {
        (s, m) for s in ("pool_a", "direct deposit", "pool_b") for m in ("2023-12-01", "2024-01-01", "2024-04-01")
    }
    jan = {s: rows[(s, "2024-01-01")] for s in ("pool_a", "direct deposit", "pool_b")}
    # January rewards: 0.03 + 0.01 + 0.999999999 ETH (exactly 1 ETH is not a reward).
    assert jan["pool_a"].rewards_eth == pytest.approx(0.39)
    assert jan["direct deposit"].rewards_eth == pytest.approx(0.52)
    assert jan["pool_b"].rewards_eth == pytest.approx(0.13)
    assert all(r.beneficiaries == 1 for r in rows.values())
    # Deposits to date span all beneficiaries: pool_a has A's 96 and B's 32.
    assert jan["pool_a"].deposited_eth == 128.0 and jan["pool_b"].deposited_eth == 32.0
    dec = rows[("pool_a", "2023-12-01")]
    assert dec.rewards_eth == pytest.approx(0.0075)
    assert dec.apr_pct == pytest.approx(round(0.0075 / 128 * 365.25 / 31 * 100, 2))
    assert dec.rating == "Below Average (Under 3%)"


def test_service_earns_nothing_before_it_staked(spark):
    deposits = [
        (1, t("2023-12-01 00:00"), A, B, 32.0, "Pool A", None),
        (2, t("2024-02-10 00:00"), A, B, 96.0, " POOL B", None),
    ]
    rewards = [(i, t(f"2024-0{i}-20 00:00"), A, 5, 40_000_000) for i in (1, 2)]
    exit_paid = [(3, t("2024-02-25 00:00"), A, 5, 32_000_000_000)]
    r = svc.service_reward_yield(spark.createDataFrame(deposits, DEPOSITS), spark.createDataFrame(rewards + exit_paid, WITHDRAWALS))
    got = {(x.service, x.month.month): (x.rewards_eth, x.deposited_eth) for x in r.collect()}
    assert got == {("pool a", 1): (0.04, 32.0), ("pool a", 2): (0.01, 32.0), ("pool b", 2): (0.03, 96.0)}


def test_service_concentration_carries_stake_through_quiet_months(spark, deposits):
    rows = {r.month.date().isoformat(): r for r in svc.service_concentration(deposits).collect()}
    # Deposits without a service are left out; months without labelled deposits have no row.
    assert sorted(rows) == ["2023-01-01", "2023-02-01", "2023-04-01", "2023-05-01"]
    assert rows["2023-02-01"].cumulative_eth == 96.0 and rows["2023-02-01"].cumulative_hhi == 1.0
    # April: pool_a keeps its 96 ETH from earlier months, pool_b adds 32.
    apr = rows["2023-04-01"]
    assert (apr.services, apr.month_hhi, apr.cumulative_eth) == (1, 1.0, 128.0)
    assert apr.cumulative_hhi == pytest.approx(0.625) and apr.effective_services == pytest.approx(1.6)
    may = rows["2023-05-01"]
    assert may.cumulative_hhi == pytest.approx(0.68) and may.effective_services == pytest.approx(1.4706)


def test_service_concentration_matches_names_loosely(spark):
    rows = [
        (1, t("2024-01-01 00:00"), A, B, 10.0, "Pool A", "liquid"),
        (2, t("2024-01-02 00:00"), A, B, 10.0, "  pool a ", None),
        (3, t("2024-01-03 00:00"), A, C, 20.0, "POOL B", None),
        (4, t("2024-01-04 00:00"), A, C, None, "pool c", None),
    ]
    r = one(svc.service_concentration(spark.createDataFrame(rows, DEPOSITS)))
    # Two services with 20 ETH each; a service whose amounts are all NULL holds no stake.
    assert (r.services, r.staked_eth, r.month_hhi, r.cumulative_hhi, r.effective_services) == (3, 40.0, 0.5, 0.5, 2.0)


def test_activation_latency(spark, deposits, withdrawals):
    rows = {r.month.date().isoformat(): r for r in rew.activation_latency(deposits, withdrawals).collect()}
    assert sorted(rows) == ["2023-01-01", "2023-05-01"]
    # A first deposits 2023-01-10 10:00 and first earns 2023-12-31 23:00: 355 whole days.
    jan = rows["2023-01-01"]
    assert (jan.beneficiaries, jan.rewarded, jan.median_days, jan.mean_days) == (1, 1, 355, 355.0)
    # B's only withdrawal is an exit, not a reward.
    may = rows["2023-05-01"]
    assert (may.beneficiaries, may.rewarded, may.median_days, may.mean_days) == (1, 0, None, None)


def test_activation_latency_ignores_rewards_before_the_first_deposit(spark):
    d = spark.createDataFrame(
        [(1, t("2024-02-01 00:00"), A, B, 32.0, None, None), (2, t("2024-02-03 00:00"), C, B, 32.0, None, None)],
        DEPOSITS,
    )
    w = spark.createDataFrame(
        [(1, t("2024-01-15 00:00"), A, 1, 10_000_000), (2, t("2024-02-10 12:00"), C, 2, 10_000_000)], WITHDRAWALS
    )
    r = one(rew.activation_latency(d, w))
    assert (r.beneficiaries, r.rewarded, r.median_days, r.mean_days) == (2, 1, 7, 7.0)


def test_network_reward_rate(withdrawals):
    rows = {r.month.date().isoformat(): r for r in val.network_reward_rate(withdrawals).collect()}
    # January 2024: rewards of 0.03 and 0.01 + 0.999999999 ETH from validators 1 and 2.
    jan = rows["2024-01-01"]
    assert (jan.reward_events, jan.earning_validators) == (3, 2)
    assert jan.rewards_eth == pytest.approx(1.039999999) and jan.per_validator_eth == pytest.approx(0.52)
    assert jan.apr_pct == pytest.approx(round(1.039999999 / 64 * 365.25 / 31 * 100, 2))
    # Exits and the payment of exactly 1 ETH are not rewards: April has one sweep.
    assert (rows["2024-04-01"].reward_events, rows["2024-04-01"].earning_validators) == (1, 1)
