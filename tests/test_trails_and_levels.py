"""Money trails, levels of income and forecasts, on made-up ledgers and on the samples."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from stakelens.plans import counterparties, shifts
from stakelens.plans.counterparties import round_trip_transfers
from stakelens.plans.exits import exit_proceeds
from stakelens.plans.forecast import reward_forecast
from stakelens.plans.origins import funding_origins
from stakelens.plans.shifts import reward_rate_shifts, run_starts
from stakelens.sources.readers import read_withdrawals

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
TX = "tx_hash binary, block_time timestamp, from_address binary, to_address binary, value long, success boolean"
WITHDRAWALS = "withdrawal_index long, block_time timestamp, address binary, validator_index long, amount long"
DEPOSITS = "deposit_index long, block_time timestamp, withdrawal_address binary, amount_staked double"


def name(n: int) -> bytes:
    return n.to_bytes(20, "big")


def transactions(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, TX).withColumn("value", F.col("value").cast("decimal(38,0)"))


def test_origin_at_the_end_of_a_long_chain(spark):
    """Address n is funded by n + 1 a second before n funds n - 1; a hub funds many others."""
    steps = 10_000
    later = lambda s: START + dt.timedelta(seconds=s)
    chain = [(name(n), later(steps - n), name(n + 1), name(n), 1, True) for n in range(steps)]
    hub = [(name(50_000 + n), later(n), name(steps), name(20_000 + n), 1, True) for n in range(100)]
    tx = transactions(spark, chain + hub)
    staked = spark.createDataFrame([(i, START, name(a), 32.0) for i, a in enumerate([0, 9_999, 20_005, 77_777])], DEPOSITS)
    rows = funding_origins(staked, spark.createDataFrame([], WITHDRAWALS), tx).collect()
    found = {int.from_bytes(r.subject, "big"): (int.from_bytes(r.origin, "big"), r.hops) for r in rows}
    assert found == {0: (steps, steps), 9_999: (steps, 1), 20_005: (steps, 1), 77_777: (77_777, 0)}


def test_round_trips_equal_trying_all_ways(spark):
    """Random transfers among few addresses, with equal times, a hub and a busy pair."""
    rng = random.Random(5)
    window = dt.timedelta(days=30)
    rows = []
    for n in range(500):
        a, b = (0, rng.randrange(1, 25)) if rng.random() < 0.3 else rng.sample(range(25), 2)
        a, b = (a, b) if rng.random() < 0.5 else (b, a)
        rows.append((name(n), START + dt.timedelta(days=rng.randrange(400)), name(a), name(b), n + 1, True))
    wanted = {}
    by_sender = {s: list(g) for s, g in itertools.groupby(sorted(rows, key=lambda r: r[2]), key=lambda r: r[2])}
    for tx, t, a, b, _, _ in rows:
        backs = []
        for tx2, t2, _, c, _, _ in by_sender.get(b, []):
            if t2 > t and c == a:
                backs.append((t2, tx2))
            elif t2 > t:
                backs += [(t3, tx3) for tx3, t3, _, d, _, _ in by_sender.get(c, []) if d == a and t3 > t2]
        backs = [x for x in backs if x[0] <= t + window]
        if backs:
            wanted[tx] = min(backs)[1]
    found = round_trip_transfers(transactions(spark, rows + rows[:50])).collect()
    assert len(found) == len(wanted) > 50
    assert {bytes(r.tx_hash): bytes(r.return_hash) for r in found} == wanted


def test_busy_addresses_are_searched_a_short_time_first(spark, monkeypatch):
    """Eight addresses pay each other all the time: the first search must look a few days ahead only."""
    rng = random.Random(8)
    rows = [(name(n), START + dt.timedelta(hours=rng.randrange(2400)), *map(name, rng.sample(range(8), 2)), 1, True) for n in range(700)]
    looked = []
    search = counterparties._first_returns
    monkeypatch.setattr(counterparties, "_first_returns", lambda away, links, micros: looked.append(micros) or search(away, links, micros))
    found = round_trip_transfers(transactions(spark, rows)).collect()
    assert looked[0] < looked[-1] / 8 and looked[-1] == 30 * 86_400_000_000
    wanted = {}
    for tx, t, a, b, _, _ in rows:
        paid = {}  # when the payee first paid each address afterwards
        for _, t2, s, c, _, _ in sorted(rows, key=lambda r: r[1]):
            if s == b and t2 > t:
                paid.setdefault(c, t2)
        backs = [(t3, tx3) for tx3, t3, c, d, _, _ in rows if d == a and t < t3 <= t + dt.timedelta(days=30) and (c == b or c in paid and paid[c] < t3)]
        if backs:
            wanted[tx] = min(backs)[1]
    assert {bytes(r.tx_hash): bytes(r.return_hash) for r in found} == wanted


def test_exits_a_month_apart_are_one_episode(spark):
    day = lambda d: START + dt.timedelta(days=d)
    gwei = 32 * 10**9
    paid = [(i, day(d), name(1), i, gwei) for i, d in enumerate([0, 30, 60, 90.5])] + [(9, day(0), name(2), 9, 10**9)]
    staked = [(0, day(90), name(1), 5.0), (0, day(90), name(1), 5.0), (1, day(90.4), name(1), 7.0), (2, day(121), name(1), 9.0), (3, day(60), name(1), None)]
    sent = [(name(1), day(1), name(1), None, 3, True), (name(2), day(1), name(1), name(1), 50, True), (name(3), day(91), name(1), name(2), 4, True)]
    given = spark.createDataFrame(paid, WITHDRAWALS), spark.createDataFrame(staked, DEPOSITS), transactions(spark, sent)
    rows = exit_proceeds(*given).collect()
    found = sorted((r.exits, r.exit_gwei, r.restaked_eth, int(r.sent_wei)) for r in rows)
    assert found == [(1, gwei, 0.0, 4), (3, 3 * gwei, 5.0, 3)]


def total_cost(series: np.ndarray, starts: tuple[int, ...], price: float) -> float:
    runs = np.split(series, starts)
    return sum(float(((r - r.mean()) ** 2).sum()) for r in runs) + price * len(starts)


def test_runs_have_the_least_total():
    rng = np.random.default_rng(8)
    for trial in range(40):
        days = int(rng.integers(6, 22))
        series = rng.normal(0, 1, days) + np.where(np.arange(days) >= days // 2, trial % 4 * 2.0, 0.0)
        price = 1.5 * np.log(days) * series.var()
        options = [
            starts
            for n in range(days // 3)
            for starts in itertools.combinations(range(3, days - 2), n)
            if all(b - a >= 3 for a, b in itertools.pairwise((0, *starts, days)))
        ]
        best = min(options, key=lambda s: total_cost(series, s, price))
        assert tuple(run_starts(series, 3, 1.5)[1:]) == best
    assert run_starts(np.full(200, 0.1)) == [0]


def test_long_series_are_divided_without_trying_every_day():
    """Steady income is known to be level at once; other series fall into the runs that trying all days gives."""
    rng = np.random.default_rng(3)
    for trial in range(24):
        days = int(rng.integers(300, 900))
        series = rng.exponential(1.0, days) + np.repeat(rng.integers(0, 3, days // 90 + 1), 90)[:days] * (trial % 4)
        centred = series - series.mean()
        price = 5.0 * np.log(days) * float(centred @ centred) / days
        total, squares = (np.concatenate([[0.0], np.cumsum(x)]) for x in (centred, centred * centred))
        best, runs = [-price, *[np.inf] * days], [[]] * (days + 1)
        for end in range(30, days + 1):
            start = np.arange(end - 29)
            costs = np.array(best)[start] + (squares[end] - squares[start] - (total[end] - total[start]) ** 2 / (end - start)) + price
            at = int(costs.argmin())
            best[end], runs[end] = costs[at], [*runs[at], at]
        assert run_starts(series) == runs[days]
        assert not shifts._is_level(total, 30, price) or runs[days] == [0]
    steady = np.tile([1.0, -1.0], 1000)
    assert shifts._is_level(np.concatenate([[0.0], np.cumsum(steady)]), 30, 5.0 * np.log(2000))


def test_planted_shift_is_found_and_steady_income_has_none(spark):
    """One address earns twice as much from day 100 on; another earns the same every day."""
    rows = []
    for d in range(200):
        when = START + dt.timedelta(days=d, hours=3)
        rows.append((2 * d, when, name(1), 1, (1 + (d >= 100)) * 10**7 + d % 7 * 10**5))
        rows.append((2 * d + 1, when, name(2), 2, 10**7))
    found = reward_rate_shifts(spark.createDataFrame(rows + rows[:9], WITHDRAWALS)).collect()
    assert [(bytes(r.subject), r.shift_day.date()) for r in found] == [(name(1), (START + dt.timedelta(days=100)).date())]
    assert found[0].after_eth - found[0].before_eth == pytest.approx(0.01, abs=1e-4)


@pytest.mark.parametrize("sample", ["sf0.01", "sf0.1"])
@pytest.mark.parametrize("as_of", ["2024-10-01", "2025-10-01", "2026-04-01"])
def test_forecast_beats_repeating_the_last_month(spark, data_dir, sample, as_of):
    withdrawals = read_withdrawals(spark, f"{data_dir}/{sample}")
    start = dt.date.fromisoformat(as_of)
    month = F.date_trunc("month", "block_time")
    paid = withdrawals.where("amount < 1000000000").distinct().groupBy(F.col("address").alias("subject"), month.alias("month"))
    paid = paid.agg((F.sum("amount") / 1e9).alias("eth"))
    last = paid.where(F.col("month") == F.add_months(F.lit(start), -1)).select("subject", F.col("eth").alias("naive"))
    told = reward_forecast(withdrawals, as_of)
    judged = told.join(paid, ["subject", "month"], "left").join(last, "subject", "left").fillna(0.0, ["eth", "naive"])
    error, naive, least, rows = judged.agg(
        F.sum(F.abs(F.col("forecast_eth") - F.col("eth"))), F.sum(F.abs(F.col("naive") - F.col("eth"))), F.min("forecast_eth"), F.count("forecast_eth")
    ).first()
    assert error < 0.97 * naive and least >= 0
    assert rows == 3 * withdrawals.where((F.col("block_time") < F.lit(start)) & (F.col("amount") < 10**9)).select("address").distinct().count()


def test_forecast_ignores_what_comes_later(spark, data_dir):
    withdrawals = read_withdrawals(spark, f"{data_dir}/sf0.001")
    early = withdrawals.where(F.col("block_time") < F.lit(dt.date(2025, 1, 1)))
    assert sorted(reward_forecast(withdrawals, "2025-01-01").collect()) == sorted(reward_forecast(early, "2025-01-01").collect())
