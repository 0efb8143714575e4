"""Stake lots, depositors of any period, exposure and ledger look-ups against plain counting."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
import random
from collections import defaultdict, deque

import pytest
from pyspark.sql import functions as F

from stakelens import jobs
from stakelens.plans.exposure import watchlist_exposure
from stakelens.plans.ledger import entries_of
from stakelens.plans.lots import CELL_GWEI, stake_lots
from stakelens.plans.periods import depositor_days_store, depositors_in
from stakelens.sources.readers import read_deposits, read_transactions, read_watchlist, read_withdrawals

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DEPOSITS = "deposit_index long, block_time timestamp, withdrawal_address binary, amount_staked double"
WITHDRAWALS = "withdrawal_index long, block_time timestamp, address binary, amount long"


def queued(deposits, withdrawals) -> set[tuple]:
    """The lots found by keeping one queue for each address."""
    events = [(r.block_time, 0, r.deposit_index, bytes(r.withdrawal_address), r.amount_staked) for r in deposits.distinct().collect()]
    events += [(r.block_time, 1, r.withdrawal_index, bytes(r.address), r.amount) for r in withdrawals.where("amount >= 1000000000").distinct().collect()]
    queues, lots = defaultdict(deque), set()
    for time, back, key, who, amount in sorted(events, key=lambda e: e[:3]):
        queue = queues[who]
        if not back:
            if amount is not None and 0 < amount < float("inf") and round(amount * 1e9) > 0:
                queue.append([key, time, round(amount * 1e9)])
            continue
        while amount and queue:
            part = min(amount, queue[0][2])
            lots.add((who, queue[0][0], key, queue[0][1], time, part, (time - queue[0][1]).days))
            amount -= part
            queue[0][2] -= part
            if not queue[0][2]:
                queue.popleft()
    return lots | {(who, key, None, time, None, left, None) for who, queue in queues.items() for key, time, left in queue}


def as_set(lots) -> set[tuple]:
    rows = lots.collect()
    found = {(bytes(r.address), *tuple(r)[1:]) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("cell_gwei", [CELL_GWEI, 7 * 10**9])
def test_lots_equal_queues(spark, cell_gwei):
    """Random events of few addresses with equal times, dry queues and odd amounts."""
    rng = random.Random(3)
    when = lambda: START + dt.timedelta(hours=rng.randrange(600))
    amounts = [32.0, 32.0, 1.0, 0.5, 2048.0, 1e-10, 0.0, -1.0, None, float("nan"), float("inf")]
    put = [(i, when(), bytes([rng.randrange(5)]), rng.choice(amounts)) for i in range(300)]
    paid = [(i, when(), bytes([rng.randrange(6)]), rng.choice([10**9, 32 * 10**9, 33 * 10**9, 900 * 10**9, 5])) for i in range(200)]
    d, w = spark.createDataFrame(put + put[:20], DEPOSITS), spark.createDataFrame(paid + paid[:20], WITHDRAWALS)
    assert as_set(stake_lots(d, w, cell_gwei)) == queued(d, w)
    assert stake_lots(d.limit(0), w, cell_gwei).count() == 0


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_lots_of_samples(spark, data_dir, sample):
    source = f"{data_dir}/{sample}"
    assert as_set(jobs.stake_lots(spark, source)) == queued(read_deposits(spark, source), read_withdrawals(spark, source))


def test_depositors_of_ranges(spark, data_dir, work_dir):
    """Two overlapping deliveries, one of them twice, answer as all deposits do at once."""
    deposits = read_deposits(spark, f"{data_dir}/sf0.01").select("deposit_index", "block_time", "tx_from")
    store = depositor_days_store(spark, f"{work_dir}/depositor_days")
    for k, part in enumerate([deposits.where("deposit_index % 3 < 2"), deposits.where("deposit_index % 3 > 0")]):
        store.merge(part, f"part {k}")
        store.merge(part, f"part {k}")
    days = [(r.block_time.date(), r.deposit_index, bytes(r.tx_from)) for r in deposits.distinct().collect()]
    odd = [(dt.date(2022, 1, 5), dt.date(2024, 3, 9)), (dt.date(2022, 1, 5), dt.date(2022, 1, 5)), (dt.date(1999, 1, 1), dt.date(1999, 3, 1))]
    found = depositors_in(store.table()).collect()
    months = {(d.year, d.month) for d, _, _ in days}
    span = (max(months)[0] - min(months)[0]) * 12 + max(months)[1] - min(months)[1] + 1
    assert len(found) == span * (span + 1) // 2
    for r in found[::37] + depositors_in(store.table(), odd).collect():
        inside = [(i, who) for day, i, who in days if r.from_day.date() <= day <= r.to_day.date()]
        exact = len({who for _, who in inside})
        assert r.deposits == len(inside)
        assert abs(r.depositors - exact) <= 0.05 * exact


def reached(transfers, start: bytes) -> dict[bytes, tuple]:
    """Shortest chain and earliest arrival from one address, round by round over all transfers."""
    best, hops, n = {}, {}, 0
    current = {start: dt.datetime.min}
    while True:
        n += 1
        then = dict(current)
        for a, b, t in transfers:
            if a in current and b != start and (a == start or t > current[a]) and (b not in then or t < then[b]):
                then[b] = t
                hops.setdefault(b, n)
        if then == current:
            best = {k: (hops[k], t) for k, t in then.items() if k != start}
            return best
        current = then


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
def test_exposure_equals_following_all_transfers(spark, data_dir, sample):
    source = f"{data_dir}/{sample}"
    watch, tx = read_watchlist(spark, source), read_transactions(spark, source)
    rows = tx.where("success and value > 0 and to_address != from_address").select("from_address", "to_address", "block_time").collect()
    transfers = [(bytes(a), bytes(b), t) for a, b, t in rows]
    wanted = {(w, a): v for w in {bytes(r.address) for r in watch.collect() if r.address} for a, v in reached(transfers, w).items()}
    found = watchlist_exposure(watch, tx).collect()
    assert len(found) == len(wanted) > 0
    assert {(bytes(r.watched), bytes(r.address)): (r.hops, r.reached_at) for r in found} == wanted


def test_exposure_does_not_store_what_is_known_once_a_round(spark, monkeypatch):
    # Made-up transfers: one address sends to 3,000 others, the last of which begins a long chain.
    start, name = dt.datetime(2025, 1, 1), lambda n: n.to_bytes(20, "big")
    sent = [(1, n, 0) for n in range(2, 3002)] + [(n, n + 1, n - 3000) for n in range(3001, 3015)]
    schema = "from_address binary, to_address binary, block_time timestamp, success boolean, value decimal(38,0)"
    tx = spark.createDataFrame([(name(a), name(b), start + dt.timedelta(hours=h), True, Decimal(1)) for a, b, h in sent], schema)
    stored, kind = [], type(tx)
    checkpoint = kind.checkpoint

    def counted(df, *args, **kw):
        out = checkpoint(df, *args, **kw)
        stored.append(out.count())
        return out

    monkeypatch.setattr(kind, "checkpoint", counted)
    found = watchlist_exposure(spark.createDataFrame([(name(1),)], "address binary"), tx).collect()
    assert {(bytes(r.address), r.hops) for r in found} == {(name(n), max(1, n - 3000)) for n in range(2, 3016)}
    assert sum(stored) < 8 * 3000


def test_ledger_look_up(spark, data_dir):
    ledger = jobs.address_ledger(spark, f"{data_dir}/sf0.001")
    who = ledger.groupBy("address").count().orderBy(F.desc("count")).first()
    assert entries_of(spark, jobs.output_root(spark), bytes(who.address)).count() == who["count"]
