"""Stream upkeep of the daily tables: repeats, late rows and restarts, without state that grows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from stakelens.sources.schemas import DEPOSITS, TRANSACTIONS, WITHDRAWALS
from stakelens.streaming import jobs, sinks

T0 = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
A, B = b"\x01" * 20, b"\x02" * 20


def feed_twice(spark, work_dir, table, schema, rows, start):
    """Deliver ``rows`` in two halves with a restart between; the second repeats a part of the first."""
    feed, out = f"{work_dir}/stream-{table}/feed", f"{work_dir}/stream-{table}/out"
    half = len(rows) // 2
    for part in (rows[:half] + rows[:3], rows[half - 5 :] + rows[:2]):
        spark.createDataFrame(part, schema).coalesce(1).write.mode("append").parquet(feed)
        query = start(jobs.read_feed(spark, feed, table), out, f"{out}-checkpoint")
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    return out


def test_daily_rewards_stream(spark, work_dir):
    # Made-up rewards of three validators over four days, the last ones delivered late.
    rows = [(i, T0 + dt.timedelta(days=i * 7 % 4), (A, B)[i % 2], i % 3, 1_000_000 + i) for i in range(40)]
    rows.append((40, T0, A, 1, 32_000_000_000))
    out = feed_twice(spark, work_dir, "withdrawals", WITHDRAWALS, rows, jobs.start_daily_rewards)
    expected = {}
    for _, at, subject, validator, amount in rows[:-1]:
        group = expected.setdefault((subject, at.date()), [0, set(), 0])
        group[0], group[2] = group[0] + 1, group[2] + amount
        group[1].add(validator)
    got = jobs.read_daily_rewards(spark, out).withColumn("day", F.to_date("day")).collect()
    assert {(bytes(r.subject), r.day): [r.reward_events, r.validators, r.rewards_gwei] for r in got} == {k: [n, len(v), s] for k, (n, v, s) in expected.items()}


def test_subject_flows_stream(spark, work_dir):
    # Made-up transfers among three addresses, to themselves and to nobody too.
    ends = (A, B, b"\x03" * 20, None)
    rows = [(bytes([i]) * 32, T0 + dt.timedelta(days=i * 5 % 3), ends[i % 3], ends[i // 3 % 4], Decimal(10**18 + i), 21_000, Decimal(7), i % 11 != 0) for i in range(40)]
    out = feed_twice(spark, work_dir, "eth_transactions", TRANSACTIONS, rows, jobs.start_subject_flows)
    expected = {}
    for _, at, sender, recipient, value, _, _, success in rows:
        for subject in {sender, recipient} - {None} if success else ():
            sent, received = subject == sender, subject == recipient
            new = (1, received, sent, received * value, sent * value, sent * 147_000)
            key = (subject, at.date())
            expected[key] = tuple(map(sum, zip(expected.get(key, (0,) * 6), new, strict=True)))
    got = jobs.read_subject_flows(spark, out).withColumn("day", F.to_date("day")).collect()
    assert {(bytes(r.subject), r.day): tuple(r)[2:] for r in got} == expected


def test_daily_deposits_stream(spark, work_dir):
    # Made-up deposits of two depositors for two addresses, some without an amount.
    rows = [(i, T0 + dt.timedelta(days=i * 7 % 4), (A, B)[i % 2], (A, B)[i // 5 % 2], None if i % 4 == 0 else 32.0, None, None) for i in range(40)]
    out = feed_twice(spark, work_dir, "deposits", DEPOSITS, rows, jobs.start_daily_deposits)
    groups = {}
    for _, at, subject, sender, amount, *_ in rows:
        groups.setdefault((subject, at.date()), []).append((sender, amount))
    expected = {}
    for key, members in groups.items():
        amounts = [a for _, a in members if a is not None]
        expected[key] = (len(members), sum(amounts) if amounts else None, len({s for s, _ in members}))
    got = jobs.read_daily_deposits(spark, out).withColumn("day", F.to_date("day")).collect()
    assert {(bytes(r.subject), r.day): tuple(r)[2:] for r in got} == expected


def test_batches_find_earlier_copies_without_reading_their_own_keys(spark, tmp_path, monkeypatch):
    # Made-up rows: the second batch repeats the first; rows without a key or time can't be told from new ones.
    first = [(1, T0), (2, T0), (3, None), (None, T0)]
    batches = [first, [*first[1:], (2, T0), (4, T0)], [], [(5, None)]]
    stored = sinks.complete_rows
    monkeypatch.setattr(sinks, "complete_rows", lambda spark, path: stored(spark, path).where(F.col(sinks.BATCH_COLUMN) < 1))
    add = sinks.AddedTotals(str(tmp_path), "key", lambda new: new.groupBy().agg(F.count("*").alias("n")))
    for number, rows in enumerate(batches):
        add(spark.createDataFrame(rows, "key long, block_time timestamp"), number)
    assert sorted((r[sinks.BATCH_COLUMN], r.n) for r in stored(spark, f"{tmp_path}/totals").collect()) == [(0, 4), (1, 3), (2, 0), (3, 1)]
