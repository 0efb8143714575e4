"""Merging batches into stored tables: repeats, replays and order do not matter."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stakelens.plans.upserts import daily_deposits_store, validator_rollup_store
from stakelens.plans.validators import validator_rollup
from stakelens.sources.readers import read_deposits, read_withdrawals
from stakelens.sources.schemas import WITHDRAWALS


def _same(a, b):
    def rows(df):
        return sorted(tuple(r) for r in df.collect())

    return rows(a) == rows(b)


def test_rollup_store_absorbs_replays(spark, work_dir):
    # Made-up withdrawals of two validators.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    a = b"\x01" * 20
    rows = [(i, t0 + dt.timedelta(days=i), a, i % 2, 10_000_000 * (i + 1)) for i in range(10)]
    rows.append((10, t0 + dt.timedelta(days=20), a, 1, 32_000_000_000))
    df = spark.createDataFrame(rows, WITHDRAWALS)
    store = validator_rollup_store(spark, f"{work_dir}/rollup-small")
    assert store.merge(df.where("withdrawal_index >= 6"), "late-first")
    assert store.merge(df.where("withdrawal_index < 7"), "early")
    assert not store.merge(df.where("withdrawal_index < 7"), "early")
    assert store.merge(df, "everything-again")
    expected = validator_rollup(df.withColumn("subject", F.col("address")))
    assert _same(store.table().select(*expected.columns), expected)


def test_a_batch_is_shuffled_once_to_find_its_new_rows(spark, work_dir):
    # Made-up withdrawals, half of them merged before.
    rows = spark.range(40).selectExpr("id AS withdrawal_index", "timestamp'2024-01-01 00:00:00' AS block_time", "X'01' AS address", "id % 3 AS validator_index", "id AS amount")
    store = validator_rollup_store(spark, f"{work_dir}/rollup-shuffles")
    store.merge(rows.where("withdrawal_index < 20"), "first")
    new = store.new_rows(rows.union(rows), store.latest().ledger_paths)
    assert new._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
    assert sorted(r.withdrawal_index for r in new.collect()) == list(range(20, 40))


def test_rollup_store_on_sample(spark, data_dir, work_dir):
    w = read_withdrawals(spark, f"{data_dir}/odd")
    store = validator_rollup_store(spark, f"{work_dir}/rollup-odd")
    bucket = F.abs(F.xxhash64("withdrawal_index")) % 3
    for i in (2, 0, 1):
        store.merge(w.where(bucket == i), f"b{i}")
    store.merge(w.where(bucket == 0), "b0-again")
    expected = validator_rollup(w.dropDuplicates(["withdrawal_index"]).withColumn("subject", F.col("address")))
    assert _same(store.table().select(*expected.columns), expected)


def test_daily_store_recomputes_touched_days(spark, data_dir, work_dir):
    d = read_deposits(spark, f"{data_dir}/odd")
    store = daily_deposits_store(spark, f"{work_dir}/daily-odd")
    bucket = F.abs(F.xxhash64("deposit_index")) % 3
    for i in (1, 2, 0):
        store.merge(d.where(bucket == i), f"b{i}")
    store.merge(d.where(bucket != 1), "again")
    u = d.dropDuplicates(["deposit_index"])
    expected = u.groupBy(F.col("withdrawal_address").alias("subject"), F.date_trunc("day", "block_time").alias("day")).agg(
        F.count(F.lit(1)).alias("deposits"),
        F.sum("amount_staked").alias("staked_eth"),
        F.countDistinct("tx_from").alias("depositors"),
    )
    got = store.table().select(*expected.columns)
    assert got.count() == expected.count()
    diff = got.alias("g").join(expected.alias("e"), ["subject", "day"]).where(
        (F.col("g.deposits") != F.col("e.deposits"))
        | (F.col("g.depositors") != F.col("e.depositors"))
        | (F.abs(F.coalesce(F.col("g.staked_eth"), F.lit(-1.0)) - F.coalesce(F.col("e.staked_eth"), F.lit(-1.0))) > 1e-9)
    )
    assert diff.count() == 0


def test_a_broken_attempt_at_a_batch_does_not_count(spark, work_dir):
    from stakelens.streaming.sinks import ATTEMPT_COLUMN, BATCH_COLUMN, append_batch, appended_rows, latest_rows

    path = f"{work_dir}/sink"
    rows = spark.createDataFrame([(k, k * 10) for k in range(6)], "k long, v long")
    # What a stop in the middle of a write leaves: some rows, and no record of the attempt.
    half = rows.limit(2).selectExpr("*", f"0L AS {BATCH_COLUMN}", f"'stopped' AS {ATTEMPT_COLUMN}")
    half.write.parquet(f"{path}/rows")
    append_batch(rows, path, 0)
    append_batch(rows, path, 0)  # replayed after it was complete
    append_batch(rows.where("k = 1").selectExpr("k", "v + 1 AS v"), path, 1)
    assert sorted(r.v for r in appended_rows(spark, path).collect()) == [0, 10, 11, 20, 30, 40, 50]
    assert {r.k: r.v for r in latest_rows(spark, path, ["k"]).collect()}[1] == 11


def test_work_root_is_stable_without_the_setting(spark):
    from stakelens import jobs

    assert jobs.output_root(spark) == jobs.output_root(spark)
