"""Loaders, the data-quality summary, atomic publishing and the report refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from stakelens import jobs
from stakelens.plans.refresh import REPORTS, build_reports, stage_inputs
from stakelens.sources import loaders
from stakelens.sources.publish import current_version, publish, read_published
from stakelens.sources.readers import read_table
from stakelens.sources.schemas import DEPOSITS, TRANSACTIONS, WITHDRAWALS


def test_quality_summary_adds_up(spark, data_dir):
    folder = f"{data_dir}/odd"
    rows = {r.table_name: r for r in jobs.data_quality_summary(spark, folder).collect()}
    assert set(rows) == {"deposits", "withdrawals", "eth_transactions"}
    for name, r in rows.items():
        assert r.rows_read == r.rows_rejected + r.duplicates + r.rows_kept
        clean = loaders.clean_table(read_table(spark, folder, name), name)
        assert clean.count() == r.rows_kept


def test_load_is_repeatable_and_quarantines(spark, data_dir, work_dir):
    folder = f"{data_dir}/sf0.01"
    root = f"{work_dir}/ingest"
    first = loaders.load(spark, folder, "withdrawals", root)
    second = loaders.load(spark, folder, "withdrawals", root)
    assert first.clean.rows == second.clean.rows
    a = spark.read.parquet(first.clean.path)
    b = spark.read.parquet(second.clean.path)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
    q = read_published(spark, root, "quarantine/withdrawals")
    reasons = {r.reject_reason for r in q.select("reject_reason").distinct().collect()}
    assert reasons and None not in reasons
    assert a.select("withdrawal_index").distinct().count() == a.count()


def test_rules_name_the_first_broken_rule(spark):
    # Made-up rows, each breaking a different rule.
    t0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    rows = [
        (1, t0, b"\x01" * 20, 5, 100),
        (2, t0, b"\x01" * 19, 5, 100),
        (3, t0, b"\x01" * 20, 5, -1),
        (None, t0, b"\x01" * 20, 5, 100),
        (5, None, None, 5, 100),
    ]
    df = loaders.checked(spark.createDataFrame(rows, WITHDRAWALS), "withdrawals")
    got = {r.withdrawal_index: r.reject_reason for r in df.collect()}
    assert got == {
        1: None,
        2: "address is not 20 bytes",
        3: "amount is negative",
        None: "withdrawal_index is NULL",
        5: "block_time is NULL",
    }


def test_uncommitted_versions_stay_invisible(spark, work_dir):
    root = f"{work_dir}/publish"
    v1 = publish(spark.range(3), root, "t")
    # Data written without a commit record, as a run stopped part way would leave it.
    spark.range(100).write.parquet(f"{root}/t/data/99999999T999999999999-partial")
    assert current_version(spark, root, "t").version == v1.version
    assert read_published(spark, root, "t").count() == 3
    v2 = publish(spark.range(5), root, "t")
    assert current_version(spark, root, "t").version == v2.version
    assert read_published(spark, root, "t").count() == 5


def test_refresh_publishes_every_report(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    out = {r.report: r.rows for r in jobs.refresh_report_tables(spark, folder).collect()}
    assert set(out) == set(REPORTS)
    root = jobs.output_root(spark)
    for name in REPORTS:
        assert out[name] == getattr(jobs, name)(spark, folder).count()
        assert read_published(spark, root, f"reports/{name}").count() == out[name]


def test_refresh_stages_rows_that_reports_add_up_together(spark, tmp_path):
    start, name = dt.datetime(2025, 1, 1), lambda n: n.to_bytes(20, "big")
    rows = [(i, start + dt.timedelta(days=i), i % 5, name(i % 5), 1000 + i) for i in range(200)]
    withdrawals = spark.createDataFrame([*rows, *rows[:20]], "withdrawal_index long, block_time timestamp, validator_index long, address binary, amount long")
    none = spark.createDataFrame([], "deposit_index long")
    no_transfers = spark.createDataFrame([], "tx_hash binary, from_address binary, to_address binary")
    coalesced = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(coalesced)
    spark.conf.set(coalesced, "false")
    try:
        staged = stage_inputs(none, withdrawals, no_transfers, str(tmp_path))[1]
    finally:
        spark.conf.set(coalesced, before)
    assert staged.count() == 200
    files = staged.select("validator_index", F.input_file_name().alias("file")).groupBy("validator_index").agg(F.countDistinct("file").alias("n"))
    assert {r.n for r in files.collect()} == {1}


def test_reports_share_what_is_added_up_once(spark, tmp_path):
    """Few reports read single rows; missing values count in sums as they do in these."""
    day, a = dt.datetime(2026, 6, 1, tzinfo=dt.timezone.utc), b"\x01" * 20
    # Made-up withdrawals: of two validators, an unknown one, without an amount, exits and no rewards.
    rows = [
        (0, day, a, 7, 500), (1, day + dt.timedelta(days=2), a, 7, 700), (2, day, a, 8, 32_000_000_000), (3, day, a, None, 100),
        (4, day, a, 9, None), (5, day, b"\x02" * 20, 9, 33_000_000_000), (6, day, None, 5, 40), (6, day, None, 5, 40),
    ]
    tables = (spark.createDataFrame([], DEPOSITS), spark.createDataFrame(rows, WITHDRAWALS), spark.createDataFrame([], TRANSACTIONS))
    staged = stage_inputs(*tables, str(tmp_path))
    reports = build_reports(*staged, str(tmp_path))
    readers = lambda table: {name for name, report in reports.items() if set(table.inputFiles()) & set(report.inputFiles())}
    assert readers(staged[1]) == {"daily_rewards"}
    assert readers(staged[2]) == {"monthly_flows", "top_counterparties", "transfer_size_distribution"}

    by_subject = lambda name, *columns: {r[0] and bytes(r[0]): tuple(r)[1:] for r in reports[name].select("subject", *columns).collect()}
    assert by_subject("staking_overview", "validators", "withdrawals", "withdrawn_eth") == {
        a: (3, 5, 32.0), b"\x02" * 20: (1, 1, 33.0), None: (1, 1, 0.0)
    }
    assert by_subject("reward_summary", "reward_events", "earning_validators", "avg_reward_eth", "days_earning") == {
        a: (3, 1, 0.0, 2), b"\x02" * 20: (0, 0, None, None), None: (1, 1, 0.0, 0)
    }
