"""Plan shape: filters reach the scan, no nested-loop or cartesian joins, no Python UDFs,
no sort-based aggregation of raw rows; and the dashboard table."""

from __future__ import annotations

import contextlib
import inspect
import io

import pytest

from stakelens import jobs
from stakelens.plans import rewards
from stakelens.plans.refresh import REPORTS
from stakelens.sources.readers import read_watchlist, read_withdrawals

WRITES = ("load_", "refresh_")
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython", "SortAggregate")
READ_ONLY = [
    n
    for n, f in inspect.getmembers(jobs, inspect.isfunction)
    if f.__module__ == "stakelens.jobs" and n != "output_root" and not n.startswith(WRITES)
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_forbidden_operators(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    df.collect()
    plan = plan_text(df)
    found = [op for op in FORBIDDEN if op in plan]
    assert not found, f"{name}: {found}"


def test_filters_reach_the_scan(spark, data_dir):
    w = read_withdrawals(spark, f"{data_dir}/sf0.001")
    address = bytes.fromhex("776494bb3ad308a3511aa49547bd55edd49c99f8")
    df = rewards.daily_rewards(w, [address], "2026-07-01")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    plan = out.getvalue()
    assert "LessThan(amount,1000000000)" in plan
    assert "GreaterThanOrEqual(block_time," in plan
    assert "EqualTo(address," in plan or "In(address," in plan


def test_dashboard_shows_all_reports_of_watched_addresses(spark, data_dir):
    """Each value of each report, in the report's order by its unrounded amounts."""
    folder = f"{data_dir}/sf0.01"
    shown = jobs.watchlist_dashboard(spark, folder).collect()
    watched = {bytes(r.address) for r in read_watchlist(spark, folder).collect()}
    cells = {(r.report, bytes(r.address), r.row_no, r.column_no): r for r in shown}
    assert len(cells) == len(shown)
    assert {r.report for r in shown} == set(REPORTS)
    for name in ("top_validators", "daily_rewards", "flow_summary", "staking_services", "monthly_deposit_growth"):
        report = getattr(jobs, name)(spark, folder)
        columns = [c for c in report.columns if c != "subject"]
        wanted: dict[bytes, list] = {}
        for r in report.collect():
            if bytes(r.subject) in watched:
                wanted.setdefault(bytes(r.subject), []).append(r)
        value = lambda r: next((v for v in (r.number_value, r.text_value, r.time_value) if v is not None), None)
        for address, rows in wanted.items():
            got = [[value(cells[name, address, n, i]) for i in range(1, len(columns) + 1)] for n in range(1, len(rows) + 1)]
            assert sorted(map(str, got)) == sorted(str([float(r[c]) if isinstance(r[c], int) else r[c] for c in columns]) for r in rows)
            falling = {"daily_rewards": "day", "monthly_deposit_growth": "month", "top_validators": "rewards_eth", "staking_services": "staked_eth"}
            if name in falling:
                column = [row[columns.index(falling[name])] for row in got]
                assert column == sorted(column, key=lambda v: (v is not None, v), reverse=True)
        assert {k[1] for k in cells if k[0] == name} == set(wanted)
    assert {r.title for r in shown if r.report == "daily_rewards"} >= {"Day"}
