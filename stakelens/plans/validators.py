"""Validator reports, all built on one per-validator rollup of the withdrawals.

Two exit rules coexist on purpose: a validator whose largest single withdrawal is at
least 30 ETH counts as exited in the summary, top list and cohorts, while the lifecycle
classes start full exits at 32.5 ETH, so a 32 ETH exit is a partial exit there.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.classifiers import (
    EXIT_THRESHOLD_GWEI,
    FULL_EXIT_GWEI,
    REWARD_LIMIT_GWEI,
    exit_status,
    lifecycle_status,
)
from stakelens.functions.finance import annualized, reward_roi
from stakelens.functions.numeric import (
    DAYS_PER_YEAR,
    GWEI_PER_ETH,
    as_of_instant,
    gwei_to_eth,
    month_start,
    quarter_start,
    round_half_away,
    safe_div,
    ts_lit,
    whole_days,
)
from stakelens.operators.combine import combine_summaries
from stakelens.operators.quantiles import histogram_lower_median, with_histogram_ranks
from stakelens.operators.rollups import active_flag, exited_flag
from stakelens.operators.rollups import validator_rollup as rollup_withdrawals
from stakelens.operators.scope import Addresses
from stakelens.operators.series import running_total, top_k
from stakelens.plans._inputs import requested_subjects, withdrawals_of

# Stake assumed per validator for per-validator returns.
VALIDATOR_STAKE_ETH = 32.0


def validator_rollup(
    withdrawals: DataFrame, addresses: Addresses = None, *, deduplicated: bool = False, rollup: DataFrame | None = None
) -> DataFrame:
    """One row per ``(subject, validator_index)``: counts, totals, rewards, peak and span.

    Reports pass on a ``rollup`` of the same withdrawals that is stored already, if they have one.
    """
    return rollup_withdrawals(withdrawals_of(withdrawals, addresses, deduplicated)) if rollup is None else rollup


def validator_measures(rollup: DataFrame) -> DataFrame:
    """Unrounded per-subject validator summary over a rollup."""
    return rollup.groupBy("subject").agg(
        F.count(F.lit(1)).alias("validators"),
        F.sum(exited_flag()).alias("exited"),
        F.sum(active_flag()).alias("active"),
        F.avg("withdrawals").alias("avg_withdrawals"),
        safe_div(F.sum("rewards_gwei"), F.count(F.lit(1)) * F.lit(float(GWEI_PER_ETH))).alias("avg_rewards"),
        gwei_to_eth(F.sum("rewards_gwei")).alias("rewards"),
        F.min("first_activity").alias("first_activity"),
        F.max("last_activity").alias("last_activity"),
        F.avg(whole_days("first_activity", "last_activity")).alias("avg_days_active"),
    )


def present_validator_summary(m: DataFrame, *lead: str) -> DataFrame:
    return m.select(
        *lead,
        "validators",
        "exited",
        "active",
        round_half_away("avg_withdrawals", 1).alias("avg_withdrawals"),
        round_half_away("avg_rewards", 6).alias("avg_rewards_eth"),
        round_half_away("rewards", 2).alias("rewards_eth"),
        "first_activity",
        "last_activity",
        round_half_away("avg_days_active", 0).alias("avg_days_active"),
    )


def validator_summary(withdrawals: DataFrame, addresses: Addresses = None, *, deduplicated: bool = False, rollup: DataFrame | None = None) -> DataFrame:
    """Per subject: validators, exited and active counts, per-validator averages.

    With literal addresses every requested subject gets a row, one without withdrawals
    having 0 validators and NULL elsewhere.
    """
    m = validator_measures(validator_rollup(withdrawals, addresses, deduplicated=deduplicated, rollup=rollup))
    base = requested_subjects(withdrawals.sparkSession, addresses)
    if base is not None:
        m = combine_summaries(base, m).fillna(0, subset=["validators"])
    return present_validator_summary(m, "subject")


def validator_status_breakdown(withdrawals: DataFrame, addresses: Addresses = None, *, deduplicated: bool = False, rollup: DataFrame | None = None) -> DataFrame:
    """Per subject, validators in four lifecycle classes with withdrawal and reward totals."""
    r = validator_rollup(withdrawals, addresses, deduplicated=deduplicated, rollup=rollup).withColumn(
        "status", lifecycle_status("peak_gwei", "rewards_gwei")
    )
    g = r.groupBy("subject", "status").agg(
        F.count(F.lit(1)).alias("validators"),
        F.sum("withdrawn_gwei").alias("_withdrawn"),
        F.sum("rewards_gwei").alias("_rewards"),
        F.avg("withdrawals").alias("_avg_withdrawals"),
        F.min("first_activity").alias("first_activity"),
        F.max("last_activity").alias("last_activity"),
    )
    n = F.col("validators") * F.lit(float(GWEI_PER_ETH))
    return g.select(
        "subject",
        "status",
        "validators",
        round_half_away(safe_div(F.col("_withdrawn"), n), 4).alias("avg_withdrawn_eth"),
        round_half_away(safe_div(F.col("_rewards"), n), 6).alias("avg_rewards_eth"),
        round_half_away(gwei_to_eth("_withdrawn"), 2).alias("withdrawn_eth"),
        round_half_away(gwei_to_eth("_rewards"), 2).alias("rewards_eth"),
        round_half_away("_avg_withdrawals", 1).alias("avg_withdrawals"),
        "first_activity",
        "last_activity",
    )


def _validator_performance(r: DataFrame) -> DataFrame:
    days = whole_days("first_activity", "last_activity") + 1
    rewards = gwei_to_eth("rewards_gwei")
    return r.withColumn("days_active", days.cast("long")).withColumn("_rewards", rewards).withColumn(
        "_annualized", annualized("_rewards", "days_active")
    )


def top_validators(withdrawals: DataFrame, addresses: Addresses = None, k: int = 10, *, deduplicated: bool = False, rank_col: str | None = None, rollup: DataFrame | None = None) -> DataFrame:
    """Per subject, the ``k`` validators with the highest rewards (above 0).

    Ties go to the lower validator index. ``days_active`` counts both end days, so a
    single reward is annualized at 365.25 times its amount.
    """
    r = validator_rollup(withdrawals, addresses, deduplicated=deduplicated, rollup=rollup).where(F.col("rewards_gwei") > 0)
    top = top_k(r, k, [F.col("rewards_gwei").desc(), F.col("validator_index").asc()], rank_col=rank_col or "_rank")
    p = _validator_performance(top)
    return p.select(
        "subject",
        "validator_index",
        round_half_away("_rewards", 6).alias("rewards_eth"),
        "withdrawals",
        "days_active",
        round_half_away("_annualized", 6).alias("annualized_eth"),
        round_half_away(reward_roi("_rewards", F.lit(VALIDATOR_STAKE_ETH)), 4).alias("rewards_roi_pct"),
        exit_status("peak_gwei").alias("status"),
        "first_activity",
        "last_activity",
        *([rank_col] if rank_col else []),
    )


def _cohort_measures(r: DataFrame, keys: list[str]) -> DataFrame:
    return r.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("validators"),
        F.sum(exited_flag()).alias("exited"),
        F.sum(active_flag()).alias("active"),
        F.sum("rewards_gwei").alias("_rewards"),
        F.avg("withdrawals").alias("_avg_withdrawals"),
    )


def _present_cohorts(g: DataFrame, *lead: str) -> DataFrame:
    n = F.col("validators") * F.lit(float(GWEI_PER_ETH))
    avg_rewards = safe_div(F.col("_rewards"), n)
    return g.select(
        *lead,
        round_half_away(gwei_to_eth("_rewards"), 2).alias("rewards_eth"),
        round_half_away(avg_rewards, 6).alias("avg_rewards_eth"),
        round_half_away("_avg_withdrawals", 1).alias("avg_withdrawals"),
        round_half_away(avg_rewards / F.lit(VALIDATOR_STAKE_ETH) * 100, 4).alias("avg_roi_pct"),
    )


def validator_cohorts(withdrawals: DataFrame, addresses: Addresses = None, *, deduplicated: bool = False, rollup: DataFrame | None = None) -> DataFrame:
    """Per subject, validators grouped by the UTC quarter of their first withdrawal."""
    r = validator_rollup(withdrawals, addresses, deduplicated=deduplicated, rollup=rollup).withColumn(
        "cohort", quarter_start("first_activity")
    )
    g = _cohort_measures(r, ["subject", "cohort"])
    return _present_cohorts(g, "subject", "cohort", "validators", "exited", "active")


def network_validator_cohorts(withdrawals: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """All validators grouped by quarter of first withdrawal, with exits and mean return."""
    r = validator_rollup(withdrawals, None, deduplicated=deduplicated).withColumn("cohort", quarter_start("first_activity"))
    g = _cohort_measures(r, ["cohort"]).join(
        r.groupBy("cohort").agg(F.countDistinct("subject").alias("subjects")), "cohort"
    )
    return _present_cohorts(g, "cohort", "validators", "subjects", "exited", "active")


def network_top_validators(withdrawals: DataFrame, k: int = 100, *, deduplicated: bool = False) -> DataFrame:
    """The ``k`` validators with the highest lifetime rewards across all addresses."""
    r = validator_rollup(withdrawals, None, deduplicated=deduplicated).where(F.col("rewards_gwei") > 0)
    top = top_k(r, k, [F.col("rewards_gwei").desc(), F.col("validator_index").asc()], partition=(), rank_col="rank")
    p = _validator_performance(top)
    return p.select(
        "validator_index",
        "subject",
        "rewards_gwei",
        "withdrawals",
        "days_active",
        round_half_away("_annualized", 6).alias("annualized_eth"),
        exit_status("peak_gwei").alias("status"),
        "rank",
    )


def validator_lifecycle(withdrawals: DataFrame, addresses: Addresses = None, *, deduplicated: bool = False) -> DataFrame:
    """Per validator: first activity, exit time, both exit classes, withdrawals after exit.

    The exit time is a window over each validator's own withdrawals; the aggregation
    that follows reuses the window's partitioning, so the rows are shuffled once.
    """
    w = withdrawals_of(withdrawals, addresses, deduplicated)
    per_validator = Window.partitionBy("subject", "validator_index")
    is_exit = F.col("amount") >= F.lit(EXIT_THRESHOLD_GWEI)
    w = w.withColumn("_exit_time", F.min(F.when(is_exit, F.col("block_time"))).over(per_validator))
    g = w.groupBy("subject", "validator_index").agg(
        F.min("block_time").alias("first_activity"),
        F.max("block_time").alias("last_activity"),
        F.first("_exit_time").alias("exit_time"),
        F.count(F.when(F.col("block_time") > F.col("_exit_time"), 1)).alias("_after"),
        F.max("amount").alias("_peak"),
        F.sum(F.when(F.col("amount") < F.lit(REWARD_LIMIT_GWEI), F.col("amount")).otherwise(0)).alias("_rewards"),
    )
    return g.select(
        "subject",
        "validator_index",
        "first_activity",
        "last_activity",
        "exit_time",
        F.when(F.col("exit_time").isNotNull(), F.col("_after")).alias("after_exit"),
        exit_status("_peak").alias("exit_status"),
        lifecycle_status("_peak", "_rewards").alias("lifecycle_status"),
    )


def reward_gaps(withdrawals: DataFrame, min_gap_days: int = 14, addresses: Addresses = None, *, deduplicated: bool = False) -> DataFrame:
    """Periods of more than ``min_gap_days`` x 24 hours in which a validator got no withdrawal.

    A window over each validator's withdrawals, ordered by time; a validator's rows are
    bounded by the ledger's time span, not by the size of its address.
    """
    w = withdrawals_of(withdrawals, addresses, deduplicated).select("subject", "validator_index", "block_time")
    order = Window.partitionBy("subject", "validator_index").orderBy("block_time")
    w = w.withColumn("gap_start", F.lag("block_time").over(order))
    gap_micros = F.unix_micros("block_time") - F.unix_micros("gap_start")
    limit = F.lit(min_gap_days * 86_400_000_000)
    return w.where(gap_micros > limit).select(
        "subject",
        "validator_index",
        "gap_start",
        F.col("block_time").alias("gap_end"),
        whole_days("gap_start", "block_time").alias("gap_days"),
    )


def idle_validators(
    withdrawals: DataFrame,
    as_of: dt.date | str | None = None,
    idle_days: int = 30,
    addresses: Addresses = None,
    *,
    deduplicated: bool = False,
) -> DataFrame:
    """Validators not exited whose last withdrawal before ``as_of`` is over ``idle_days`` old."""
    at = as_of_instant(as_of)
    until = ts_lit(at)
    before = F.col("block_time") < until
    w = withdrawals_of(withdrawals, addresses, deduplicated)
    g = w.groupBy("subject", "validator_index").agg(
        F.max("amount").alias("_peak"),
        F.max(F.when(before, F.col("block_time"))).alias("last_activity"),
        F.count(F.when(before, 1)).alias("withdrawals"),
        F.sum(
            F.when(before & (F.col("amount") < F.lit(REWARD_LIMIT_GWEI)), F.col("amount")).otherwise(F.lit(0).cast("long"))
        ).alias("rewards_gwei"),
    )
    idle_since = ts_lit(at - dt.timedelta(days=idle_days))
    return g.where(
        (F.col("_peak") < F.lit(EXIT_THRESHOLD_GWEI))
        & F.col("last_activity").isNotNull()
        & (F.col("last_activity") < idle_since)
    ).select(
        "subject",
        "validator_index",
        "last_activity",
        whole_days("last_activity", until).alias("idle_days_count"),
        "withdrawals",
        "rewards_gwei",
    )


def _exits(withdrawals: DataFrame, deduplicated: bool) -> DataFrame:
    """Each validator's exit: its earliest withdrawal of at least 30 ETH (largest on a tie).

    Exit-sized withdrawals are few (about one per validator), so the earliest time is
    found with a hash aggregate and joined back to pick the largest amount at that time.
    """
    w = withdrawals_of(withdrawals, None, deduplicated, where=F.col("amount") >= F.lit(EXIT_THRESHOLD_GWEI))
    keys = ["subject", "validator_index"]
    first = w.groupBy(*keys).agg(F.min("block_time").alias("exit_time"))
    at_first = w.join(first, keys).where(F.col("block_time") == F.col("exit_time"))
    return at_first.groupBy(*keys, "exit_time").agg(F.max("amount").alias("exit_gwei"))


def network_monthly_exits(withdrawals: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Validator exits per calendar month across the network, with the ETH they paid out."""
    e = _exits(withdrawals, deduplicated)
    return e.groupBy(month_start("exit_time").alias("month")).agg(
        F.count(F.lit(1)).alias("exits"),
        F.countDistinct("subject").alias("subjects"),
        F.sum("exit_gwei").alias("exit_gwei"),
        F.count(F.when(F.col("exit_gwei") >= F.lit(FULL_EXIT_GWEI), 1)).alias("full_exits"),
    )


def monthly_active_validators(withdrawals: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """At each month end: validators started, exited and still active.

    Every month from the first to the last withdrawal gets a row: the months come from
    ``sequence`` over the overall time range, one small row per month.
    """
    w = withdrawals_of(withdrawals, None, deduplicated)
    is_exit = F.col("amount") >= F.lit(EXIT_THRESHOLD_GWEI)
    per_validator = w.groupBy("subject", "validator_index").agg(
        F.min("block_time").alias("_start"),
        F.min(F.when(is_exit, F.col("block_time"))).alias("_exit"),
        F.max("block_time").alias("_last"),
    )
    starts = per_validator.groupBy(month_start("_start").alias("month")).agg(F.count(F.lit(1)).alias("new_validators"))
    exits = (
        per_validator.where(F.col("_exit").isNotNull())
        .groupBy(month_start("_exit").alias("month"))
        .agg(F.count(F.lit(1)).alias("new_exits"))
    )
    span = per_validator.agg(F.min("_start").alias("_lo"), F.max("_last").alias("_hi"))
    months = span.select(
        F.explode(
            F.sequence(
                F.to_date(month_start("_lo")), F.to_date(month_start("_hi")), F.expr("INTERVAL 1 MONTH")
            )
        ).alias("_m")
    ).select(F.col("_m").cast("timestamp").alias("month"))
    series = months.join(starts, "month", "left").join(exits, "month", "left").fillna(
        0, subset=["new_validators", "new_exits"]
    )
    started = running_total("new_validators", ["month"], partition=())
    exited = running_total("new_exits", ["month"], partition=())
    return series.select(
        "month",
        started.alias("started"),
        exited.alias("exited"),
        (started - exited).alias("active"),
        F.col("new_validators").cast("long").alias("new_validators"),
        F.col("new_exits").cast("long").alias("new_exits"),
    )


def validator_exit_latency(withdrawals: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Per exited validator: its exit, its last reward sweep before it and the gap between.

    The exit is the earliest withdrawal of at least 30 ETH (the largest on a tie). Reward
    sweeps (withdrawals under 1 ETH) strictly before the exit are joined by validator and
    aggregated; a validator that exits without a prior sweep has NULL sweep columns and
    0 sweeps. The join moves the reward rows once, keyed by validator, so no address
    concentrates in one task.
    """
    exits = _exits(withdrawals, deduplicated)
    keys = ["subject", "validator_index"]
    rewards = withdrawals_of(
        withdrawals, None, deduplicated, where=F.col("amount") < F.lit(REWARD_LIMIT_GWEI),
        columns=["block_time", "validator_index", "amount"],
    ).select(*keys, "block_time", "amount")
    before = rewards.join(exits.select(*keys, "exit_time"), keys).where(F.col("block_time") < F.col("exit_time"))
    sweeps = before.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("sweeps_before_exit"),
        F.max("block_time").alias("last_sweep"),
        F.sum("amount").alias("rewards_before_exit_gwei"),
    )
    out = exits.join(sweeps, keys, "left").fillna(0, subset=["sweeps_before_exit", "rewards_before_exit_gwei"])
    return out.select(
        *keys,
        "exit_time",
        "exit_gwei",
        "last_sweep",
        "sweeps_before_exit",
        "rewards_before_exit_gwei",
        whole_days("last_sweep", "exit_time").alias("days_since_last_sweep"),
    )


def network_exit_latency(withdrawals: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Per UTC month of exit: exits, exits with a prior sweep, and the lower median and
    mean of the whole days from the last reward sweep to the exit payment.

    The latencies are whole days within the ledger's time span, so one aggregation
    into a histogram of (month, days) counts carries every measure; the median is read
    from running sums over that histogram, which stays small at any data volume.
    """
    lat = validator_exit_latency(withdrawals, deduplicated=deduplicated)
    days = F.col("days_since_last_sweep")
    hist = lat.groupBy(month_start("exit_time").alias("month"), days.alias("days")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    with_sweep = F.when(F.col("days").isNotNull(), F.col("_c"))
    g = with_histogram_ranks(hist, ["month"], "days", "_c").groupBy("month").agg(
        F.sum("_c").alias("exits"),
        F.coalesce(F.sum(with_sweep), F.lit(0).cast("long")).alias("exits_after_sweep"),
        safe_div(F.sum(F.col("days") * F.col("_c")), F.sum(with_sweep)).alias("mean_days"),
        histogram_lower_median("days").alias("median_days"),
    )
    return g.select(
        "month",
        "exits",
        "exits_after_sweep",
        F.col("median_days").cast("long").alias("median_days"),
        round_half_away("mean_days", 2).alias("mean_days"),
    )


def network_reward_rate(withdrawals: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Network staking yield per calendar month, from the validators that earned in it.

    Columns: ``month``, ``reward_events``, ``earning_validators`` (validators with a
    reward sweep that month), ``rewards_eth``, ``per_validator_eth`` and ``apr_pct``:
    rewards over 32 ETH per earning validator, scaled from the month's days to a year.
    The distinct validators are counted by a two-level aggregation, first by month and
    validator (combined map-side, so a hot address adds one row per validator and
    task), then by month.
    """
    w = withdrawals_of(
        withdrawals, None, deduplicated, where=F.col("amount") < F.lit(REWARD_LIMIT_GWEI),
        columns=["block_time", "validator_index", "amount"],
    )
    per_validator = w.groupBy(month_start().alias("month"), "validator_index").agg(
        F.count(F.lit(1)).alias("_events"), F.sum("amount").alias("_gwei")
    )
    monthly = per_validator.groupBy("month").agg(
        F.sum("_events").alias("reward_events"),
        F.count(F.lit(1)).alias("earning_validators"),
        F.sum("_gwei").alias("_gwei"),
    )
    rewards = gwei_to_eth("_gwei")
    days = F.datediff(F.add_months(F.col("month"), 1), F.col("month"))
    stake = F.col("earning_validators") * F.lit(VALIDATOR_STAKE_ETH)
    apr = safe_div(rewards, stake) * F.lit(DAYS_PER_YEAR) / days * 100
    return monthly.select(
        "month",
        "reward_events",
        "earning_validators",
        round_half_away(rewards, 6).alias("rewards_eth"),
        round_half_away(safe_div(rewards, F.col("earning_validators")), 6).alias("per_validator_eth"),
        round_half_away(apr, 2).alias("apr_pct"),
    )


MICROS_PER_DAY = 86_400_000_000.0


def validator_sweep_regularity(withdrawals: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Per validator: gaps between consecutive reward sweeps, their lower median, 95th
    percentile, largest and latest, and whether the latest gap is over twice the median.

    A validator's sweeps are bounded by the ledger's time span (one every few days),
    not by data volume or the size of its address, so the gaps and their exact ranks
    come from windows over each validator's own rows: one shuffle by validator, one
    sort, one aggregation.
    """
    keys = ["subject", "validator_index"]
    w = withdrawals_of(
        withdrawals, None, deduplicated, where=F.col("amount") < F.lit(REWARD_LIMIT_GWEI),
        columns=["block_time", "validator_index"],
    ).select(*keys, "block_time")
    by_time = Window.partitionBy(*keys).orderBy("block_time")
    gaps = (
        w.withColumn("_prev", F.lag("block_time").over(by_time))
        .where(F.col("_prev").isNotNull())
        .withColumn("gap_days", (F.unix_micros("block_time") - F.unix_micros("_prev")) / F.lit(MICROS_PER_DAY))
    )
    by_gap = Window.partitionBy(*keys).orderBy("gap_days")
    ranked = gaps.withColumn("_rank", F.row_number().over(by_gap)).withColumn(
        "_n", F.count(F.lit(1)).over(Window.partitionBy(*keys))
    )
    g = ranked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("gaps"),
        F.max(F.when(F.col("_rank") == F.ceil(F.col("_n") * 0.5), F.col("gap_days"))).alias("median_gap_days"),
        F.max(F.when(F.col("_rank") == F.ceil(F.col("_n") * 0.95), F.col("gap_days"))).alias("p95_gap_days"),
        F.max("gap_days").alias("max_gap_days"),
        F.max_by("gap_days", "block_time").alias("last_gap_days"),
    )
    return g.select(
        *keys,
        "gaps",
        "median_gap_days",
        "p95_gap_days",
        "max_gap_days",
        "last_gap_days",
        (F.col("last_gap_days") > 2 * F.col("median_gap_days")).alias("slowing"),
    )
