"""Reward reports: totals and APR, daily and monthly rewards, APR history and ratings.

A reward is a withdrawal strictly below 1 ETH (10^9 gwei); exactly 1 ETH is not one, and
neither is the surplus inside an exit payment. Reward sums stay exact gwei until the
final conversion to ETH.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.classifiers import REWARD_LIMIT_GWEI, apr_rating
from stakelens.functions.finance import estimated_apr, net_roi, reward_roi
from stakelens.functions.numeric import (
    as_of_instant,
    day_start,
    eth_sum,
    gwei_to_eth,
    month_start,
    round_half_away,
    safe_div,
    ts_lit,
    whole_days,
)
from stakelens.operators.combine import combine_summaries, full_combine
from stakelens.operators.quantiles import histogram_lower_median, lower_median, with_histogram_ranks
from stakelens.operators.rollups import reward_rollup
from stakelens.operators.scope import Addresses, reward_withdrawals, trailing_days
from stakelens.operators.series import moving_average, running_total, top_k
from stakelens.plans._inputs import deposits_of, requested_subjects, withdrawals_of
from stakelens.session import ensure_checkpoint_dir

LOOKBACK_DAYS = 90


def _is_reward():
    return F.col("amount") < F.lit(REWARD_LIMIT_GWEI)


def reward_measures(
    deposits: DataFrame,
    withdrawals: DataFrame,
    addresses: Addresses = None,
    as_of: dt.date | str | None = None,
    *,
    deduplicated: bool = False,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Unrounded reward summary per subject (every address of deposits or withdrawals).

    One rollup of the withdrawals by validator gives both the reward measures and the
    withdrawal total, so the table is scanned once, or not at all if its ``rollup`` is given.
    """
    until = ts_lit(as_of_instant(as_of))
    staked = deposits_of(deposits, addresses, deduplicated, columns=["amount_staked"]).groupBy("subject").agg(
        eth_sum("amount_staked").alias("staked")
    )
    if rollup is None:
        rollup = reward_rollup(withdrawals_of(withdrawals, addresses, deduplicated))
    earning = F.col("reward_events") > 0
    w = rollup.groupBy("subject").agg(
        F.sum("reward_events").alias("reward_events"),
        F.sum(F.when(earning, F.col("rewards_gwei"))).alias("rewards_gwei"),
        F.count(F.when(earning, F.col("validator_index"))).alias("earning_validators"),
        F.min("first_reward").alias("first_reward"),
        F.max("last_reward").alias("last_reward"),
        F.sum("withdrawn_gwei").alias("withdrawn_gwei"),
    )
    base = requested_subjects(deposits.sparkSession, addresses)
    joined = full_combine(staked, w) if base is None else combine_summaries(base, staked, w)
    joined = joined.fillna(0, subset=["reward_events", "earning_validators"])
    rewards = gwei_to_eth("rewards_gwei")
    withdrawn = gwei_to_eth("withdrawn_gwei")
    apr = estimated_apr(rewards, F.col("staked"), F.col("first_reward"), until)
    return joined.select(
        "subject",
        "reward_events",
        rewards.alias("rewards"),
        safe_div(F.col("rewards_gwei"), F.col("reward_events") * F.lit(float(REWARD_LIMIT_GWEI))).alias("avg_reward"),
        "earning_validators",
        "staked",
        withdrawn.alias("withdrawn"),
        reward_roi(rewards, F.col("staked")).alias("rewards_roi"),
        net_roi(withdrawn, F.col("staked")).alias("net_roi"),
        apr.alias("apr"),
        "first_reward",
        "last_reward",
        whole_days("first_reward", "last_reward").alias("days_earning"),
    )


def present_reward_summary(m: DataFrame, *lead: str) -> DataFrame:
    """Round the measures of :func:`reward_measures` into the report's columns."""
    return m.select(
        *lead,
        "reward_events",
        round_half_away("rewards", 4).alias("rewards_eth"),
        round_half_away("avg_reward", 6).alias("avg_reward_eth"),
        "earning_validators",
        round_half_away("staked", 2).alias("staked_eth"),
        round_half_away("withdrawn", 2).alias("withdrawn_eth"),
        round_half_away("rewards_roi", 2).alias("rewards_roi_pct"),
        round_half_away("net_roi", 2).alias("net_roi_pct"),
        round_half_away("apr", 2).alias("apr_pct"),
        "first_reward",
        "last_reward",
        "days_earning",
        apr_rating("apr").alias("rating"),
    )


def reward_summary(
    deposits: DataFrame,
    withdrawals: DataFrame,
    addresses: Addresses = None,
    as_of: dt.date | str | None = None,
    *,
    deduplicated: bool = False,
    rollup: DataFrame | None = None,
) -> DataFrame:
    """Reward totals, return on stake, estimated APR and a rating per subject.

    ``as_of`` (a date taken at 00:00 UTC, default 2026-07-01) replaces "today" in the APR
    only; later rows still count.
    """
    m = reward_measures(deposits, withdrawals, addresses, as_of, deduplicated=deduplicated, rollup=rollup)
    return present_reward_summary(m, "subject")


def daily_rewards(
    withdrawals: DataFrame,
    addresses: Addresses = None,
    as_of: dt.date | str | None = None,
    lookback_days: int = LOOKBACK_DAYS,
    *,
    deduplicated: bool = False,
) -> DataFrame:
    """Recent daily rewards per subject with 7- and 30-row moving averages.

    The time filter (from 00:00 UTC ``lookback_days`` before ``as_of``, no upper bound)
    runs first and reaches the scan; the averages then count rows, so empty days are
    skipped and the first rows average over fewer days.
    """
    recent = trailing_days(reward_withdrawals(withdrawals), as_of_instant(as_of), lookback_days)
    w = withdrawals_of(recent, addresses, deduplicated)
    daily = w.groupBy("subject", day_start().alias("day")).agg(
        F.count(F.lit(1)).alias("reward_events"),
        F.countDistinct("validator_index").alias("validators"),
        F.sum("amount").alias("_gwei"),
    )
    eth = gwei_to_eth("_gwei")
    daily = daily.withColumn("_eth", eth)
    return daily.select(
        "subject",
        "day",
        "reward_events",
        "validators",
        round_half_away("_eth", 6).alias("rewards_eth"),
        round_half_away(safe_div(F.col("_eth"), F.col("validators")), 6).alias("per_validator_eth"),
        round_half_away(moving_average("_eth", 7, ["day"]), 6).alias("moving_avg_7"),
        round_half_away(moving_average("_eth", 30, ["day"]), 6).alias("moving_avg_30"),
    )


def monthly_rewards(withdrawals: DataFrame, addresses: Addresses = None, *, deduplicated: bool = False) -> DataFrame:
    """Rewards per subject and calendar month over all history, with cumulative gwei."""
    w = withdrawals_of(withdrawals, addresses, deduplicated, where=_is_reward())
    monthly = w.groupBy("subject", month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("reward_events"),
        F.countDistinct("validator_index").alias("validators"),
        F.sum("amount").alias("rewards_gwei"),
    )
    return monthly.select(
        "subject",
        "month",
        "reward_events",
        "validators",
        "rewards_gwei",
        running_total("rewards_gwei", ["month"]).alias("cumulative_gwei"),
        round_half_away(safe_div(gwei_to_eth("rewards_gwei"), F.col("validators")), 6).alias("per_validator_eth"),
    )


def calendar_moving_rewards(withdrawals: DataFrame, addresses: Addresses = None, *, deduplicated: bool = False) -> DataFrame:
    """Daily rewards with 7- and 30-calendar-day moving averages (empty days count as 0).

    RANGE frames over the day number sum exactly the calendar days in the window, so no
    calendar of empty days has to be generated.
    """
    w = withdrawals_of(withdrawals, addresses, deduplicated, where=_is_reward())
    daily = w.groupBy("subject", day_start().alias("day")).agg(F.sum("amount").alias("_gwei"))
    daily = daily.withColumn("_day_no", F.unix_date(F.to_date("day")))
    base = Window.partitionBy("subject").orderBy("_day_no")
    sum7 = F.sum("_gwei").over(base.rangeBetween(-6, 0))
    sum30 = F.sum("_gwei").over(base.rangeBetween(-29, 0))
    return daily.select(
        "subject",
        "day",
        round_half_away(gwei_to_eth("_gwei"), 6).alias("rewards_eth"),
        round_half_away(gwei_to_eth(sum7) / 7, 6).alias("avg_7d"),
        round_half_away(gwei_to_eth(sum30) / 30, 6).alias("avg_30d"),
    )


def network_daily_rewards(withdrawals: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Network-wide rewards per UTC day: events, earning validators and addresses, total."""
    w = withdrawals_of(withdrawals, None, deduplicated, where=_is_reward())
    daily = w.groupBy(day_start().alias("day")).agg(
        F.count(F.lit(1)).alias("reward_events"),
        F.countDistinct("validator_index").alias("validators"),
        F.countDistinct("address").alias("subjects"),
        F.sum("amount").alias("rewards_gwei"),
    )
    return daily.select(
        "day",
        "reward_events",
        "validators",
        "subjects",
        "rewards_gwei",
        round_half_away(safe_div(gwei_to_eth("rewards_gwei"), F.col("validators")), 6).alias("per_validator_eth"),
        running_total("rewards_gwei", ["day"], partition=()).alias("cumulative_gwei"),
    )


def monthly_apr_history(
    deposits: DataFrame, withdrawals: DataFrame, addresses: Addresses = None, *, deduplicated: bool = False
) -> DataFrame:
    """Estimated APR per subject as it stood at the end of each month with a reward.

    Monthly deposit and reward totals are merged into one series per subject; running
    sums over it give the stake and rewards before each month's end (the cutoff), and
    the APR runs from the subject's first reward to that cutoff.
    """
    dep = deposits_of(deposits, addresses, deduplicated, columns=["block_time", "amount_staked"]).groupBy(
        "subject", month_start().alias("month")
    ).agg(
        eth_sum("amount_staked").alias("_dep")
    )
    rew = withdrawals_of(withdrawals, addresses, deduplicated, where=_is_reward()).groupBy(
        "subject", month_start().alias("month")
    ).agg(F.sum("amount").alias("_rew"), F.min("block_time").alias("_first"), F.count(F.lit(1)).alias("_events"))
    series = dep.join(rew, ["subject", "month"], "full")
    w_all = Window.partitionBy("subject")
    series = (
        series.withColumn("_staked", running_total("_dep", ["month"]))
        .withColumn("_rewards", running_total("_rew", ["month"]))
        .withColumn("_first_reward", F.min("_first").over(w_all))
        .where(F.col("_events") > 0)
    )
    cutoff = F.add_months(F.col("month"), 1).cast("timestamp")
    rewards = gwei_to_eth("_rewards")
    apr = estimated_apr(rewards, F.col("_staked"), F.col("_first_reward"), cutoff)
    return series.select(
        "subject",
        "month",
        round_half_away("_staked", 2).alias("staked_eth"),
        round_half_away(rewards, 4).alias("rewards_eth"),
        round_half_away(apr, 2).alias("apr_pct"),
        apr_rating(apr).alias("rating"),
    )


def apr_rating_distribution(
    deposits: DataFrame,
    withdrawals: DataFrame,
    as_of: dt.date | str | None = None,
    *,
    deduplicated: bool = False,
) -> DataFrame:
    """How many subjects fall in each APR rating, with their stake, rewards and median APR."""
    ensure_checkpoint_dir(deposits.sparkSession)
    # The measures feed the totals and several passes of the exact median: write them
    # once to the checkpoint folder instead of recomputing the de-duplicated joins.
    m = (
        reward_measures(deposits, withdrawals, None, as_of, deduplicated=deduplicated)
        .select(apr_rating("apr").alias("rating"), "apr", "staked", "rewards")
        .checkpoint()
    )
    grouped = m.groupBy("rating").agg(
        F.count(F.lit(1)).alias("subjects"),
        F.sum("staked").alias("_staked"),
        F.sum("rewards").alias("_rewards"),
    )
    medians = lower_median(m, ["rating"], "apr", "_median")
    return grouped.join(medians, "rating", "left").select(
        "rating",
        "subjects",
        round_half_away("_staked", 2).alias("staked_eth"),
        round_half_away("_rewards", 4).alias("rewards_eth"),
        round_half_away("_median", 2).alias("median_apr_pct"),
    )


def top_subjects_by_apr(
    deposits: DataFrame,
    withdrawals: DataFrame,
    as_of: dt.date | str | None = None,
    k: int = 100,
    *,
    deduplicated: bool = False,
) -> DataFrame:
    """The ``k`` subjects with the highest estimated APR (non-NULL only)."""
    m = reward_measures(deposits, withdrawals, None, as_of, deduplicated=deduplicated).where(F.col("apr").isNotNull())
    top = top_k(m, k, [F.col("apr").desc(), F.col("subject").asc()], partition=(), rank_col="rank")
    return top.select(
        "subject",
        round_half_away("staked", 2).alias("staked_eth"),
        round_half_away("rewards", 4).alias("rewards_eth"),
        round_half_away("apr", 2).alias("apr_pct"),
        apr_rating("apr").alias("rating"),
        "earning_validators",
        "rank",
    )


def activation_latency(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """How long new stake waits for its first reward, by month of first deposit.

    Per beneficiary address: its first deposit and its first reward sweep (a withdrawal
    under 1 ETH); the latency is the whole days between them. An address whose first
    reward precedes its first recorded deposit (its stake came in under another
    address) counts among the beneficiaries but has no latency. Columns: ``month``,
    ``beneficiaries``, ``rewarded`` (with a latency), ``median_days`` (lower median),
    ``mean_days``.

    Only the first times matter, so repeated deliveries need no de-duplication: each
    side is one map-side combined ``min`` per address, and the join matches one row
    per address on each side however many withdrawals an address receives. The
    latencies are whole days, so the median comes from a small histogram.
    """
    first_deposit = (
        deposits.where(F.col("withdrawal_address").isNotNull())
        .groupBy(F.col("withdrawal_address").alias("subject"))
        .agg(F.min("block_time").alias("first_deposit"))
    )
    first_reward = (
        withdrawals.where(_is_reward() & F.col("address").isNotNull())
        .groupBy(F.col("address").alias("subject"))
        .agg(F.min("block_time").alias("first_reward"))
    )
    pairs = first_deposit.join(first_reward, "subject", "left")
    days = F.when(F.col("first_reward") >= F.col("first_deposit"), whole_days("first_deposit", "first_reward"))
    hist = pairs.groupBy(month_start("first_deposit").alias("month"), days.alias("days")).agg(
        F.count(F.lit(1)).alias("_c")
    )
    rewarded = F.when(F.col("days").isNotNull(), F.col("_c"))
    g = with_histogram_ranks(hist, ["month"], "days", "_c").groupBy("month").agg(
        F.sum("_c").alias("beneficiaries"),
        F.coalesce(F.sum(rewarded), F.lit(0).cast("long")).alias("rewarded"),
        histogram_lower_median("days").alias("median_days"),
        safe_div(F.sum(F.col("days") * F.col("_c")), F.sum(rewarded)).alias("_mean"),
    )
    return g.select(
        "month", "beneficiaries", "rewarded", "median_days", round_half_away("_mean", 2).alias("mean_days")
    )
