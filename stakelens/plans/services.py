"""Staking-service yield and concentration, month by month.

Deposits say which service staked for a beneficiary address; withdrawals say what that
address's validators earned. The ledger has no link from a deposit to the validator it
funded, so a month's rewards of an address are attributed to the services that had staked
for it by then, in proportion to what each had deposited. For the same reason exits can't
be taken off a service's stake: all totals are deposits to date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.classifiers import DIRECT_DEPOSIT, REWARD_LIMIT_GWEI, apr_rating
from stakelens.functions.numeric import DAYS_PER_YEAR, eth_sum, gwei_to_eth, month_start, round_half_away, safe_div
from stakelens.operators.series import running_total
from stakelens.plans._inputs import deposits_of, withdrawals_of
from stakelens.plans.labels import service_key


def _deposited_to_date(deposits: DataFrame, deduplicated: bool) -> DataFrame:
    """ETH deposited per ``address`` and ``service``: ``_dep`` in ``month``, ``_total`` up to
    its end, which holds until the month ``_until`` (NULL: to this day)."""
    d = deposits_of(
        deposits, None, deduplicated, where=F.col("withdrawal_address").isNotNull(),
        columns=["block_time", "amount_staked", "entity"],
    )
    service = F.coalesce(service_key(), F.lower(F.lit(DIRECT_DEPOSIT)))
    by_month = d.groupBy(F.col("subject").alias("address"), service.alias("service"), month_start().alias("month")).agg(
        eth_sum("amount_staked").alias("_dep")
    )
    months = Window.partitionBy("address", "service").orderBy("month")
    return by_month.withColumn("_total", running_total("_dep", ["month"], partition=("address", "service"))).withColumn(
        "_until", F.lead("month").over(months)
    )


def service_reward_yield(deposits: DataFrame, withdrawals: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Rewards, deposits and APR per staking service and calendar month with rewards.

    Columns: ``service`` (trimmed, lower case; deposits without one count as ``direct
    deposit``), ``month``, ``beneficiaries`` (addresses with rewards that month for which
    the service had staked), ``rewards_eth`` (attributed rewards), ``deposited_eth`` (the
    service's deposits up to the end of the month, over all its beneficiaries),
    ``apr_pct`` (rewards over those deposits, scaled from the month's days to a year) and
    ``rating``. Rewards of an address before its first deposit belong to no service.

    Rewards are summed per (address, month) before the join, so the hot address that
    receives a large part of all withdrawals adds one row per month to it.
    """
    to_date = _deposited_to_date(deposits, deduplicated)
    monthly = (
        withdrawals_of(
            withdrawals, None, deduplicated, where=F.col("amount") < F.lit(REWARD_LIMIT_GWEI),
            columns=["block_time", "amount"],
        )
        .groupBy(F.col("subject").alias("address"), month_start().alias("earned"))
        .agg(F.sum("amount").alias("_gwei"))
    )
    held = to_date.where(F.col("_total") > 0).select("address", "service", "month", "_total", "_until")
    shares = monthly.join(held, "address").where(
        (F.col("earned") >= F.col("month")) & (F.col("_until").isNull() | (F.col("earned") < F.col("_until")))
    )
    of_address = F.sum("_total").over(Window.partitionBy("address", "earned"))
    attributed = (
        shares.withColumn("_part", F.col("_gwei").cast("double") * F.col("_total") / of_address)
        .groupBy("service", F.col("earned").alias("month"))
        .agg(F.count(F.lit(1)).alias("beneficiaries"), F.sum("_part").alias("_gwei"))
    )
    deposited = to_date.groupBy("service", "month").agg(F.sum("_dep").alias("_dep"))
    # One row per service and month with deposits or rewards.
    series = attributed.join(deposited, ["service", "month"], "full").withColumn(
        "_deposited", running_total("_dep", ["month"], partition=("service",))
    )
    days = F.datediff(F.add_months(F.col("month"), 1), F.col("month"))
    rewards = gwei_to_eth("_gwei")
    apr = safe_div(rewards, F.col("_deposited")) * F.lit(DAYS_PER_YEAR) / days * 100
    return series.where(F.col("_gwei").isNotNull()).select(
        "service",
        "month",
        "beneficiaries",
        round_half_away(rewards, 6).alias("rewards_eth"),
        round_half_away("_deposited", 2).alias("deposited_eth"),
        round_half_away(apr, 2).alias("apr_pct"),
        apr_rating(apr).alias("rating"),
    )


def service_concentration(deposits: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """How concentrated labelled deposits are among staking services, per calendar month.

    Services are matched on their trimmed, case-folded name; deposits without a service
    are left out. Columns: ``month``, ``services`` (services depositing that month),
    ``staked_eth`` (that month's labelled deposits), ``month_hhi`` (Herfindahl index of
    the month's deposits by service: the sum of squared shares, 1 for one service),
    ``cumulative_eth`` (labelled deposits up to the month's end, exits not taken off), ``cumulative_hhi`` (the
    index of those) and ``effective_services`` (its inverse).

    The second index needs every service's total at every month, including months in
    which it did not deposit. Instead of a grid of services and months, each
    (service, month) row adds the change of its squared running total, and a running
    sum over months of those changes is the sum of squares at each month's end. All
    windows run over aggregated rows: per service over its months, and over the months
    of the ledger's time span.
    """
    d = deposits_of(
        deposits, None, deduplicated, where=F.col("entity").isNotNull(), columns=["block_time", "amount_staked", "entity"]
    )
    per = d.groupBy(service_key().alias("service"), month_start().alias("month")).agg(
        eth_sum("amount_staked").alias("_dep")
    )
    cum = running_total("_dep", ["month"], partition=("service",))
    per = per.withColumn("_cum", cum).withColumn("_prev_cum", F.lag("_cum").over(
        Window.partitionBy("service").orderBy("month")
    ))
    square_change = F.pow(F.coalesce(F.col("_cum"), F.lit(0.0)), 2) - F.pow(F.coalesce(F.col("_prev_cum"), F.lit(0.0)), 2)
    monthly = per.groupBy("month").agg(
        F.count(F.lit(1)).alias("services"),
        F.sum("_dep").alias("_flow"),
        F.sum(F.pow(F.col("_dep"), 2)).alias("_flow_sq"),
        F.sum(square_change).alias("_sq_change"),
    )
    stock = running_total("_flow", ["month"], partition=())
    stock_sq = running_total("_sq_change", ["month"], partition=())
    monthly = monthly.withColumn("_stock", stock).withColumn("_stock_sq", stock_sq)
    stock_hhi = safe_div(F.col("_stock_sq"), F.pow(F.col("_stock"), 2))
    return monthly.select(
        "month",
        "services",
        round_half_away("_flow", 2).alias("staked_eth"),
        round_half_away(safe_div(F.col("_flow_sq"), F.pow(F.col("_flow"), 2)), 6).alias("month_hhi"),
        round_half_away("_stock", 2).alias("cumulative_eth"),
        round_half_away(stock_hhi, 6).alias("cumulative_hhi"),
        round_half_away(safe_div(F.lit(1.0), stock_hhi), 4).alias("effective_services"),
    )
