"""Forecasts of monthly rewards, chosen by how well they would have done before."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.functions.classifiers import REWARD_LIMIT_GWEI
from stakelens.functions.numeric import as_of_instant, gwei_to_eth, ts_lit
from stakelens.session import ensure_checkpoint_dir
from stakelens.sources.readers import clean_withdrawals

#: A forecast is the mean of the last months, for one of these numbers of months, ...
SPANS = (1, 2, 3, 4, 6, 9, 12)
#: ... times one of these factors, which allow for addresses that stop earning and for growth.
FACTORS = (0.7, 0.8, 0.9, 1.0, 1.1)
#: Forecasts are tried out as if made so many months earlier.
TRIALS = (3, 4, 5, 6, 9)


def _in_month(ago: int) -> Column:
    """Rewards of the calendar month that began ``ago`` months before the forecast."""
    return F.coalesce(F.try_element_at("rewards", F.lit(ago)), F.lit(0.0))


def _mean_before(ago: int, span: int) -> Column:
    """Mean of the ``span`` months up to that point, or of all since the first reward if fewer."""
    total = sum((_in_month(ago + i) for i in range(2, span + 1)), _in_month(ago + 1))
    return total / F.greatest(F.least(F.lit(span), F.col("oldest") - ago), F.lit(1))


def monthly_history(withdrawals: DataFrame, as_of: dt.datetime) -> DataFrame:
    """``(subject, rewards, oldest)``: each address's rewards by how many months ago they came.

    The month just before ``as_of`` is 1. The map has at most one entry per calendar month.
    """
    paid = withdrawals.where((F.col("amount") < REWARD_LIMIT_GWEI) & (F.col("block_time") < ts_lit(as_of)))
    paid = clean_withdrawals(paid.select("withdrawal_index", "address", "block_time", "amount"))
    ago = F.lit(as_of.year * 12 + as_of.month) - F.year("block_time") * 12 - F.month("block_time")
    monthly = paid.groupBy(F.col("address").alias("subject"), ago.alias("ago")).agg(gwei_to_eth(F.sum("amount")).alias("eth"))
    entries = F.map_from_entries(F.collect_list(F.struct("ago", "eth")))
    return monthly.groupBy("subject").agg(entries.alias("rewards"), F.max("ago").alias("oldest"))


def _best_rule(history: DataFrame, months: int) -> tuple[int, float]:
    """The span and factor with the smallest absolute error in all trials, over all addresses."""
    rules = [(span, factor) for span in SPANS for factor in FACTORS]
    trials = []
    for begun in (t for t in TRIALS if t >= months):
        happened = F.array(*[_in_month(begun - h) for h in range(months)])
        means = F.array(*[_mean_before(begun, span) for span in SPANS])
        trials.append(F.when(F.col("oldest") > begun, F.struct(happened.alias("happened"), means.alias("means"))))
    if not trials:
        return 3, 1.0
    tried = history.select(F.explode(F.array_compact(F.array(*trials))).alias("trial")).select("trial.*")

    def error(span: int, factor: float) -> Column:
        guess = F.element_at("means", SPANS.index(span) + 1) * factor
        return F.sum(F.aggregate("happened", F.lit(0.0), lambda total, eth: total + F.abs(eth - guess)))

    errors = tried.agg(*[error(*rule).alias(str(i)) for i, rule in enumerate(rules)]).first()
    return min(zip(errors, rules, strict=True))[1] if errors[0] is not None else (3, 1.0)


def reward_forecast(withdrawals: DataFrame, as_of: dt.date | str = "2026-04-01", months: int = 3) -> DataFrame:
    """Expected rewards of every address that ever earned, for each month from ``as_of`` on.

    Each address is expected to go on with the mean of its last months. How many months and
    what share of that mean is decided for all addresses together: the choice that would have
    been best for forecasts made some months earlier. Only rewards before ``as_of``, the first
    day of a month, are used.
    """
    start = as_of_instant(as_of)
    ensure_checkpoint_dir(withdrawals.sparkSession)
    history = monthly_history(withdrawals, start).checkpoint()
    span, factor = _best_rule(history, months)
    coming = F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("later")
    month = F.add_months(F.lit(start.date()), F.col("later")).cast("timestamp")
    expected = history.select("subject", (_mean_before(0, span) * factor).alias("forecast_eth"), coming)
    return expected.select("subject", month.alias("month"), "forecast_eth")
