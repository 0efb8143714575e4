"""Lasting changes in the daily reward income of addresses."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.classifiers import REWARD_LIMIT_GWEI
from stakelens.functions.numeric import GWEI_PER_ETH
from stakelens.sources.readers import clean_withdrawals

#: Shortest time that a level lasts, in days.
LEAST_DAYS = 30
#: What a further run must save, as a multiple of ln(days) times the series' variance.
PENALTY = 5.0
#: Starts that are ruled out together when a series is divided.
GROUP = 16


def _is_level(total: np.ndarray, least: int, price: float) -> bool:
    """Whether no run differs so much from the whole series that a division can pay.

    ``total`` holds the running sums of differences from the mean. A run of n days that adds up
    to d saves d * d / n. If no run saves over half the price, k runs save less than k - 1 prices.
    """
    edges = np.arange(0, len(total), GROUP)
    lowest, highest = np.minimum.reduceat(total, edges), np.maximum.reduceat(total, edges)
    reach = np.maximum(highest - lowest[:, None], highest[:, None] - lowest)
    apart = edges - edges[:, None]
    limit = 0.499999 * price
    doubtful = (reach * reach > limit * np.maximum(apart - GROUP + 1, least)) & (apart + GROUP > least)
    start, end = (edges[i][:, None] + np.arange(GROUP) for i in np.nonzero(doubtful))
    padded = np.append(total, np.full(GROUP, total[-1]))
    saved = padded[end][:, None, :] - padded[start][:, :, None]
    length = np.minimum(end, len(total) - 1)[:, None, :] - start[:, :, None]
    return not ((length >= least) & (saved * saved > limit * length)).any()


def run_starts(series: np.ndarray, least: int = LEAST_DAYS, penalty: float = PENALTY) -> list[int]:
    """First days of the runs into which the series falls, the very first included.

    The runs have the least total of squared differences from their means plus the penalty
    for each run after the first. The best division up to a day is found from those up to
    earlier days, except days that cannot begin its last run; of equally good ones the first found stays, with fewer runs and earlier days.
    """
    days = len(series)
    centred = series - series.mean()
    spread = float(centred @ centred) / days
    if spread == 0 or days < 2 * least:
        return [0]
    price = penalty * np.log(days) * spread
    total = np.concatenate([[0.0], np.cumsum(centred)])
    if _is_level(total, least, price):
        return [0]
    squares = np.concatenate([[0.0], np.cumsum(centred * centred)])
    best = np.full(days + 1, np.inf)
    best[0] = -price
    begins = np.zeros(days + 1, dtype=np.int64)
    # Least and greatest total of each group of starts; later days are not known yet when asked for.
    edges = np.arange(0, days + 1, GROUP)
    lowest, highest = np.minimum.reduceat(total, edges), np.maximum.reduceat(total, edges)
    margin = 1e-9 * (squares[-1] + price)

    def costs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        within = squares[ends] - squares[starts] - (total[ends] - total[starts]) ** 2 / np.maximum(ends - starts, 1)
        return best[starts] + within + price

    # No run is shorter than ``least``, so that many ends at once depend on earlier ones only.
    for low in range(least, days + 1, least):
        ends = np.arange(low, min(low + least, days + 1))[:, None]
        groups = max(low - least, 0) // GROUP
        recent = np.arange(groups * GROUP, ends[-1, 0] - least + 1)
        if groups:
            # A group of starts is left out if even its bound is above a division already known.
            known = costs(np.array([0, begins[low - 1]]), ends).min(axis=1, keepdims=True)
            base = np.minimum.reduceat((best - squares)[: groups * GROUP], edges[:groups])
            reach = np.maximum(total[ends] - lowest[:groups], highest[:groups] - total[ends])
            bound = base + squares[ends] + price - reach * reach / (ends - edges[1 : groups + 1] + 1)
            hopeful = np.flatnonzero((bound <= known + margin).any(axis=0))
            recent = np.concatenate([(edges[hopeful][:, None] + np.arange(GROUP)).ravel(), recent])
        found = np.where(recent <= ends - least, costs(recent, ends), np.inf)
        at = found.argmin(axis=1)
        begins[ends[:, 0]], best[ends[:, 0]] = recent[at], found[np.arange(len(at)), at]
    starts, end = [], days
    while end > 0:
        end = int(begins[end])
        starts.append(end)
    return starts[::-1]


def reward_rate_shifts(withdrawals: DataFrame, least_days: int = LEAST_DAYS, penalty: float = PENALTY) -> DataFrame:
    """The days on which an address's daily rewards moved to a new level, with both levels.

    Rewards are added up by address and day first. What a task then holds of one address is at
    most one number for each day of the ledger, however many rewards it earned.
    """
    paid = withdrawals.where(F.col("amount") < REWARD_LIMIT_GWEI).select("withdrawal_index", "address", "block_time", "amount")
    daily = clean_withdrawals(paid).groupBy(F.col("address").alias("subject"), F.unix_date(F.to_date("block_time")).alias("day"))
    daily = daily.agg(F.sum("amount").alias("gwei"))
    series = daily.groupBy("subject").agg(F.sort_array(F.collect_list(F.struct("day", "gwei"))).alias("days"))

    def shifts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            lists = batch.column("days")
            first_of, (day, gwei) = lists.offsets.to_numpy(), (c.to_numpy() for c in lists.values.flatten())
            for subject, a, b in zip(batch.column("subject").to_pylist(), first_of[:-1], first_of[1:], strict=True):
                first = int(day[a])
                eth = np.zeros(day[b - 1] - first + 1)
                eth[day[a:b] - first] = gwei[a:b] / GWEI_PER_ETH
                starts = run_starts(eth, least_days, penalty)
                levels = [float(run.mean()) for run in np.split(eth, starts[1:])]
                out += [(subject, first + s, a, b) for s, a, b in zip(starts[1:], levels, levels[1:], strict=False)]
            columns = list(zip(*out, strict=True)) if out else [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.binary(), pa.int32(), pa.float64(), pa.float64()), strict=True)],
                ["subject", "day", "before_eth", "after_eth"],
            )

    found = series.mapInArrow(shifts, "subject binary, day int, before_eth double, after_eth double")
    return found.select("subject", F.date_from_unix_date("day").cast("timestamp").alias("shift_day"), "before_eth", "after_eth")
