"""Which deposits the stake paid back to an address came from, first in, first out.

All deposits of an address laid end to end form a line, measured in gwei. Paybacks take from
its start, so they lie end to end on the same line, and a payback comes from the deposits that
it lies beside. Where a payback lies follows from running sums: the queue after an event is
the balance so far less its lowest point so far (at most 0), because what an empty queue can't
cover is dropped.

No step holds all events of one address: running sums are taken within each day and carried
from day to day, and the line is read in cells of a fixed length, with the deposit and the
payback in force carried from cell to cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.classifiers import REWARD_LIMIT_GWEI
from stakelens.functions.numeric import GWEI_PER_ETH, day_start, whole_days
from stakelens.session import ensure_checkpoint_dir
from stakelens.sources.readers import clean_deposits, clean_withdrawals

#: Length of a cell: as long as a thousand deposits of the usual 32 ETH.
CELL_GWEI = 32_000 * GWEI_PER_ETH

_EARLIER = (Window.unboundedPreceding, -1)
_SO_FAR = (Window.unboundedPreceding, 0)


def _events(deposits: DataFrame, withdrawals: DataFrame) -> DataFrame:
    """Deposits (``back`` 0) and paybacks of stake (``back`` 1) with their whole gwei."""
    finite = (F.col("amount_staked") > 0) & (F.col("amount_staked") < float("inf"))
    put = clean_deposits(deposits.where(finite).select("deposit_index", "block_time", "withdrawal_address", "amount_staked"))
    put = put.select(
        F.col("withdrawal_address").alias("address"),
        "block_time",
        F.lit(0).alias("back"),
        F.col("deposit_index").alias("id"),
        F.round(F.col("amount_staked") * float(GWEI_PER_ETH), 0).cast("long").alias("gwei"),
    )
    paid = clean_withdrawals(withdrawals.where(F.col("amount") >= REWARD_LIMIT_GWEI).select("withdrawal_index", "block_time", "address", "amount"))
    paid = paid.select("address", "block_time", F.lit(1).alias("back"), F.col("withdrawal_index").alias("id"), F.col("amount").alias("gwei"))
    return put.where("gwei > 0").unionByName(paid)


def _places(events: DataFrame) -> DataFrame:
    """``start`` and ``end`` of every event on its address's line; empty ones are left out."""
    within = Window.partitionBy("address", "day").orderBy("block_time", "back", "id")
    change = F.when(F.col("back") == 0, F.col("gwei")).otherwise(-F.col("gwei"))
    put = F.when(F.col("back") == 0, F.col("gwei")).otherwise(0)
    rows = events.withColumn("day", day_start())
    rows = rows.withColumns({"net": F.sum(change).over(within.rowsBetween(*_SO_FAR)), "put": F.sum(put).over(within.rowsBetween(*_SO_FAR))})
    rows = rows.withColumns({"low": F.min("net").over(within.rowsBetween(*_SO_FAR)), "low_before": F.min("net").over(within.rowsBetween(*_EARLIER))}).checkpoint()

    by_day = Window.partitionBy("address").orderBy("day").rowsBetween(*_EARLIER)
    days = rows.groupBy("address", "day").agg(F.sum(change).alias("net"), F.sum(put).alias("put"), F.min("low").alias("low"))
    days = days.withColumns({"day_net": F.coalesce(F.sum("net").over(by_day), F.lit(0)), "day_put": F.coalesce(F.sum("put").over(by_day), F.lit(0))})
    days = days.withColumn("day_low", F.least(F.lit(0), F.min(F.col("day_net") + F.col("low")).over(by_day)))

    placed = rows.join(days.select("address", "day", "day_net", "day_put", "day_low"), ["address", "day"])
    net, all_put = F.col("day_net") + F.col("net"), F.col("day_put") + F.col("put")
    lowest = lambda low: F.least("day_low", F.col("day_net") + F.col(low))
    deposit = F.col("back") == 0
    start = F.when(deposit, all_put - F.col("gwei")).otherwise(all_put - (net + F.col("gwei") - lowest("low_before")))
    end = F.when(deposit, all_put).otherwise(all_put - (net - lowest("low")))
    return placed.select("address", "back", "id", "block_time", start.alias("start"), end.alias("end")).where("start < end")


def stake_lots(deposits: DataFrame, withdrawals: DataFrame, cell_gwei: int = CELL_GWEI) -> DataFrame:
    """One row per deposit and payback that took from it, with the part taken and the whole
    days it was staked; what is left of a deposit is a row without a payback.

    Withdrawals under 1 ETH are rewards. At equal times deposits come first. Deposits without
    a positive, finite amount are left out.
    """
    ensure_checkpoint_dir(deposits.sparkSession)
    item = F.struct("id", "block_time", "end")
    places = _places(_events(deposits, withdrawals))
    # A payback's end is a mark as well: behind the last one, deposits are left over.
    at = F.explode(F.when(F.col("back") == 0, F.array("start")).otherwise(F.array("start", "end"))).alias("at")
    marks = places.select("*", at).select(
        "address",
        "at",
        F.floor(F.col("at") / cell_gwei).alias("cell"),
        F.when(F.col("back") == 0, item).alias("deposit"),
        F.when((F.col("back") == 1) & (F.col("at") == F.col("start")), item).alias("payback"),
    ).checkpoint()

    within = Window.partitionBy("address", "cell").orderBy("at")
    running = within.rowsBetween(*_SO_FAR)
    kinds = ("deposit", "payback")
    parts = marks.withColumns({"next": F.lead("at").over(within), "first": F.first("at").over(running), **{k: F.last(k, ignorenulls=True).over(running) for k in kinds}})

    # The last mark of a cell has met all its deposits and paybacks.
    by_cell = Window.partitionBy("address").orderBy("cell")
    cells = parts.where("next is null").select(
        "address",
        "cell",
        F.lead("first").over(by_cell).alias("next_cell"),
        *[F.last(k, ignorenulls=True).over(by_cell.rowsBetween(*_EARLIER)).alias(f"{k}_before") for k in kinds],
    )
    parts = parts.join(cells, ["address", "cell"]).select(
        "address",
        "at",
        F.coalesce("deposit", "deposit_before").alias("deposit"),
        F.coalesce("payback", "payback_before").alias("payback"),
        F.coalesce("next", "next_cell").alias("next"),
    )
    gwei = F.coalesce("next", "deposit.end") - F.col("at")
    by = F.when(F.col("payback.end") > F.col("at"), F.col("payback"))
    return parts.withColumns({"gwei": gwei, "by": by}).where("gwei > 0").select(
        "address",
        F.col("deposit.id").alias("deposit_index"),
        F.col("by.id").alias("withdrawal_index"),
        F.col("deposit.block_time").alias("staked_at"),
        F.col("by.block_time").alias("returned_at"),
        "gwei",
        whole_days("deposit.block_time", "by.block_time").alias("held_days"),
    )
