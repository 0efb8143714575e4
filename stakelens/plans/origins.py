"""Where the money of staking addresses came from, along first transfers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.session import ensure_checkpoint_dir


def first_fundings(transactions: DataFrame) -> DataFrame:
    """``(address, funder, funded_at)``: the earliest transfer to each address.

    Ties go to the smallest ``tx_hash``; self-transfers don't count. The least of repeated
    deliveries is the same row, so they need no removal, and one aggregation does it all.
    """
    given = transactions.where(
        F.col("success") & (F.col("value") > F.lit(0).cast("decimal(38,0)")) & (F.col("to_address") != F.col("from_address"))
    )
    first = F.min(F.struct("block_time", "tx_hash", "from_address")).alias("first")
    return given.groupBy(F.col("to_address").alias("address")).agg(first).select(
        "address", F.col("first.from_address").alias("funder"), F.col("first.block_time").alias("funded_at")
    )


def _walks(fundings: DataFrame) -> DataFrame:
    """``(address, origin, hops)`` for the addresses that funded others and were funded before.

    Every address first points to its funder. In each round it points where the address that
    it points to does, so the part of the way behind it doubles and a way of n steps takes
    about log2(n) rounds. Ways lead back in time, so there are no circles.
    """
    funders = fundings.where("goes_on").select(F.col("funder").alias("address")).distinct()
    end = F.when(~F.col("goes_on"), F.col("funder"))
    walks = fundings.join(funders, "address", "left_semi").select(
        "address", F.col("funder").alias("reached"), F.lit(1).cast("long").alias("hops"), end.alias("origin")
    )
    walks = walks.checkpoint()
    while walks.where("origin is null").limit(1).count():
        ahead = walks.select(F.col("address").alias("reached"), F.col("reached").alias("next"), F.col("hops").alias("more"), F.col("origin").alias("end"))
        moved = walks.where("origin is null").join(ahead, "reached").select(
            "address", F.col("next").alias("reached"), (F.col("hops") + F.col("more")).alias("hops"), F.col("end").alias("origin")
        )
        walks = walks.where("origin is not null").unionByName(moved).checkpoint()
    return walks.select("address", "origin", "hops")


def funding_origins(deposits: DataFrame, withdrawals: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every staking address with its first funder and the origin of its money.

    From an address the way leads to the sender of its first funding, then to the sender of
    that address's first funding, and so on, as long as each funding is earlier than the one
    before. ``origin`` is the last address reached after ``hops`` steps: the subject itself,
    after none, if nobody funded it.
    """
    ensure_checkpoint_dir(transactions.sparkSession)
    first = first_fundings(transactions).checkpoint()
    before = first.select(F.col("address").alias("funder"), F.col("funded_at").alias("earlier"))
    goes_on = F.coalesce(F.col("earlier") < F.col("funded_at"), F.lit(False))
    fundings = first.join(before, "funder", "left").select("address", "funder", "funded_at", goes_on.alias("goes_on")).checkpoint()
    subjects = deposits.select(F.col("withdrawal_address").alias("address")).unionByName(withdrawals.select("address")).distinct()
    # Only ways that go on are looked up, so the many addresses with one great funder that nobody funded meet nothing.
    onward = F.when(F.col("goes_on"), F.col("funder"))
    walks = _walks(fundings).withColumnRenamed("address", "onward")
    found = subjects.join(fundings, "address", "left").withColumn("onward", onward).join(walks, "onward", "left")
    return found.select(
        F.col("address").alias("subject"),
        F.col("funder").alias("first_funder"),
        "funded_at",
        F.coalesce("origin", "funder", "address").alias("origin"),
        (F.coalesce("hops", F.lit(0)) + F.when(F.col("funder").isNull(), 0).otherwise(1)).cast("long").alias("hops"),
    )
