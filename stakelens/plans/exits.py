"""What addresses do with the money that exited validators pay out."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stakelens.functions.classifiers import BEACON_DEPOSIT_CONTRACT, EXIT_THRESHOLD_GWEI
from stakelens.functions.numeric import day_start, eth_sum
from stakelens.operators.joins import bounded_broadcast
from stakelens.session import ensure_checkpoint_dir
from stakelens.sources.readers import clean_deposits, clean_transactions, clean_withdrawals


def exit_episodes(withdrawals: DataFrame, window_days: int = 30) -> DataFrame:
    """``(address, first_exit, last_exit, exits, exit_gwei)``: exits that follow each other closely.

    An exit belongs to the episode of the one before if that was at most ``window_days``
    earlier. Exits of one day always do, so they are added up first and the window sees at
    most one row per address and day.
    """
    exits = clean_withdrawals(withdrawals.where(F.col("amount") >= EXIT_THRESHOLD_GWEI).select("withdrawal_index", "address", "block_time", "amount"))
    daily = exits.groupBy("address", day_start().alias("day")).agg(
        F.min("block_time").alias("first"), F.max("block_time").alias("last"), F.count("*").alias("n"), F.sum("amount").alias("gwei")
    )
    days = Window.partitionBy("address").orderBy("day")
    pause = F.col("first") > F.lag("last").over(days) + F.expr(f"interval {window_days * 24} hours")
    numbered = daily.withColumn("starts", F.coalesce(pause, F.lit(True)).cast("int")).withColumn("episode", F.sum("starts").over(days))
    return numbered.groupBy("address", "episode").agg(
        F.min("first").alias("first_exit"), F.max("last").alias("last_exit"), F.sum("n").alias("exits"), F.sum("gwei").alias("exit_gwei")
    ).drop("episode")


def exit_proceeds(withdrawals: DataFrame, deposits: DataFrame, transactions: DataFrame, window_days: int = 30) -> DataFrame:
    """Per episode of exits: what was paid out, and what the address staked and sent away
    from the first exit until ``window_days`` after the last.

    Episodes of an address are further apart than that, so nothing counts twice. Each is
    written out once for each of its days and meets the deposits and transactions of the
    same address and day: a busy address spreads over its days, and no row is multiplied.
    """
    ensure_checkpoint_dir(withdrawals.sparkSession)
    episodes = exit_episodes(withdrawals, window_days).checkpoint()
    until = F.col("last_exit") + F.expr(f"interval {window_days * 24} hours")
    spans = episodes.select("address", "first_exit", until.alias("until"))
    spans = bounded_broadcast(
        spans.withColumn("day", F.explode(F.sequence(day_start("first_exit"), day_start("until"), F.expr("interval 1 day"))))
    )

    def during(events: DataFrame) -> DataFrame:
        inside = (F.col("block_time") >= F.col("first_exit")) & (F.col("block_time") <= F.col("until"))
        return events.withColumn("day", day_start()).join(spans, ["address", "day"]).where(inside).drop("day", "until")

    staked = deposits.select("deposit_index", "block_time", F.col("withdrawal_address").alias("address"), "amount_staked")
    staked = clean_deposits(during(staked)).groupBy("address", "first_exit").agg(eth_sum("amount_staked").alias("restaked_eth"))
    elsewhere = F.coalesce((F.col("to_address") != F.col("from_address")) & (F.col("to_address") != F.lit(BEACON_DEPOSIT_CONTRACT)), F.lit(True))
    sent = transactions.where(F.col("success") & elsewhere & (F.col("value") > F.lit(0).cast("decimal(38,0)")))
    sent = during(sent.select("tx_hash", "block_time", F.col("from_address").alias("address"), "value"))
    sent = clean_transactions(sent).groupBy("address", "first_exit").agg(F.sum("value").cast("decimal(38,0)").alias("sent_wei"))
    found = episodes.join(staked, ["address", "first_exit"], "left").join(sent, ["address", "first_exit"], "left")
    return found.select(
        "address",
        "first_exit",
        "last_exit",
        "exits",
        "exit_gwei",
        F.coalesce("restaked_eth", F.lit(0.0)).alias("restaked_eth"),
        F.coalesce("sent_wei", F.lit(0).cast("decimal(38,0)")).alias("sent_wei"),
    )
