"""Structured Streaming upkeep of the daily and validator rollups, and two alert feeds.

Late rows count however late they arrive, and a repeated delivery counts once. The rollups
keep no state between batches but their stored table: each batch adds the totals of its new
rows (:class:`~stakelens.streaming.sinks.AddedTotals`), and the reader adds these up. So a
restart resumes from the checkpoint and a replayed batch changes nothing. Where a report
counts distinct depositors or validators, the table keeps one row for each of them and day,
and the reader counts those: no row grows with the number of members.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from stakelens.functions.classifiers import EXIT_THRESHOLD_GWEI, FULL_EXIT_GWEI, REWARD_LIMIT_GWEI
from stakelens.functions.numeric import day_start, eth_sum, gas_fee_wei, wei_to_eth
from stakelens.operators.joins import bounded_broadcast
from stakelens.operators.rollups import combined_rollups, validator_rollup
from stakelens.operators.series import top_k
from stakelens.sources.schemas import DEPOSITS, TRANSACTIONS, WITHDRAWALS
from stakelens.streaming.sinks import BATCH_COLUMN, AddedTotals, added_totals, append_batch, appended_rows, complete_rows

DAILY_KEYS = ["subject", "day"]
ROLLUP_KEYS = ["subject", "validator_index"]


def read_feed(spark: SparkSession, folder: str, table: str, files_per_trigger: int | None = 1) -> DataFrame:
    """A Parquet folder of ``table`` rows as a stream, in file arrival order.

    With None for ``files_per_trigger``, all files that wait are one batch: a delivery is then
    seen as a whole, however many files it has.
    """
    schema = {"deposits": DEPOSITS, "withdrawals": WITHDRAWALS, "eth_transactions": TRANSACTIONS}[table]
    reader = spark.readStream.schema(schema)
    return (reader.option("maxFilesPerTrigger", files_per_trigger) if files_per_trigger else reader).parquet(folder)


def _by_day(rows: DataFrame, subject: str, *more: str):
    return rows.groupBy(F.col(subject).alias("subject"), day_start().alias("day"), *more)


def _start_totals(rows: DataFrame, key: str, totals: Callable[[DataFrame], DataFrame], path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = rows.writeStream.foreachBatch(AddedTotals(path, key, totals)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _deposit_totals(deposits: DataFrame) -> DataFrame:
    grouped = _by_day(deposits, "withdrawal_address", "tx_from")
    return grouped.agg(F.count(F.lit(1)).alias("deposits"), eth_sum("amount_staked").alias("staked_eth"))


def start_daily_deposits(deposits: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep deposits per subject, day and depositor; :func:`read_daily_deposits` counts these."""
    rows = deposits.select("deposit_index", "block_time", "withdrawal_address", "tx_from", "amount_staked")
    return _start_totals(rows, "deposit_index", _deposit_totals, path, checkpoint, available_now)


def read_daily_deposits(spark: SparkSession, path: str) -> DataFrame:
    # Dealt by day already, so that both groupings take a single shuffle.
    members = added_totals(spark, path).repartition(*DAILY_KEYS).groupBy(*DAILY_KEYS, "tx_from")
    return members.agg(F.sum("deposits").alias("deposits"), eth_sum("staked_eth").alias("staked_eth")).groupBy(*DAILY_KEYS).agg(
        F.sum("deposits").alias("deposits"), eth_sum("staked_eth").alias("staked_eth"), F.count("tx_from").alias("depositors")
    )


def _reward_totals(rewards: DataFrame) -> DataFrame:
    grouped = _by_day(rewards, "address", "validator_index")
    return grouped.agg(F.count(F.lit(1)).alias("reward_events"), F.sum("amount").alias("rewards_gwei"))


def start_daily_rewards(withdrawals: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep rewards per subject, day and validator; :func:`read_daily_rewards` counts these."""
    rewards = withdrawals.where(F.col("amount") < F.lit(REWARD_LIMIT_GWEI))
    return _start_totals(rewards, "withdrawal_index", _reward_totals, path, checkpoint, available_now)


def read_daily_rewards(spark: SparkSession, path: str) -> DataFrame:
    members = added_totals(spark, path).repartition(*DAILY_KEYS).groupBy(*DAILY_KEYS, "validator_index")
    return members.agg(F.sum("reward_events").alias("reward_events"), F.sum("rewards_gwei").alias("rewards_gwei")).groupBy(*DAILY_KEYS).agg(
        F.sum("reward_events").alias("reward_events"),
        F.count("validator_index").alias("validators"),
        F.sum("rewards_gwei").alias("rewards_gwei"),
    )


def start_validator_rollup(withdrawals: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the validator rollup; :func:`read_validator_rollup` returns it."""
    rows = withdrawals.withColumnRenamed("address", "subject")
    return _start_totals(rows, "withdrawal_index", validator_rollup, path, checkpoint, available_now)


def read_validator_rollup(spark: SparkSession, path: str) -> DataFrame:
    return combined_rollups(added_totals(spark, path))


def _flow_totals(transfers: DataFrame) -> DataFrame:
    legs = transfers.withColumn("subject", F.explode(F.array_distinct(F.array("from_address", "to_address")))).where(
        F.col("subject").isNotNull()
    )
    is_out = F.col("from_address") == F.col("subject")
    is_in = F.coalesce(F.col("to_address") == F.col("subject"), F.lit(False))
    zero, v = F.lit(0).cast("decimal(38,0)"), F.col("value")
    return _by_day(legs, "subject").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum(F.when(is_in, 1).otherwise(0)).cast("long").alias("inbound"),
        F.sum(F.when(is_out, 1).otherwise(0)).cast("long").alias("outbound"),
        F.sum(F.when(is_in, v).otherwise(zero)).alias("received_wei"),
        F.sum(F.when(is_out, v).otherwise(zero)).alias("sent_wei"),
        F.sum(F.when(is_out, gas_fee_wei()).otherwise(zero)).alias("gas_wei"),
    )


def start_subject_flows(transactions: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep transfers, flows and gas per subject and day; :func:`read_subject_flows` returns them."""
    transfers = transactions.where(F.col("success") & (F.col("value") > F.lit(0).cast("decimal(38,0)")))
    rows = transfers.select("tx_hash", "block_time", "from_address", "to_address", "value", "gas_used", "gas_price")
    return _start_totals(rows, "tx_hash", _flow_totals, path, checkpoint, available_now)


def read_subject_flows(spark: SparkSession, path: str) -> DataFrame:
    added = added_totals(spark, path)
    return added.groupBy(*DAILY_KEYS).agg(*[F.sum(c).alias(c) for c in added.columns if c not in DAILY_KEYS])


class ExitAlerts:
    """``foreachBatch`` handler: one alert per validator, at its first exit seen.

    Within a micro-batch a validator's earliest exit wins; ties go to the largest amount,
    then to the smallest address. Validators already alerted are dropped by an anti-join with
    the alert table.
    """

    def __init__(self, path: str):
        self.path = path

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        order = [F.col("block_time"), F.col("amount").desc(), F.col("address")]
        cand = top_k(df, 1, order, partition=("validator_index",)).select(
            "validator_index",
            F.col("address").alias("subject"),
            F.col("block_time").alias("exit_time"),
            F.col("amount").alias("exit_gwei"),
            (F.col("amount") >= F.lit(FULL_EXIT_GWEI)).alias("full_exit"),
        )
        try:  # alerts of this batch itself, from an attempt before a restart, don't count
            alerted = complete_rows(spark, self.path).where(F.col(BATCH_COLUMN) != batch_id).select("validator_index")
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            alerted = None
        if alerted is not None:
            cand = cand.join(alerted, "validator_index", "left_anti")
        append_batch(cand, self.path, batch_id)


def start_exit_alerts(withdrawals: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    exits = withdrawals.where(F.col("amount") >= F.lit(EXIT_THRESHOLD_GWEI))
    writer = exits.writeStream.outputMode("append").foreachBatch(ExitAlerts(path)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_exit_alerts(spark: SparkSession, path: str) -> DataFrame:
    return appended_rows(spark, path)


def watchlist_transfers(transactions: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Each value transfer touching a watched address, once per (tx_hash, address).

    The watchlist is a static table joined to the stream; it is broadcast only after a
    size check.
    """
    t = transactions.where(F.col("success") & (F.col("value") > F.lit(0).cast("decimal(38,0)")))
    legs = t.withColumn("address", F.explode(F.array_distinct(F.array("from_address", "to_address")))).where(
        F.col("address").isNotNull()
    )
    watched = bounded_broadcast(watchlist.select("address", "label"))
    hits = legs.join(watched, "address").dropDuplicates(["tx_hash", "address"])
    is_out = F.col("from_address") == F.col("address")
    return hits.select(
        "tx_hash",
        "address",
        "label",
        "block_time",
        F.when(is_out, F.lit("SENT")).otherwise(F.lit("RECEIVED")).alias("direction"),
        F.when(is_out, F.col("to_address")).otherwise(F.col("from_address")).alias("counterparty"),
        wei_to_eth("value").alias("value_eth"),
    )


def start_append(rows: DataFrame, path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append-only Parquet sink; its metadata log makes each row appear exactly once."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", path).option(
        "checkpointLocation", checkpoint
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()
