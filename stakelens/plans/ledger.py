"""Everything that happened to an address: its entries, and its balance day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.functions.addresses import address
from stakelens.functions.numeric import GWEI_PER_ETH, WEI_PER_GWEI, day_start, gas_fee_wei, wei_lit
from stakelens.operators.scope import RECEIVED, SENT, value_transfers
from stakelens.operators.series import running_total
from stakelens.sources.publish import publish, read_published
from stakelens.sources.readers import clean_deposits, clean_transactions, clean_withdrawals

LEDGER = "address_ledger"


def ledger_entries(deposits: DataFrame, withdrawals: DataFrame, transactions: DataFrame) -> DataFrame:
    """One row per deposit, withdrawal or end of a value transfer, with its exact wei.

    A self-transfer is one entry, as sent. A deposit whose amount is no finite number has a
    NULL amount.
    """
    wei = lambda gwei: (gwei.cast("decimal(20,0)") * wei_lit(WEI_PER_GWEI)).cast("decimal(38,0)")
    staked = F.when(F.abs("amount_staked") < float("inf"), F.round(F.col("amount_staked") * float(GWEI_PER_ETH), 0).cast("long"))
    d = clean_deposits(deposits.select("deposit_index", "block_time", "withdrawal_address", "tx_from", "amount_staked")).select(
        F.col("withdrawal_address").alias("address"),
        "block_time",
        F.lit("DEPOSIT").alias("kind"),
        F.col("deposit_index").cast("string").alias("reference"),
        F.col("tx_from").alias("counterparty"),
        wei(staked).alias("amount_wei"),
    )
    w = clean_withdrawals(withdrawals.select("withdrawal_index", "block_time", "address", "amount")).select(
        "address",
        "block_time",
        F.lit("WITHDRAWAL").alias("kind"),
        F.col("withdrawal_index").cast("string").alias("reference"),
        F.lit(None).cast("binary").alias("counterparty"),
        wei(F.col("amount")).alias("amount_wei"),
    )
    end = lambda own, kind, other: F.struct(F.col(own).alias("address"), F.lit(kind).alias("kind"), F.col(other).alias("counterparty"))
    ends = F.array(end("from_address", SENT, "to_address"), end("to_address", RECEIVED, "from_address"))
    t = value_transfers(transactions.select("tx_hash", "block_time", "from_address", "to_address", "value", "success"))
    t = t.withColumn("end", F.explode(F.filter(ends, lambda e: (e["kind"] == SENT) | (e["address"] != e["counterparty"])))).select(
        "end.address",
        "block_time",
        "end.kind",
        F.concat(F.lit("0x"), F.lower(F.hex("tx_hash"))).alias("reference"),
        "end.counterparty",
        F.col("value").alias("amount_wei"),
    )
    return d.unionByName(w).unionByName(t)


def write_address_ledger(entries: DataFrame, root: str) -> DataFrame:
    """Publish the ledger in order of address and time, and return the stored table.

    Each file holds a range of addresses, a busy address several files of its own, so the
    statistics in the files lead a look-up of one address past nearly all of them. A run that
    stops part way publishes nothing.
    """
    order = ["address", "block_time"]
    publish(entries.repartitionByRange(*order).sortWithinPartitions(*order), root, LEDGER)
    return read_published(entries.sparkSession, root, LEDGER)


def entries_of(spark: SparkSession, root: str, subject: str | bytes) -> DataFrame:
    """The stored entries of one address."""
    return read_published(spark, root, LEDGER).where(F.col("address") == F.lit(address(subject)))


def address_balance_history(withdrawals: DataFrame, transactions: DataFrame) -> DataFrame:
    """Daily statement of every address in exact wei, with the balance since its first entry.

    Fees are those of every transaction an address sent, failed ones included. The balance
    starts at 0, so it is negative where an address spent what it held before. Sums are taken
    per address and day before the running total, which sees at most one row for each day.
    """
    zero = wei_lit(0)
    sums = ["withdrawn_wei", "received_wei", "sent_wei", "fees_wei"]
    paid = clean_withdrawals(withdrawals.select("withdrawal_index", "block_time", "address", "amount"))
    paid = paid.groupBy("address", day_start().alias("day")).agg(F.sum(F.col("amount").cast("decimal(20,0)")).alias("gwei"))
    paid = paid.select(
        "address", "day", (F.col("gwei").cast("decimal(28,0)") * wei_lit(WEI_PER_GWEI)).cast("decimal(38,0)").alias(sums[0]), *[zero.alias(c) for c in sums[1:]]
    )

    tx = clean_transactions(transactions.select("tx_hash", "block_time", "from_address", "to_address", "value", "gas_used", "gas_price", "success"))
    moved = F.when(F.col("success"), F.col("value")).otherwise(zero)
    end = lambda own, received, sent, fees: F.struct(F.col(own).alias("address"), received.alias(sums[1]), sent.alias(sums[2]), fees.alias(sums[3]))
    received = F.when(F.col("to_address").isNotNull() & (moved > zero), end("to_address", moved, zero, zero))
    ends = tx.select(day_start().alias("day"), F.explode(F.array(end("from_address", zero, moved, gas_fee_wei()), received)).alias("end"))
    ends = ends.where(F.col("end").isNotNull()).select("end.address", "day", zero.alias(sums[0]), *[f"end.{c}" for c in sums[1:]])

    total = lambda c: F.sum(c).cast("decimal(38,0)").alias(c)
    days = ends.groupBy("address", "day").agg(*map(total, sums)).unionByName(paid).groupBy("address", "day").agg(*map(total, sums))
    change = (F.col(sums[0]) + F.col(sums[1]) - F.col(sums[2]) - F.col(sums[3])).cast("decimal(38,0)")
    return days.withColumn("change", change).select(
        "address", "day", *sums, running_total("change", ["day"], ["address"]).cast("decimal(38,0)").alias("balance_wei")
    )
