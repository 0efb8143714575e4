"""Transfer reports over value transfers (successful transactions with value above 0).

Each transfer is seen once per address at either end (a *leg*). A self-transfer is one
leg that is both inbound and outbound, so it adds to net flow; a NULL recipient leaves
only the sender's leg. Value and gas stay exact wei decimals until the last step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.addresses import address_hex
from stakelens.functions.classifiers import counterparty_type, size_band
from stakelens.functions.numeric import (
    WEI_PER_ETH,
    WEI_PER_GWEI,
    day_start,
    gas_fee_wei,
    month_start,
    round_half_away,
    safe_div,
    wei_lit,
    wei_to_eth,
    whole_days,
)
from stakelens.operators.combine import combine_summaries
from stakelens.operators.rollups import net_flow
from stakelens.operators.scope import Addresses
from stakelens.operators.series import share_of_total, top_k
from stakelens.plans._inputs import legs_of, requested_subjects, transactions_of



def zero_wei():
    """Exact zero in the wei type, for sums that must stay ``decimal(38,0)``."""
    return F.lit(0).cast("decimal(38,0)")

# 10,000 ETH in wei: the threshold for whale transfers.
WHALE_WEI = 10_000 * WEI_PER_ETH


def _flow_aggregates() -> list:
    v, is_in, is_out = F.col("value"), F.col("is_in"), F.col("is_out")
    return [
        F.count(F.lit(1)).alias("transfers"),
        F.sum(F.when(is_in, 1).otherwise(0)).alias("inbound"),
        F.sum(F.when(is_in, v).otherwise(zero_wei())).alias("received_wei"),
        F.sum(F.when(is_out, 1).otherwise(0)).alias("outbound"),
        F.sum(F.when(is_out, v).otherwise(zero_wei())).alias("sent_wei"),
        F.sum(net_flow()).alias("net_wei"),
        F.sum(F.when(is_out, gas_fee_wei()).otherwise(zero_wei())).alias("gas_wei"),
    ]


def flow_measures(transactions: DataFrame, addresses: Addresses = None, *, deduplicated: bool = False, flows: DataFrame | None = None) -> DataFrame:
    """Unrounded per-subject flows in exact wei, or ``flows`` if they are stored already."""
    if flows is not None:
        return flows
    legs = legs_of(transactions, addresses, deduplicated)
    return legs.groupBy("subject").agg(
        *_flow_aggregates(),
        F.min("block_time").alias("first_transfer"),
        F.max("block_time").alias("last_transfer"),
    )


def present_flow_summary(m: DataFrame, *lead: str) -> DataFrame:
    return m.select(
        *lead,
        "transfers",
        F.col("inbound").cast("long").alias("inbound"),
        round_half_away(wei_to_eth("received_wei"), 4).alias("received_eth"),
        round_half_away(safe_div(wei_to_eth("received_wei"), F.col("inbound")), 4).alias("avg_inbound_eth"),
        F.col("outbound").cast("long").alias("outbound"),
        round_half_away(wei_to_eth("sent_wei"), 4).alias("sent_eth"),
        round_half_away(safe_div(wei_to_eth("sent_wei"), F.col("outbound")), 4).alias("avg_outbound_eth"),
        round_half_away(wei_to_eth("net_wei"), 4).alias("net_flow_eth"),
        round_half_away(wei_to_eth("gas_wei"), 4).alias("gas_eth"),
        "first_transfer",
        "last_transfer",
        whole_days("first_transfer", "last_transfer").alias("days_active"),
    )


def flow_summary(transactions: DataFrame, addresses: Addresses = None, *, deduplicated: bool = False, flows: DataFrame | None = None) -> DataFrame:
    """Inflow, outflow, net flow, gas and active span per address with a value transfer.

    With literal addresses every requested subject gets a row; one without transfers
    has 0 transfers and NULL elsewhere.
    """
    m = flow_measures(transactions, addresses, deduplicated=deduplicated, flows=flows)
    base = requested_subjects(transactions.sparkSession, addresses)
    if base is not None:
        m = combine_summaries(base, m).fillna(0, subset=["transfers"])
    return present_flow_summary(m, "subject")


def monthly_flows(transactions: DataFrame, addresses: Addresses = None, *, deduplicated: bool = False) -> DataFrame:
    """Per subject and UTC month: counts, flows, net flow, mean gas price and gas cost."""
    legs = legs_of(transactions, addresses, deduplicated)
    is_out = F.col("is_out")
    g = legs.groupBy("subject", month_start().alias("month")).agg(
        *_flow_aggregates(),
        F.sum(F.when(is_out, F.col("gas_price"))).alias("_gas_price_sum"),
        F.count(F.when(is_out, 1)).alias("_gas_price_n"),
    )
    gas_price_gwei = safe_div(F.col("_gas_price_sum").cast("double") / F.lit(float(WEI_PER_GWEI)), F.col("_gas_price_n"))
    return g.select(
        "subject",
        "month",
        "transfers",
        F.col("inbound").cast("long").alias("inbound"),
        round_half_away(wei_to_eth("received_wei"), 4).alias("received_eth"),
        F.col("outbound").cast("long").alias("outbound"),
        round_half_away(wei_to_eth("sent_wei"), 4).alias("sent_eth"),
        round_half_away(wei_to_eth("net_wei"), 4).alias("net_flow_eth"),
        round_half_away(gas_price_gwei, 2).alias("avg_gas_price_gwei"),
        round_half_away(wei_to_eth("gas_wei"), 4).alias("gas_eth"),
    )


def top_counterparties(transactions: DataFrame, addresses: Addresses = None, k: int = 30, *, deduplicated: bool = False, rank_col: str | None = None) -> DataFrame:
    """For each subject, its ``k`` largest (counterparty, direction) pairs by value.

    Ties go to the counterparty in ascending byte order (NULL last), then direction.
    The per-subject limit runs before and after the shuffle, so a busy address forwards
    at most ``k`` pairs per task.
    """
    legs = legs_of(transactions, addresses, deduplicated)
    g = legs.groupBy("subject", "counterparty", "direction").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("value").alias("_total"),
        F.min("block_time").alias("first_transfer"),
        F.max("block_time").alias("last_transfer"),
    )
    top = top_k(
        g, k, [F.col("_total").desc(), F.col("counterparty").asc_nulls_last(), F.col("direction").asc()], rank_col=rank_col or "_rank"
    )
    return top.select(
        "subject",
        address_hex("counterparty").alias("counterparty"),
        "direction",
        "transfers",
        round_half_away(wei_to_eth("_total"), 4).alias("total_eth"),
        round_half_away(safe_div(wei_to_eth("_total"), F.col("transfers")), 4).alias("avg_eth"),
        "first_transfer",
        "last_transfer",
        counterparty_type("counterparty").alias("counterparty_type"),
        *([rank_col] if rank_col else []),
    )


def transfer_size_distribution(transactions: DataFrame, addresses: Addresses = None, *, deduplicated: bool = False) -> DataFrame:
    """Six-band histogram of each subject's transfer sizes with each band's share of volume."""
    legs = legs_of(transactions, addresses, deduplicated)
    g = legs.groupBy("subject", size_band("value").alias("size_band")).agg(
        F.count(F.lit(1)).alias("transfers"), F.sum("value").alias("_total")
    )
    total_eth = wei_to_eth("_total")
    return g.select(
        "subject",
        "size_band",
        "transfers",
        round_half_away(total_eth, 2).alias("total_eth"),
        round_half_away(safe_div(total_eth, F.col("transfers")), 4).alias("avg_eth"),
        round_half_away(share_of_total(total_eth, ["subject"]), 2).alias("volume_pct"),
    )


def counterparty_counts(transactions: DataFrame, addresses: Addresses = None, *, deduplicated: bool = False) -> DataFrame:
    """Per subject: distinct recipients it sent to and senders it received from."""
    legs = legs_of(transactions, addresses, deduplicated)
    is_in, is_out = F.col("is_in"), F.col("is_out")
    return legs.groupBy("subject").agg(
        F.countDistinct(F.when(is_out, F.col("to_address"))).alias("sent_to"),
        F.countDistinct(F.when(is_in, F.col("from_address"))).alias("received_from"),
        F.countDistinct("counterparty").alias("counterparties"),
        F.count(F.when(is_out & F.col("to_address").isNull(), 1)).alias("null_recipient_transfers"),
    )


def whale_transfers(transactions: DataFrame, min_wei: int = WHALE_WEI, *, deduplicated: bool = False) -> DataFrame:
    """Every successful transfer of at least 10,000 ETH (exact wei comparison)."""
    cond = F.col("success") & (F.col("value") >= wei_lit(min_wei))
    tx = transactions_of(transactions, deduplicated, where=cond)
    return tx.select(
        "tx_hash",
        "block_time",
        "from_address",
        "to_address",
        round_half_away(wei_to_eth("value"), 4).alias("value_eth"),
        round_half_away(wei_to_eth(gas_fee_wei()), 6).alias("gas_eth"),
        counterparty_type("to_address").alias("recipient_type"),
    )


def _value_transfer_rows(transactions: DataFrame, deduplicated: bool) -> DataFrame:
    cond = F.col("success") & (F.col("value") > zero_wei())
    return transactions_of(transactions, deduplicated, where=cond)


def gas_spend_ranking(transactions: DataFrame, k: int = 100, *, deduplicated: bool = False) -> DataFrame:
    """The ``k`` senders that spent the most gas on value transfers."""
    tx = _value_transfer_rows(transactions, deduplicated)
    g = tx.groupBy(F.col("from_address").alias("sender")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum(gas_fee_wei()).alias("gas_wei"),
        F.sum("gas_price").alias("_price_sum"),
    )
    top = top_k(g, k, [F.col("gas_wei").desc(), F.col("sender").asc()], partition=(), rank_col="rank")
    return top.select(
        "sender",
        "transfers",
        "gas_wei",
        round_half_away(wei_to_eth("gas_wei"), 6).alias("gas_eth"),
        round_half_away(
            safe_div(F.col("_price_sum").cast("double") / F.lit(float(WEI_PER_GWEI)), F.col("transfers")), 2
        ).alias("avg_gas_price_gwei"),
        "rank",
    )


def network_monthly_gas(transactions: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Per UTC month: transactions, failures, zero-value calls and gas paid network-wide."""
    tx = transactions_of(transactions, deduplicated)
    is_transfer = F.col("success") & (F.col("value") > zero_wei())
    g = tx.groupBy(month_start().alias("month")).agg(
        F.count(F.lit(1)).alias("transactions"),
        F.count(F.when(~F.col("success"), 1)).alias("failed"),
        F.count(F.when(F.col("value") == zero_wei(), 1)).alias("zero_value"),
        F.count(F.when(is_transfer, 1)).alias("transfers"),
        F.sum(gas_fee_wei()).alias("gas_wei"),
        F.sum(F.when(is_transfer, gas_fee_wei()).otherwise(zero_wei())).alias("transfer_gas_wei"),
        F.sum("gas_price").alias("_price_sum"),
    )
    return g.select(
        "month",
        "transactions",
        "failed",
        "zero_value",
        "transfers",
        "gas_wei",
        "transfer_gas_wei",
        round_half_away(
            safe_div(F.col("_price_sum").cast("double") / F.lit(float(WEI_PER_GWEI)), F.col("transactions")), 2
        ).alias("avg_gas_price_gwei"),
    )


def top_counterparty_pairs(transactions: DataFrame, k: int = 100, *, deduplicated: bool = False) -> DataFrame:
    """The ``k`` (sender, recipient) pairs that moved the most ETH across the network."""
    tx = _value_transfer_rows(transactions, deduplicated)
    g = tx.groupBy("from_address", "to_address").agg(
        F.count(F.lit(1)).alias("transfers"),
        F.sum("value").alias("total_wei"),
        F.min("block_time").alias("first_transfer"),
        F.max("block_time").alias("last_transfer"),
    )
    order = [F.col("total_wei").desc(), F.col("from_address").asc(), F.col("to_address").asc_nulls_last()]
    top = top_k(g, k, order, partition=(), rank_col="rank")
    return top.select(
        "from_address",
        "to_address",
        "transfers",
        "total_wei",
        round_half_away(wei_to_eth("total_wei"), 4).alias("total_eth"),
        "first_transfer",
        "last_transfer",
        "rank",
    )


def counterparty_type_totals(transactions: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Transfer counts and value by recipient type: deposit contract, burn or regular."""
    tx = _value_transfer_rows(transactions, deduplicated)
    g = tx.groupBy(counterparty_type("to_address").alias("counterparty_type")).agg(
        F.count(F.lit(1)).alias("transfers"),
        F.countDistinct("from_address").alias("senders"),
        F.sum("value").alias("_total"),
        F.sum(gas_fee_wei()).alias("_gas"),
    )
    return g.select(
        "counterparty_type",
        "transfers",
        "senders",
        round_half_away(wei_to_eth("_total"), 4).alias("total_eth"),
        round_half_away(wei_to_eth("_gas"), 4).alias("gas_eth"),
    )


def approx_daily_active_addresses(
    transactions: DataFrame, rsd: float = 0.01, *, sketch: bool = False, deduplicated: bool = False
) -> DataFrame:
    """Per UTC day: transfers, and distinct active addresses and senders.

    Every transfer has exactly one sender leg, so counting sender legs counts transfers
    exactly in the same aggregation. The distinct counts are exact by default: with one
    group per day, a HyperLogLog++ buffer per day and task (16 KB at 1% error) moves more
    data than the distinct ``(day, address)`` pairs of the two-phase exact count, which
    never gathers a day into one task. ``sketch=True`` uses HyperLogLog++ at ``rsd``,
    worthwhile when days are few and addresses per day many.
    """
    legs = legs_of(transactions, None, deduplicated)
    sender = F.when(F.col("is_out"), F.col("subject"))
    if sketch:
        active, senders = F.approx_count_distinct("subject", rsd), F.approx_count_distinct(sender, rsd)
    else:
        active, senders = F.countDistinct("subject"), F.countDistinct(sender)
    return legs.groupBy(day_start().alias("day")).agg(
        F.count(F.when(F.col("is_out"), 1)).alias("transfers"),
        active.alias("active_addresses"),
        senders.alias("senders"),
    )


def transfer_frequencies(transactions: DataFrame, *, deduplicated: bool = False) -> DataFrame:
    """Per address: the number of transfers it sends or receives (a self-transfer once)."""
    legs = legs_of(transactions, None, deduplicated)
    return legs.groupBy(F.col("subject").alias("address")).agg(F.count(F.lit(1)).alias("transfers"))


def approx_heavy_counterparties(transactions: DataFrame, share: float = 0.005, *, deduplicated: bool = False) -> DataFrame:
    """Addresses taking part in at least ``share`` of all value transfers.

    Frequencies are counted exactly with a map-side combined aggregation, so the error
    bound of a frequent-items sketch is met with zero error; the threshold needs one
    scalar, the number of transfers, computed first.
    """
    tx = _value_transfer_rows(transactions, deduplicated)
    n = tx.count()
    freq = transfer_frequencies(tx, deduplicated=True)
    return freq.where(F.col("transfers") >= F.lit(share * n))
