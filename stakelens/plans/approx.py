"""Sketch-based reports: distinct counts and quantiles at bounded error.

HyperLogLog sketches (``hll_sketch_agg``) and Greenwald-Khanna summaries
(``percentile_approx``) keep a fixed-size state per group, so a hot address or service
costs the same memory as any other and partial aggregation happens before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.classifiers import REWARD_LIMIT_GWEI, entity_or_direct
from stakelens.functions.numeric import GWEI_PER_ETH
from stakelens.operators.scope import Addresses
from stakelens.plans._inputs import withdrawals_of

# Sketches of 2**14 registers: under 1% standard error, so a 5% bound is five errors away.
DISTINCT_LG_K = 14
# Rank accuracy of the quantile summaries: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_depositors_by_entity(deposits: DataFrame, lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Per service: exact deposits and approximate distinct depositors and beneficiaries.

    The sketches hold small sets as they are, so small counts are exact. Repeated
    deliveries don't change distinct counts, so the rows are read as delivered. The exact
    deposit count is its own aggregation: mixed with the sketches in one ``agg``, Spark
    would keep sketch buffers per deposit key.
    """
    keyed = deposits.select(entity_or_direct().alias("entity"), "deposit_index", "tx_from", "withdrawal_address")
    distinct = lambda column: F.hll_sketch_estimate(F.hll_sketch_agg(column, lg_k))
    sketches = keyed.groupBy("entity").agg(distinct("tx_from").alias("depositors"), distinct("withdrawal_address").alias("beneficiaries"))
    exact = keyed.select("entity", "deposit_index").distinct().groupBy("entity").agg(F.count(F.lit(1)).alias("deposits"))
    return exact.join(sketches, "entity").select("entity", "deposits", "depositors", "beneficiaries")


def approx_reward_quantiles(
    withdrawals: DataFrame, addresses: Addresses = None, accuracy: int = QUANTILE_ACCURACY, *, deduplicated: bool = False
) -> DataFrame:
    """Per subject: exact reward count and the 50th, 90th and 99th percentile reward.

    Each percentile is an actual reward amount whose rank is within ``n / accuracy`` of
    the exact rank.
    """
    w = withdrawals_of(withdrawals, addresses, deduplicated, where=F.col("amount") < F.lit(REWARD_LIMIT_GWEI))
    q = w.groupBy("subject").agg(
        F.count(F.lit(1)).alias("rewards"),
        F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    eth = float(GWEI_PER_ETH)
    return q.select(
        "subject",
        "rewards",
        (F.col("_q")[0] / eth).alias("p50_eth"),
        (F.col("_q")[1] / eth).alias("p90_eth"),
        (F.col("_q")[2] / eth).alias("p99_eth"),
    )
