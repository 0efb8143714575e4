"""Address clusters linked by deposits (depositor to beneficiary)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.functions.numeric import eth_sum
from stakelens.operators.components import connected_components
from stakelens.session import ensure_checkpoint_dir
from stakelens.sources.readers import clean_deposits


def depositor_clusters(deposits: DataFrame) -> DataFrame:
    """Every address of deposits with its cluster: smallest member, size, deposits, stake.

    A deposit links its ``tx_from`` and ``withdrawal_address``; links are undirected and
    transitive. Both addresses of a deposit lie in one cluster, so a deposit is counted
    in the cluster of its beneficiary.
    """
    ensure_checkpoint_dir(deposits.sparkSession)
    d = clean_deposits(deposits)
    comp = connected_components(d.select(F.col("tx_from").alias("src"), F.col("withdrawal_address").alias("dst")))
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    per_deposit = d.select("withdrawal_address", "amount_staked").join(
        comp.select(F.col("node").alias("withdrawal_address"), "component"), "withdrawal_address"
    )
    stake = per_deposit.groupBy("component").agg(
        F.count(F.lit(1)).alias("deposits"), eth_sum("amount_staked").alias("staked_eth")
    )
    per_cluster = sizes.join(stake, "component", "left").fillna(0, subset=["deposits"])
    return comp.join(per_cluster, "component").select(
        F.col("node").alias("address"),
        F.col("component").alias("cluster_id"),
        "cluster_size",
        "deposits",
        "staked_eth",
    )
