"""Clusters against a brute-force union-find; sketches against exact counts; label guesses
against held-out labels."""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import functions as F

from stakelens.operators.components import connected_components
from stakelens.plans import approx, clusters, labels, transfers
from stakelens.sources.readers import read_deposits, read_transactions, read_withdrawals
from stakelens.sources.schemas import DEPOSITS


def union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in list(parent):
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_components_on_a_long_chain(spark):
    # A made-up chain 0-1-2-...-199 plus a separate pair and a self-link.
    edges = [(i, i + 1) for i in range(199)] + [(500, 501), (600, 600)]
    df = spark.createDataFrame(edges, "src long, dst long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == union_find(edges)


def test_depositor_clusters_match_union_find(spark, data_dir):
    d = read_deposits(spark, f"{data_dir}/odd")
    out = clusters.depositor_clusters(d).collect()
    pairs = [(bytes(r.tx_from), bytes(r.withdrawal_address)) for r in d.select("tx_from", "withdrawal_address").collect()]
    expected = union_find(pairs)
    got = {bytes(r.address): bytes(r.cluster_id) for r in out}
    assert got == expected
    sizes = {}
    for n, c in expected.items():
        sizes[c] = sizes.get(c, 0) + 1
    assert all(r.cluster_size == sizes[bytes(r.cluster_id)] for r in out)
    total = d.dropDuplicates(["deposit_index"]).count()
    per_cluster = {bytes(r.cluster_id): r.deposits for r in out}
    assert sum(per_cluster.values()) == total


def test_distinct_sketches_within_five_percent(spark, data_dir):
    d = read_deposits(spark, f"{data_dir}/sf0.01")
    est = {r.entity: r for r in approx.approx_depositors_by_entity(d).collect()}
    exact = d.groupBy(F.coalesce("entity", F.lit("Direct Deposit")).alias("entity")).agg(
        F.countDistinct("tx_from").alias("dep"), F.countDistinct("withdrawal_address").alias("ben")
    )
    for r in exact.collect():
        assert abs(est[r.entity].depositors - r.dep) <= 0.05 * r.dep
        assert abs(est[r.entity].beneficiaries - r.ben) <= 0.05 * r.ben
        if r.dep < 1000:
            assert est[r.entity].depositors == r.dep


def test_reward_quantiles_follow_the_rank_rule(spark, data_dir):
    w = read_withdrawals(spark, f"{data_dir}/sf0.01")
    q = {r.subject: r for r in approx.approx_reward_quantiles(w).collect()}
    rewards = w.dropDuplicates(["withdrawal_index"]).where("amount < 1000000000")
    per = rewards.groupBy("address").agg(F.sort_array(F.collect_list("amount")).alias("a")).collect()
    for r in per:
        values, n = r.a, len(r.a)
        got = q[r.address]
        assert got.rewards == n
        for qq, v in ((0.5, got.p50_eth), (0.9, got.p90_eth), (0.99, got.p99_eth)):
            exact_rank = math.ceil(qq * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == round(v * 1e9)]
            assert ranks, "the estimate must be an actual reward amount"
            slack = max(1, math.ceil(0.01 * n))
            assert min(abs(k - exact_rank) for k in ranks) <= slack


def test_heavy_counterparties_bounds(spark, data_dir):
    t = read_transactions(spark, f"{data_dir}/sf0.01")
    got = {bytes(r.address): r.transfers for r in transfers.approx_heavy_counterparties(t).collect()}
    exact = transfers.transfer_frequencies(t).collect()
    n = transfers._value_transfer_rows(t, False).count()
    for r in exact:
        if r.transfers >= 0.005 * n:
            assert bytes(r.address) in got
        if r.transfers < 0.004 * n:
            assert bytes(r.address) not in got
        if bytes(r.address) in got:
            assert r.transfers - 0.001 * n <= got[bytes(r.address)] <= r.transfers


def test_label_guesses_beat_held_out_labels(spark, data_dir):
    d = read_deposits(spark, f"{data_dir}/sf0.01")
    r = labels.held_out_accuracy(d).first()
    assert r.held_out > 100
    assert r.accuracy >= 0.9, r
    guesses = labels.entity_label_inference(d)
    lacking = d.dropDuplicates(["deposit_index"]).where(F.col("entity").isNull() | F.col("entity_category").isNull()).count()
    assert guesses.count() == lacking
    assert guesses.where("entity is null or not confidence between 0 and 1").isEmpty()


def test_unknown_senders_are_guessed_by_their_pattern(spark):
    # Made-up deposits: one service stakes 32 ETH at a time, the other 2,048; senders never repeat.
    at = dt.datetime(2024, 3, 1)
    rows = [(i, at, b"b%d" % i, b"s%d" % i, 2048.0 if i % 3 else 32.0, "Big" if i % 3 else "Small", None) for i in range(120)]
    r = labels.held_out_accuracy(spark.createDataFrame(rows, DEPOSITS), "tx_from").first()
    assert r.held_out > 5 and r.accuracy == 1.0 and r.commonest < 1.0
    blank = spark.createDataFrame([(1, at, b"b", None, None, None, None)], DEPOSITS)
    assert [tuple(x) for x in labels.entity_label_inference(blank).collect()] == [(1, None, None, None, None)]


def test_daily_active_sketch_within_five_percent(spark, data_dir):
    t = read_transactions(spark, f"{data_dir}/sf0.01")
    exact = {r.day: r for r in transfers.approx_daily_active_addresses(t).collect()}
    for r in transfers.approx_daily_active_addresses(t, sketch=True).collect():
        e = exact[r.day]
        assert r.transfers == e.transfers
        # A sketch may miss a small count by one; beyond that it stays within 5%.
        assert abs(r.active_addresses - e.active_addresses) <= max(1, 0.05 * e.active_addresses)
        assert abs(r.senders - e.senders) <= max(1, 0.05 * e.senders)
