"""Where money from watched addresses can have gone, over any number of transfers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.operators.joins import BROADCAST_MAX_ROWS, bounded_broadcast
from stakelens.session import ensure_checkpoint_dir

_PAIR = ["watched", "address"]


def _numbered(paths: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``paths`` with a number for each address, and ``(id, name)`` of all numbers."""
    names = paths.select(F.col("address").alias("name")).unionByName(paths.select(F.col("next").alias("name"))).distinct()
    names = names.select(F.monotonically_increasing_id().alias("id"), "name").checkpoint()
    for end in ("address", "next"):
        paths = paths.join(names.withColumnRenamed("name", end), end).drop(end).withColumnRenamed("id", end)
    return paths.checkpoint(), names


def _sooner(arrivals: DataFrame, known: DataFrame, hops: int) -> DataFrame:
    """The arrivals at addresses not reached before, or reached later."""
    met = arrivals.join(known, _PAIR, "left").groupBy(_PAIR).agg(
        F.coalesce(F.min("hops"), F.lit(hops)).cast("long").alias("hops"), F.min("arrival").alias("arrival"), F.min("reached_at").alias("before")
    )
    return met.where("before is null or arrival < before").select(*_PAIR, "hops", F.col("arrival").alias("reached_at"))


def watchlist_exposure(watchlist: DataFrame, transactions: DataFrame) -> DataFrame:
    """Every address that a chain of ever later transfers leads to from a watched address.

    ``hops`` is the length of the shortest chain, ``reached_at`` the earliest arrival by any.
    Round n finds the earliest arrivals by at most n transfers: it follows only the addresses
    that the round before reached for the first time or earlier than known, and ends when
    there are none. Only the earliest arrival at an address matters for what it can pass on.

    Each round stores just its own rows; the least values of a pair are its result. Smaller
    layers of rows are put together, so that their number stays small in any number of rounds.
    """
    spark = transactions.sparkSession
    ensure_checkpoint_dir(spark)
    moved = F.col("success") & (F.col("value") > F.lit(0).cast("decimal(38,0)")) & (F.col("to_address") != F.col("from_address"))
    # Repeated deliveries and equal transfers of one moment lead to the same places.
    paths = transactions.where(moved).select(F.col("from_address").alias("address"), F.col("to_address").alias("next"), "block_time").distinct().checkpoint()
    paths, names = _numbered(paths)
    watched = names.join(bounded_broadcast(watchlist.select(F.col("address").alias("name")).distinct()), "name", "left_semi").checkpoint()

    first = paths.withColumnRenamed("address", "watched").join(bounded_broadcast(watched.select(F.col("id").alias("watched"))), "watched")
    first = first.groupBy("watched", F.col("next").alias("address")).agg(F.min("block_time").alias("reached_at"))
    latest = first.select(*_PAIR, F.lit(1).cast("long").alias("hops"), "reached_at").checkpoint()
    layers, hops = [], 1
    while count := latest.count():
        layers.append((count, latest))
        while len(layers) > 1 and layers[-2][0] < 2 * layers[-1][0]:
            (n, newer), (m, older) = layers.pop(), layers.pop()
            layers.append((n + m, older.unionByName(newer).coalesce(int(spark.conf.get("spark.sql.shuffle.partitions"))).checkpoint()))
        known = reduce(DataFrame.unionByName, [rows for _, rows in layers])
        hops += 1
        onward = paths.join(latest.select(*_PAIR, "reached_at"), "address").where("block_time > reached_at and next != watched")
        arrivals = onward.groupBy("watched", F.col("next").alias("address")).agg(F.min("block_time").alias("arrival"))
        if count <= BROADCAST_MAX_ROWS:
            # Few arrivals are looked up in what is known without shuffling that.
            arrivals = arrivals.checkpoint()
            if arrivals.count() <= BROADCAST_MAX_ROWS:
                known = known.join(F.broadcast(arrivals.select(_PAIR)), _PAIR, "left_semi")
        latest = _sooner(arrivals, known, hops).checkpoint()

    # Dealt by address already, so that the names need no further shuffle of the pairs.
    found = reduce(DataFrame.unionByName, [rows for _, rows in layers], latest).repartition("address")
    found = found.groupBy(_PAIR).agg(F.min("hops").alias("hops"), F.min("reached_at").alias("reached_at"))
    found = found.join(names.select(F.col("id").alias("address"), F.col("name").alias("to")), "address")
    found = found.join(bounded_broadcast(watched.select(F.col("id").alias("watched"), F.col("name").alias("from"))), "watched")
    return found.select(F.col("from").alias("watched"), F.col("to").alias("address"), "hops", "reached_at")
