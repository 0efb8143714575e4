"""Who deals with whom: shared counterparties, and money that comes back."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stakelens.operators.scope import value_transfers
from stakelens.plans._inputs import legs_of
from stakelens.session import ensure_checkpoint_dir


def subject_counterparty_overlap(watchlist: DataFrame, transactions: DataFrame) -> DataFrame:
    """Pairs of watched addresses with the counterparties they share and the value moved with these.

    All transfers of a watched address with one counterparty are added up first. So a
    counterparty that deals with everybody, such as the deposit contract, has at most one row
    for each watched address when the pairs are formed.
    """
    legs = legs_of(transactions, watchlist).where(F.col("counterparty") != F.col("subject"))
    dealt = legs.groupBy("subject", "counterparty").agg(F.sum("value").alias("wei"))
    one = dealt.select(F.col("subject").alias("address_a"), "counterparty", F.col("wei").alias("wei_a"))
    other = dealt.select(F.col("subject").alias("address_b"), "counterparty", F.col("wei").alias("wei_b"))
    shared = one.join(other, "counterparty").where("address_a < address_b")
    return shared.groupBy("address_a", "address_b").agg(
        F.count("*").alias("shared_counterparties"), F.sum(F.col("wei_a") + F.col("wei_b")).cast("decimal(38,0)").alias("shared_wei")
    )


#: Addresses at most whose transfers are counted apart, candidates per transfer in the first search,
#: and how much longer each further search looks ahead.
BUSY_ADDRESSES, FIRST_CANDIDATES, WIDER = 20_000, 2, 8


def _numbered(sent: DataFrame) -> DataFrame:
    """``(id, time, payer, payee)`` of each transfer, with numbers for the addresses and microseconds."""
    ends = sent.select(F.explode(F.array("from_address", "to_address")).alias("address")).distinct().checkpoint()
    number = ends.withColumn("number", F.monotonically_increasing_id()).checkpoint()
    rows = sent.select("id", F.unix_micros("block_time").alias("time"), "from_address", "to_address")
    for address, name in (("from_address", "payer"), ("to_address", "payee")):
        rows = rows.join(number.select(F.col("address").alias(address), F.col("number").alias(name)), address).drop(address)
    return rows.checkpoint()


def _search_sides(links: DataFrame) -> DataFrame:
    """``links`` with ``candidates``, about how many transfers a search for a return meets in all
    history, and ``from_payer``: whether fewer arrive at the payer than leave the payee."""
    least = links.count() // BUSY_ADDRESSES
    away = links
    for side, other, name in (("payer", "payee", "arriving"), ("payee", "payer", "leaving")):
        busy = links.groupBy(F.col(other).alias(side)).agg(F.count("*").alias(name)).where(F.col(name) > least)
        away = away.join(F.broadcast(busy), side, "left").fillna(least, [name])
    return away.select("id", "time", "payer", "payee", F.least("arriving", "leaving").alias("candidates"), F.expr("arriving <= leaving").alias("from_payer"))


def _first_returns(away: DataFrame, links: DataFrame, micros: int) -> DataFrame:
    """``(id, back_id)``: the earliest return of each transfer of ``away`` that has one within ``micros``.

    A candidate is a transfer to the payer, whose sender the payee must have paid in between, or
    one from the payee, whose recipient must pay the payer afterwards.
    """
    def span(time: Column | str) -> Column:
        return F.floor((F.col(time) if isinstance(time, str) else time) / F.lit(micros))

    side = F.col("from_payer")
    starts = away.select("id", "time", "from_payer", F.when(side, F.col("payer")).otherwise(F.col("payee")).alias("at"),
                         F.when(side, F.col("payee")).otherwise(F.col("payer")).alias("far"), F.explode(F.array(span("time"), span("time") + 1)).alias("span"))
    ends = F.array(F.struct(F.lit(True).alias("from_payer"), F.col("payee").alias("at"), F.col("payer").alias("other")),
                   F.struct(F.lit(False).alias("from_payer"), F.col("payer").alias("at"), F.col("payee").alias("other")))
    candidates = links.select(F.inline(ends), F.col("id").alias("met_id"), F.col("time").alias("met"), span("time").alias("span"))
    met = starts.join(candidates, ["from_payer", "at", "span"]).where((F.col("met") > F.col("time")) & (F.col("met") <= F.col("time") + micros))
    direct = met.where("other = far").select("id", F.col("met").alias("back"), F.col("met_id").alias("back_id"))

    # The missing transfer pays from ``far`` to ``other`` before the one met, or from ``other`` to ``far`` after it.
    after = F.when(side, F.col("time")).otherwise(F.col("met"))
    until = F.when(side, F.col("met") - 1).otherwise(F.col("time") + micros)
    missing = met.where("other != far").select(
        "id", "from_payer", "met", "met_id", after.alias("after"), until.alias("until"),
        F.when(side, F.col("far")).otherwise(F.col("other")).alias("payer"), F.when(side, F.col("other")).otherwise(F.col("far")).alias("payee"),
        F.explode(F.array_distinct(F.array(span(after), span(until)))).alias("span"),
    )
    linked = missing.join(links.select("payer", "payee", "time", F.col("id").alias("link_id"), span("time").alias("span")), ["payer", "payee", "span"])
    linked = linked.where("time > after and time <= until")
    via = linked.select("id", F.when(side, F.col("met")).otherwise(F.col("time")).alias("back"), F.when(side, F.col("met_id")).otherwise(F.col("link_id")).alias("back_id"))
    return direct.unionByName(via).groupBy("id").agg(F.min(F.struct("back", "back_id")).alias("first")).select("id", "first.back_id")


def round_trip_transfers(transactions: DataFrame, window_days: int = 30) -> DataFrame:
    """Transfers whose recipient sends money back within ``window_days``, directly or through
    one other address, each with the earliest return.

    Returns are first looked for within a short time, then, for transfers without one, within
    ever longer times up to the whole window. The busier the addresses, the sooner money comes
    back and the shorter the first search, so a transfer meets few others in any ledger.
    """
    ensure_checkpoint_dir(transactions.sparkSession)
    between = F.col("to_address").isNotNull() & (F.col("to_address") != F.col("from_address"))
    columns = ["tx_hash", "block_time", "from_address", "to_address", "value"]
    sent = value_transfers(transactions.select(*columns, "success").where(between).repartitionByRange("tx_hash")).select(columns)
    # Numbers follow the order of the hashes, which decides between returns of one moment.
    sent = sent.sortWithinPartitions("tx_hash").withColumn("id", F.monotonically_increasing_id()).checkpoint()
    links = _numbered(sent)
    away = _search_sides(links)
    window = window_days * 86_400_000_000
    share = away.agg(F.avg("candidates") * window / F.greatest(F.lit(window), F.max("time") - F.min("time"))).first()[0] or 0
    searches = [window]
    while share > FIRST_CANDIDATES and searches[0] > 60_000_000:
        share, searches = share / WIDER, [searches[0] // WIDER, *searches]
    found = []
    for within in searches:
        found.append(_first_returns(away, links, within).checkpoint())
        away = away.join(found[-1].select("id"), "id", "left_anti")
    back = sent.select(F.col("id").alias("back_id"), F.struct("tx_hash", "block_time", F.col("from_address").alias("sender"), "value").alias("back"))
    return reduce(DataFrame.unionByName, found).join(sent, "id").join(back, "back_id").select(
        "tx_hash",
        F.col("from_address").alias("sender"),
        F.col("to_address").alias("recipient"),
        F.col("block_time").alias("sent_at"),
        F.col("value").alias("sent_wei"),
        F.col("back.tx_hash").alias("return_hash"),
        F.col("back.sender").alias("returned_from"),
        F.col("back.block_time").alias("returned_at"),
        F.col("back.value").alias("returned_wei"),
    )
