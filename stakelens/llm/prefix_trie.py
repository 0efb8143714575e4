"""The tree of shared beginnings of conversations, with totals over every subtree.

Conversations that begin with the same turns share the nodes of those turns. A node's code
is made of all turns down to it, so equal beginnings find each other by grouping, without
comparing conversations. A node belongs to its member with the smallest id.

Totals over subtrees go up the tree in bands of ``BAND`` depths. Inside a band, each
conversation adds up what it owns from the bottom of the band and hands a node's sum to
that node: at most one row per depth of the band. The top nodes of all bands then form a
tree of their own, lower by the factor ``BAND``, which is summed up in the same way; its
complete totals are handed to the nodes of the band above. So a tree of depth d takes about
log(d) / log(BAND) rounds, and no node is copied to more than ``BAND`` ancestors in a round.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stakelens.llm.turn_blocks import BLOCK_TURNS, mapped_rows, text_code, turn_blocks, with_context

#: Depths in a band.
BAND = 16
#: Codes of beginnings are polynomials over this prime field, so that blocks can be joined.
PRIME = 2**127 - 1
BASE = int.from_bytes(b"turns of a talk", "big")

WORD = r"[^\x20\x09-\x0D]+"


def _longer(beginning: int, item: dict) -> int:
    return (beginning * BASE + int.from_bytes(item["code"], "big") + 1) % PRIME


def _bytes(number: int) -> bytes:
    return number.to_bytes(16, "big")


def _summary(items: list[dict]) -> list[bytes]:
    *_, code = accumulate(items, _longer, initial=0)
    return [_bytes(len(items)), _bytes(code)]


def _beginnings(summaries: list[list[bytes]]) -> list[list[bytes]]:
    """The number and the code of the turns before each block."""
    out, turns, code = [], 0, 0
    for size, part in summaries:
        out.append([_bytes(turns), _bytes(code)])
        size = int.from_bytes(size, "big")
        turns, code = turns + size, (code * pow(BASE, size, PRIME) + int.from_bytes(part, "big")) % PRIME
    return out


def _nodes(row: dict) -> Iterator[dict]:
    turns, code = (int.from_bytes(g, "big") for g in row["given"])
    for depth, item in enumerate(row["items"], turns + 1):
        parent, code = code, _longer(code, item)
        yield {"conv_id": row["conv_id"], "depth": depth, "code": _bytes(code), "parent": _bytes(parent), "words": item["words"]}


def beginnings(turns: DataFrame, conversations: DataFrame, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """``(conv_id, depth, code, parent, words)``: every beginning of every conversation.

    Depth 0 is the empty beginning, which all ``conversations(conv_id)`` share, also those
    without turns.
    """
    said = turns.where("conv_id is not null").select(
        "conv_id", "turn", text_code("role", "text").alias("code"), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(WORD)).cast("long").alias("words")
    )
    # Equal turns with one number are counted first and parted again by a number of their own.
    equal = said.groupBy("conv_id", "turn", "code", "words").agg(F.count("*").alias("copies"))
    parted = equal.select("conv_id", "turn", "code", "words", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))
    blocks = turn_blocks(parted, ["turn", "code", "copy"], block_turns)
    schema = "conv_id long, depth long, code binary, parent binary, words long"
    told = mapped_rows(with_context(blocks, _summary, _beginnings, "binary"), _nodes, schema)
    ids = conversations.select("conv_id").unionByName(turns.select("conv_id")).where("conv_id is not null").distinct()
    nothing = F.lit(0).cast("long")
    empty = ids.select(
        "conv_id", nothing.alias("depth"), F.lit(_bytes(0)).alias("code"), F.lit(None).cast("binary").alias("parent"), nothing.alias("words")
    )
    return told.unionByName(empty).checkpoint()


def subtree_sums(paths: DataFrame, measures: list[str], band: int = BAND) -> DataFrame:
    """``(code, *measures)``: each node's measures summed over the node and all below it.

    ``paths(conv_id, depth, code, *measures)`` holds the way from the root to every node.
    The measures are filled in one conversation for each node and NULL in the others.
    """
    deepest = paths.agg(F.max("depth")).first()[0]
    step = F.struct("depth", "code", *measures)
    ways = paths.groupBy("conv_id", F.floor(F.col("depth") / F.lit(band)).cast("long").alias("band"))
    ways = ways.agg(F.array_sort(F.collect_list(step)).alias("way"))
    if deepest is not None and deepest >= band:
        ways = ways.checkpoint()
    owned = ways.where(F.exists("way", lambda s: s[measures[0]].isNotNull())).select("way", F.posexplode("way").alias("at", "node"))

    def below(measure: str):
        """What the conversation itself owns from the node down to the end of the band."""
        rest = F.slice("way", F.col("at") + 1, F.size("way"))
        return F.aggregate(rest, F.lit(0).cast("long"), lambda total, s: total + F.coalesce(s[measure], F.lit(0)))

    sums = [F.sum(m).cast("long").alias(m) for m in measures]
    inside = owned.select("node.code", *[below(m).alias(m) for m in measures]).groupBy("code").agg(*sums)
    if deepest is None or deepest < band:
        return inside
    inside = inside.checkpoint()
    tops = paths.where(F.col("depth") % band == 0).select("conv_id", (F.col("depth") / band).cast("long").alias("depth"), "code", F.col(measures[0]).isNotNull().alias("own"))
    own = tops.where("own").join(inside, "code").drop("own")
    others = tops.where("not own").drop("own")
    complete = subtree_sums(own.unionByName(others, allowMissingColumns=True).checkpoint(), measures, band).checkpoint()
    # A top node's complete total goes to its ancestors in the band above.
    sent = own.where("depth > 0").select("conv_id", (F.col("depth") - 1).alias("band"), "code").join(complete, "code").drop("code")
    handed = sent.join(ways, ["conv_id", "band"]).select(F.explode("way.code").alias("code"), *measures)
    return inside.unionByName(handed).groupBy("code").agg(*sums)


class PrefixTrie:
    """The prefix tree of conversations in ``turns(conv_id, turn, role, text)``.

    Turns stand in the order of their numbers, missing ones first, and those with one number
    in the order of a code of role and text. NULL texts and roles equal empty ones. Repeated
    turns are turns of their own. Rows without a ``conv_id`` are left out, further columns are
    ignored. ``conversations`` may name conversations without turns; they end at the root.
    Without any conversation there are no nodes.
    """

    def __init__(self, turns: DataFrame, conversations: DataFrame | None = None, block_turns: int = BLOCK_TURNS, band: int = BAND):
        self.band = band
        self.paths = beginnings(turns, turns if conversations is None else conversations, block_turns)
        members = self.paths.groupBy("code", "parent", "depth", "words")
        self.shared = members.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).checkpoint()

    def nodes(self) -> DataFrame:
        """One row per node: ``code, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens``.

        ``saved_tokens`` counts the words that need not be read again if a shared beginning
        is read once, over the whole subtree.
        """
        children = self.shared.groupBy(F.col("parent").alias("code")).agg(F.count("*").alias("n_children"))
        nodes = self.shared.join(children, "code", "left").fillna(0, ["n_children"]).checkpoint()
        owners = nodes.where("n_children > 0").select(F.col("code").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
        own = nodes.select(
            "code",
            "conv_id",
            F.when(F.col("n_children") == 0, 1).otherwise(0).cast("long").alias("n_leaves"),
            ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens"),
        )
        paths = self.paths.select("conv_id", "depth", "code").join(own, ["code", "conv_id"], "left").checkpoint()
        sums = subtree_sums(paths, ["n_leaves", "saved_tokens"], self.band)
        columns = ["code", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
        return nodes.join(owners, "parent", "left").join(sums, "code").select(columns)

    def ends(self) -> DataFrame:
        """``(conv_id, code)``: the node at which each conversation ends."""
        last = self.paths.groupBy("conv_id").agg(F.max("depth").alias("depth"))
        return self.paths.join(last, ["conv_id", "depth"]).select("conv_id", "code")
