"""Connected components of an undirected edge list, as repeated star contractions.

Links are kept as (larger node, smaller node). One round rewires them in two steps. In
the first, every node links its larger neighbours to the smallest node it knows; in the
second, every node links itself and its smaller neighbours to the smallest of them. Both
keep the components as they are and shorten all paths at once, so a chain of any order
collapses in about as many rounds as its length has binary digits. At the fixed point
every node links straight to the smallest node of its component.

The loop runs on the driver but moves no data through it: each round writes its links
and the per-node minima to the shared checkpoint folder, which cuts the lineage, and
compares two sums. The links of a giant component meet at its smallest node in the
first step; both sides of that join are read from the checkpoint folder, so adaptive
execution can split such a node over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _fingerprint(links: DataFrame) -> tuple:
    """Equal for equal sets of distinct links."""
    code = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.sum(code.bitwiseAND(F.lit(0x7FFFFFFF))), F.bit_xor(code)).first())


def _rewired(links: DataFrame) -> DataFrame:
    """One round over distinct links (a, b) with a > b."""
    both = links.select(F.col("b").alias("b"), F.col("a").alias("other")).unionByName(
        links.select(F.col("a").alias("b"), F.col("b").alias("other"))
    )
    nearest = both.groupBy("b").agg(F.min("other").alias("m")).select("b", F.least("b", "m").alias("m")).checkpoint()
    outer = links.join(nearest, "b").select("a", F.col("m").alias("b")).distinct()
    smallest = outer.groupBy("a").agg(F.min("b").alias("m"))
    inner = outer.join(smallest, "a").where(F.col("b") > F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return smallest.select("a", F.col("m").alias("b")).unionByName(inner).distinct().checkpoint()


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node of ``edges``; ``component`` is its smallest node.

    ``edges`` holds undirected links in columns ``src`` and ``dst``; self-links and
    repeats are allowed, and links with a NULL end are ignored.
    """
    given = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(F.col("a").isNotNull() & F.col("b").isNotNull())
    pairs = given.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    links = pairs.where("a > b")
    before, now = None, _fingerprint(links)
    while now != before:
        links = _rewired(links)
        before, now = now, _fingerprint(links)
    nodes = pairs.select(F.col("a").alias("node")).unionByName(pairs.select(F.col("b").alias("node"))).distinct()
    roots = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.join(roots, "node", "left").select("node", F.coalesce("component", "node").alias("component"))
