"""Deal documents into shards of nearly equal size with sampled splitters.

Documents are ordered by the hash of their text, so shards mix all sources. A sample in
which a document's chance follows its size gives the quantile boundaries of many key
ranges; a text so frequent that it would overfill its range is subdivided by ``doc_id``.
Within the ranges running sums give every document its exact place among all bytes, and
the places are cut into equal shards. Equal texts stay in one shard unless they make up
more than a hundredth of it.

Only ids, sizes and hashes are shuffled, never texts, and all of it is built-in column
functions.

Defined cases: a NULL text has no bytes and the checksum of an empty one; rows with equal
``doc_id`` are dealt one by one; an empty table gives no rows. Extra columns are ignored.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stakelens.session import ensure_checkpoint_dir

#: Bytes that a document takes besides its text.
ROW_BYTES = 16
#: Key ranges for each shard, and sampled keys for each range.
RANGES_PER_SHARD, SAMPLES_PER_RANGE = 8, 32
_LOWEST = -(2**63)


def _splitters(slim: DataFrame, total: int, ranges: int) -> list[tuple[int, int]]:
    """Lower bounds (hash, doc_id) of all ranges but the first, from a size-weighted sample."""
    step = max(1, total // (ranges * SAMPLES_PER_RANGE))
    chance = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(step))
    sample = slim.where(chance < F.col("size")).select("code", "doc_id", F.greatest("size", F.lit(step)).alias("weight"))
    keys = sorted((r.code, r.doc_id, r.weight) for r in sample.toLocalIterator())
    bounds: list[tuple[int, int]] = []
    weight, each = 0, sum(k[2] for k in keys) / ranges
    for code, doc_id, w in keys:
        if weight >= each * (len(bounds) + 1):
            # A text that fills a range by itself is split further by doc_id.
            bound = (code, doc_id) if bounds and bounds[-1][0] == code else (code, _LOWEST)
            if not bounds or bound > bounds[-1]:
                bounds.append(bound)
        weight += w
    return bounds


def _range_of(bounds: list[tuple[int, int]]) -> Column:
    """Number of bounds at or below the row's key, by binary search."""
    if not bounds:
        return F.lit(0)
    number = lambda n: f"bigint('{n}')"
    table = F.expr(f"array({', '.join(f'struct({number(c)} AS code, {number(d)} AS doc_id)' for c, d in bounds)})")
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    key = F.struct("code", "doc_id")
    further = lambda at, step: F.when(at + step > len(bounds), at).when(F.get(table, at + step - 1) <= key, at + step).otherwise(at)
    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), further)


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """``(doc_id, size, text_crc32, shard, slot)`` for every document.

    ``shard`` runs from 0 to ``shards - 1`` and ``slot`` from 0 within each shard. No shard's
    bytes differ from the mean by more than its largest document and a hundredth.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    slim = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.xxhash64(text).alias("code"),
    ).checkpoint()
    total = slim.agg(F.sum("size")).first()[0] or 0
    bounds = _splitters(slim, total, shards * RANGES_PER_SHARD)
    dealt = slim.withColumn("range", _range_of(bounds))

    sums = {r.range: (r.bytes, r.rows) for r in dealt.groupBy("range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
    before = reduce(lambda out, k: [*out, tuple(a + b for a, b in zip(out[-1], sums.get(k, (0, 0)), strict=True))], range(len(bounds)), [(0, 0)])
    start = lambda k: F.get(F.expr(f"array({', '.join(f'{b[k]}L' for b in before)})"), F.col("range"))

    order = Window.partitionBy("range").orderBy("code", "doc_id")
    same = Window.partitionBy("range", "code")
    middle = start(0) + F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.expr("size div 2")
    placed = dealt.withColumns({"middle": middle, "rank": start(1) + F.row_number().over(order) - 1})
    together = F.sum("size").over(same) * (100 * shards) <= total
    place = F.when(together, F.min("middle").over(same)).otherwise(F.col("middle"))
    placed = placed.withColumn("shard", F.least(F.floor(place * shards / F.lit(max(total, 1))), F.lit(shards - 1)).cast("int"))
    first = placed.groupBy("shard").agg(F.min("rank").alias("first"))
    return placed.join(F.broadcast(first), "shard").select("doc_id", "size", "text_crc32", "shard", (F.col("rank") - F.col("first")).alias("slot"))


def write_shards(docs: DataFrame, dealt: DataFrame, path: str) -> None:
    """Write the documents with all their columns to one folder per shard, in slot order.

    ``doc_id`` must be unique.
    """
    places = dealt.select("doc_id", "shard", "slot")
    rows = docs.drop("shard", "slot").join(places, "doc_id")
    rows.repartition("shard").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
