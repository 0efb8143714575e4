"""Conversations cut into blocks of consecutive turns, so that none has to fit in one task.

Turns are dealt over the cluster by ranges of conversation and turn. A run of at most
``BLOCK_TURNS`` neighbours of one conversation is a block. Work that needs a whole
conversation sums up each block in a few numbers, combines those numbers along the
conversation, and hands every block what it has to know of the others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most turns in a block. A conversation has one summary for so many turns.
BLOCK_TURNS = 1 << 14


def text_code(*columns: str) -> Column:
    """A 16-byte code of some text columns; NULL and empty texts count as equal."""
    parts = [F.coalesce(F.col(c), F.lit("")) for c in columns]
    sizes = [F.char_length(p).cast("string") for p in parts]
    return F.unhex(F.md5(F.concat_ws(" ", *sizes, *parts)))


def turn_blocks(turns: DataFrame, order: list[str], block_turns: int = BLOCK_TURNS) -> DataFrame:
    """``(conv_id, block, items)``: the rows of ``turns`` in the given order, block by block.

    ``order`` names columns that no two rows of a conversation share in full, so that the
    order is the same however often a task is run. ``items`` holds all columns but
    ``conv_id``. The result is checkpointed, because a second run could cut other ranges.
    """
    keys = ["conv_id", *order]
    placed = turns.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    items = F.array_sort(F.collect_list(F.struct("at", *[c for c in turns.columns if c != "conv_id"])))
    block = F.floor(F.col("at") / F.lit(block_turns)).cast("long").alias("block")
    return placed.groupBy("conv_id", block).agg(items.alias("items")).checkpoint()


def mapped_rows(rows: DataFrame, change: Callable[[dict], Iterable[dict]], schema: str) -> DataFrame:
    """Each row as a dictionary turned into any number of rows of ``schema``, without a shuffle."""
    arrow = rows.sparkSession.createDataFrame([], schema).toArrow().schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 1024):
                made = [new for row in batch.slice(begin, 1024).to_pylist() for new in change(row)]
                yield pa.RecordBatch.from_pylist(made, arrow)

    return rows.mapInArrow(run, schema)


def with_context(
    blocks: DataFrame, summarise: Callable[[list[dict]], list], chain: Callable[[list[list]], list[list]], number: str = "long"
) -> DataFrame:
    """``blocks`` with a column ``given``: what each block has to know of its conversation.

    ``summarise`` makes a few whole numbers of the items of one block. ``chain`` takes those
    of all blocks of a conversation, in order, and returns the numbers to give to each.
    ``number`` is their Spark type.
    """
    summaries = mapped_rows(
        blocks,
        lambda row: [{"conv_id": row["conv_id"], "block": row["block"], "summary": summarise(row["items"])}],
        f"conv_id long, block long, summary array<{number}>",
    )

    def hand_out(row: dict) -> Iterator[dict]:
        numbers = chain([part["summary"] for part in row["parts"]])
        for part, given in zip(row["parts"], numbers, strict=True):
            yield {"conv_id": row["conv_id"], "block": part["block"], "given": given}

    together = summaries.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("block", "summary"))).alias("parts"))
    return blocks.join(mapped_rows(together, hand_out, f"conv_id long, block long, given array<{number}>"), ["conv_id", "block"])
