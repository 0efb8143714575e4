"""Sinks for the streaming jobs, safe to replay after a restart.

Structured Streaming replays a micro-batch whose commit did not reach the checkpoint, and a
stop in the middle of a write can leave some of its files behind. So every attempt at a
batch marks its rows with an id of its own, and records that id only after all its rows are
stored. Readers take, for each batch, the rows of one recorded attempt: leftovers of a
broken attempt and repeats of a replayed one never count, and nothing has to be deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stakelens.session import new_run_id

BATCH_COLUMN, ATTEMPT_COLUMN = "_batch", "_attempt"


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Store one attempt at a micro-batch, then record that it is complete."""
    mark = {BATCH_COLUMN: F.lit(batch_id).cast("long"), ATTEMPT_COLUMN: F.lit(new_run_id())}
    df.withColumns(mark).write.mode("append").parquet(f"{path}/rows")
    df.sparkSession.range(0, 1, 1, 1).select(*[v.alias(k) for k, v in mark.items()]).write.mode("append").parquet(f"{path}/complete")


def complete_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of every completed batch, once each, with the batch number."""
    complete = spark.read.parquet(f"{path}/complete").groupBy(BATCH_COLUMN).agg(F.min(ATTEMPT_COLUMN).alias(ATTEMPT_COLUMN))
    return spark.read.parquet(f"{path}/rows").join(complete, [BATCH_COLUMN, ATTEMPT_COLUMN], "left_semi").drop(ATTEMPT_COLUMN)


class AddedTotals:
    """``foreachBatch`` handler that stores the totals of each batch's new rows.

    ``totals`` turns rows into additive totals, so that the stored ones of all batches only
    have to be combined. Rows equal in ``key`` are copies: those in one batch count once, and
    those that an earlier batch brought don't count again. For that, the keys of every batch
    are stored with their ``block_time``; as copies share it, only keys from the time that a
    batch spans are read again. Memory doesn't grow with the feed.
    """

    def __init__(self, path: str, key: str, totals: Callable[[DataFrame], DataFrame]):
        self.path, self.key, self.totals = path, key, totals

    def __call__(self, df: DataFrame, batch_id: int) -> None:
        spark, keys = df.sparkSession, f"{self.path}/keys"
        # Whole seconds, as Parquet keeps no ranges for timestamps by which files could be skipped.
        span = Observation()
        seen = df.select(self.key, F.unix_seconds("block_time").alias("second"))
        append_batch(seen.observe(span, F.min("second").alias("first"), F.max("second").alias("last")), keys, batch_id)
        first, last = span.get["first"], span.get["last"]
        # Dealt by key first: all cores then look for copies, however few files the batch has.
        new = df.repartition(self.key).distinct()
        if first is not None:
            earlier = complete_rows(spark, keys).where((F.col(BATCH_COLUMN) < batch_id) & F.col("second").between(first, last))
            new = new.join(earlier.select(self.key), self.key, "left_anti")
        append_batch(self.totals(new), f"{self.path}/totals", batch_id)


def added_totals(spark: SparkSession, path: str) -> DataFrame:
    """The totals that :class:`AddedTotals` stored, batch by batch."""
    return appended_rows(spark, f"{path}/totals")


def latest_rows(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest version of each keyed row written with :func:`append_batch`."""
    df = complete_rows(spark, path)
    values = [c for c in df.columns if c not in keys and c != BATCH_COLUMN]
    newest = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def appended_rows(spark: SparkSession, path: str) -> DataFrame:
    """Rows of an append-only table written with :func:`append_batch`."""
    return complete_rows(spark, path).drop(BATCH_COLUMN)
