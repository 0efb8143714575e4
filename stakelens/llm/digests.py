"""SHA-256 digests of ordered groups of lines, read as a stream."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ordered_digests(lines: DataFrame, key: str, order: str, line: str, separator: str) -> DataFrame:
    """``(key, sha256)``: the lowercase digest of each group's lines, joined by ``separator``.

    A digest can only be taken from the first byte to the last, so one task reads a
    group; it holds one batch of lines at a time, and Spark sorts them on disk if need be.
    """
    dealt = lines.select(F.col(key).alias("key"), F.col(order).alias("place"), F.col(line).alias("line"))
    placed = dealt.repartition("key").sortWithinPartitions("key", "place").select("key", "line")
    schema = placed.select("key", F.lit("").alias("sha256")).schema
    arrow = placed.sparkSession.createDataFrame([], schema).toArrow().schema
    between = separator.encode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            done = []
            for group, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                if digest is None or group != current:
                    if digest is not None:
                        done.append({"key": current, "sha256": digest.hexdigest()})
                    current, digest = group, hashlib.sha256()
                else:
                    digest.update(between)
                digest.update((text or "").encode())
            yield pa.RecordBatch.from_pylist(done, arrow)
        if digest is not None:
            yield pa.RecordBatch.from_pylist([{"key": current, "sha256": digest.hexdigest()}], arrow)

    return placed.mapInArrow(run, schema).withColumnRenamed("key", key)
