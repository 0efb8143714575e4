"""Stages of the corpus pipeline on small invented tables."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import functions as F

import corpus_pipeline


def test_one_row_of_each_group_of_copies_stays(spark):
    text = lambda name: " ".join(f"{name}{k}" for k in range(30))
    rows = [(9, text("a")), (4, text("a")), (4, text("a")), (None, text("a")), (4, text("b")), (None, text("c")), (None, text("c")), (5, text("d")), (6, None), (6, None)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, place string")
    left = corpus_pipeline.remove_near_duplicates(spark, docs, "")
    assert left.columns == docs.columns
    got = sorted(((r.doc_id or 0, r.text or "") for r in left.collect()))
    assert got == [(0, text("c")), (4, text("a")), (4, text("b")), (5, text("d")), (6, ""), (6, "")]


def test_long_texts_reach_python_in_small_batches(spark):
    size = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(size)
    long = spark.range(0, 400, 1, 1).select(F.repeat(F.lit("made up "), 5000).alias("text"))
    sizes = lambda batches: (pa.RecordBatch.from_arrays([pa.array([b.nbytes])], ["bytes"]) for b in batches)
    try:
        corpus_pipeline.remove_junk(spark, spark.createDataFrame([(1, "a text")], "doc_id long, text string"), "")
        found = [r.bytes for r in long.mapInArrow(sizes, "bytes long").collect()]
    finally:
        spark.conf.unset(size)
    assert sum(found) >= 400 * 40_000 and max(found) < 5 << 20
