"""Prepare a text corpus for training, stage by stage.

Each stage takes the documents that the one before has kept, as it wrote them:

1. toxicity: a classifier learned from the labels removes toxic documents;
2. quality: a classifier learned from overlapping rules of thumb removes junk;
3. near duplicates: one document of each group of near copies stays, the one with the
   smallest id; rows that share an id or have none are documents of their own;
4. decontamination: documents that hold a passage of a benchmark text go;
5. tokens: the rest is encoded as pieces, checked to decode to the same text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm import contamination, ngram_join, piece_spans, toxicity, weak_quality
from stakelens.llm.queries import PIECE_MODEL, held_out, table, tokenizer_file
from stakelens.session import bound_batches, new_run_id, work_root


def remove_toxic(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    bound_batches(spark)
    labels = table(spark, source, "labels").where(~held_out())
    return toxicity.remove_toxic(docs, toxicity.fit_toxicity(docs, labels))


def remove_junk(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    bound_batches(spark)
    return weak_quality.remove_junk(docs, weak_quality.fit_quality(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    bound_batches(spark)
    # Written once, so that every later reading finds the same key at a row.
    run = new_run_id()
    key, folder = f"row_{run}", f"{work_root(spark)}/keyed_rows/{run}"
    docs.withColumn(key, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = ngram_join.similar_documents(rows.select(F.col(key).alias("doc_id"), "text"))
    copies = groups.where("doc_id != component_id").select(F.col("doc_id").alias(key), "component_id").checkpoint()
    firsts = copies.select(F.col("component_id").alias(key), "component_id").distinct()
    members = copies.unionByName(firsts).join(rows.select(key, "doc_id"), key)
    kept = members.groupBy("component_id").agg(F.min_by(key, F.struct(F.col("doc_id").isNull(), "doc_id", key)).alias(key))
    removed = members.select(key).join(kept.select(key), key, "left_anti")
    return rows.join(removed, key, "left_anti").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    bound_batches(spark)
    return contamination.remove_contaminated(docs, table(spark, source, "benchmark"))


def encode_pieces(spark: SparkSession, docs: DataFrame, source: str) -> DataFrame:
    bound_batches(spark)
    return piece_spans.encode_documents(docs, tokenizer_file(PIECE_MODEL), spans=False)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality", remove_junk),
    ("near duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("tokens", encode_pieces),
]


def run(spark: SparkSession, source: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each stage's result is written as
    Parquet in the shared work folder and read again by the next."""
    folder = f"{work_root(spark)}/corpus/{new_run_id()}"
    docs = table(spark, source, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, source).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
