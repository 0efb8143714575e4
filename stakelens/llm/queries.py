"""Corpus jobs: each reads a folder of tables and runs one operator over all its rows.

The folder holds ``documents.parquet``, ``labels.parquet``, ``pages.parquet``,
``benchmark.parquet`` and ``embeddings.parquet``. Tokenizer files lie in the folder that
the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stakelens.llm import (
    contamination,
    domain_loss,
    ngram_join,
    page_text,
    piece_spans,
    sharding,
    token_store,
    toxicity,
    url_rules,
    vector_links,
    weak_quality,
)
from stakelens.session import new_run_id, work_root

SHARDS = 40
#: Sites and parts of sites whose pages are wanted or not, whatever they hold.
SITE_LIST = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
BYTE_TOKENIZER, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"


def table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out() -> F.Column:
    """A fifth of the documents, by id, whose labels no classifier learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def balanced_shards(spark: SparkSession, source: str) -> DataFrame:
    """Every document's shard and slot, with shards of nearly equal bytes."""
    dealt = sharding.shard_documents(table(spark, source, "documents"), SHARDS)
    return dealt.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def main_text(spark: SparkSession, source: str) -> DataFrame:
    """The article of every web page, without the site's template."""
    found = page_text.extract_text(table(spark, source, "pages"))
    return found.withColumn("n_chars", F.char_length("text").cast("long"))


def token_files(spark: SparkSession, source: str) -> DataFrame:
    """Write all documents as token files; every document's ids as read back from them."""
    path = f"{work_root(spark)}/tokens/{new_run_id()}"
    token_store.write_tokens(table(spark, source, "documents"), path, tokenizer_file(BYTE_TOKENIZER))
    return token_store.read_tokens(spark, path)


def domain_difference(spark: SparkSession, source: str) -> DataFrame:
    """How much closer every document is to those labelled good than to the whole corpus."""
    good = table(spark, source, "labels").where("quality = 1").select("doc_id")
    return domain_loss.score_domain(table(spark, source, "documents"), good)


def text_quality(spark: SparkSession, source: str) -> DataFrame:
    """The probability that a document is sound text, learned without labels."""
    docs = table(spark, source, "documents")
    return weak_quality.score_quality(docs, weak_quality.fit_quality(docs))


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Every document's group of near copies."""
    return ngram_join.similar_documents(table(spark, source, "documents"))


def benchmark_overlap(spark: SparkSession, source: str) -> DataFrame:
    """Benchmark passages inside every document."""
    found = contamination.find_contamination(table(spark, source, "documents"), table(spark, source, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda i: i.cast("string"))), ",")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_words",
        "longest_item",
        "longest_at",
    )


def similar_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Every embedding's links to others, its group, and whether it stands for the group."""
    linked = vector_links.link_vectors(table(spark, source, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Every document's toxicity, by a classifier that never saw the held-out labels."""
    docs = table(spark, source, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, source, "labels").where(~held_out()))
    scored = toxicity.score_toxicity(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), "score", F.col("toxic").cast("int").alias("predicted"))


def piece_round_trips(spark: SparkSession, source: str) -> DataFrame:
    """Digests of every document's pieces and of the text that they decode to."""
    return piece_spans.round_trips(table(spark, source, "documents"), tokenizer_file(PIECE_MODEL))


def page_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Whether to take each web page, by the site list and by rules mined from its verdicts."""
    pages = table(spark, source, "pages").select("page_id", "url")
    return url_rules.judge_urls(pages, SITE_LIST).select("page_id", "host", "path", "rule", "verdict")
