"""Preparation of a training corpus: five stages, each over all that the one before kept.

Every stage takes (spark, docs, tables_dir) and returns a DataFrame, which is written as
Parquet and read again as the next stage's documents.  All but the last return the
columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm import decontaminate, sentencepiece_codec, simhash, suffix_dedup, toxicity
from formline.operators.ordering import materialize

# Bytes of a passage that may not repeat: nearly all passages of 50 words are longer.
REPEATED_BYTES = 225


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity classifier, learnt from the labelled ones, lets pass."""
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    model = toxicity.train(docs, labels)
    scored = toxicity.score_toxicity(docs, model, into="_toxicity")
    return scored.where(F.col("_toxicity") < toxicity.DECISION).drop("_toxicity")


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that occur more than once."""
    cut = suffix_dedup.remove_repeats(docs, keep_text=True, into="_repeats", length=REPEATED_BYTES)
    text = F.when(F.col("_repeats.n_removed") > 0, F.col("_repeats.kept")).otherwise(F.col("text"))
    return _replace_text(cut, text).drop("_repeats")


def cut_benchmark(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without the passages that they share with the benchmark."""
    benchmark = spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    found = decontaminate.find_contamination(docs, benchmark, into="_hits")
    cut = decontaminate.remove_hits(found, hits_col="_hits")
    return _replace_text(cut, F.col("text")).drop("_hits")


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the decoded text."""
    return sentencepiece_codec.encode_documents(docs.select("doc_id", "text")).select("doc_id", "encoded.*")


def _replace_text(docs: DataFrame, text) -> DataFrame:
    """``docs`` with a new text, and its length in ``n_chars`` if there is such a column."""
    docs = docs.withColumn("text", text)
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_copies),
    ("repeated_strings", cut_repeats),
    ("benchmark_passages", cut_benchmark),
    ("token_ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir), f"corpus-{name}")
    return docs
