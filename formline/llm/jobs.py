"""The operators applied to the whole tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from formline.llm import (
    chat_repair,
    decontaminate,
    language_mixture,
    language_model,
    quality,
    sentencepiece_codec,
    sharding,
    simhash,
    suffix_dedup,
    token_alignment,
    toxicity,
    warc,
)
from formline.session import work_path

SHARDS = 24


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_table(spark, tables_dir, "documents"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.judge_quality(_table(spark, tables_dir, "documents"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document that lie inside passages of the benchmark."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = decontaminate.find_contamination(docs, _table(spark, tables_dir, "benchmark"))
    items = F.col("hits.items")
    return found.select("doc_id", "hits.n_words", "hits.n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"),
                        (F.col("hits.n_hit") > 0).alias("contaminated"))


def page_archive(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every page into WARC bundles under the checkpoint folder and read them back."""
    folder = work_path(spark, "warc")
    index = warc.write_archive(_table(spark, tables_dir, "pages"), folder)
    return warc.read_archive(index, folder).drop("url")


def mixture_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in 24 shards of equal row counts and equal source mixture."""
    text = F.coalesce("text", F.lit(""))
    rows = _table(spark, tables_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.interleaved_shards(rows, "source", ["doc_id", "text_crc32"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "source")


def sentencepiece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count and digests of every document's SentencePiece ids and decoded text."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return sentencepiece_codec.encode_documents(docs).select(
        "doc_id", "encoded.n_tokens", "encoded.ids_sha256", "encoded.decoded_sha256")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learnt from two thirds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    model = toxicity.train(docs, _table(spark, tables_dir, "labels"), ~held_out)
    scored = toxicity.score_toxicity(docs, model, into="score")
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= toxicity.DECISION).cast("int").alias("predicted"))


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document, by a model learnt from six sevenths of them."""
    training = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 != 2
    return language_model.score_texts(_table(spark, tables_dir, "documents"), training)


def repeated_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes of every document that lie in long strings found elsewhere too."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    return suffix_dedup.remove_repeats(docs).select("doc_id", size.alias("n_bytes"), "repeats.n_removed",
                                                    "repeats.n_spans", "repeats.kept_sha256")


def repaired_chats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every turn of every conversation with its repaired role and rendered text."""
    return chat_repair.repair_chats(_table(spark, tables_dir, "conversations"))


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two vocabularies line up in every document, and how usual their pairs are."""
    return token_alignment.align_tokens(_table(spark, tables_dir, "documents"))[0]


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of every document and all that it mixes, learnt from three quarters of them."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    model = language_mixture.train(docs, ~held_out)
    found = language_mixture.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"),
                        "language.score", "language.languages")
