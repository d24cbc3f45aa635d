"""The corpus operators applied to whole tables: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.byte_pairs import decoded, encoded
from adpulse.llm.divergence import source_divergence
from adpulse.llm.mixing import in_turn, mixed_sources
from adpulse.llm.near_documents import near_documents
from adpulse.llm.near_lines import without_repeated_lines
from adpulse.llm.outliers import judged_quality
from adpulse.llm.sharding import balanced_shards
from adpulse.llm.toxicity import ToxicityModel
from adpulse.llm.url_terms import Rule, judged_urls

URL_RULES = (Rule("block", "net", "/"), Rule("allow", "example.net", "/en/"), Rule("block", "example.com", "/de/"), Rule("allow", "org", "/fr/"))
MIX_WEIGHTS = (5, 2, 1)
SHARDS = 16


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Texts without lines that repeat elsewhere: doc_id, text and removed_lines."""
    return without_repeated_lines(_table(spark, folder, "documents").select("doc_id", "text"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-duplicate documents, of which the first is kept."""
    return near_documents(_table(spark, folder, "documents"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the host rules and the vocabulary allow."""
    return judged_urls(_table(spark, folder, "pages"), URL_RULES)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards with equal row counts that keep equal texts together."""
    text = F.coalesce("text", F.lit(""))
    docs = _table(spark, folder, "documents").select(
        F.col("doc_id").alias("id"), F.xxhash64(text).alias("link"),
        F.struct((F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")).alias("about"))
    return balanced_shards(docs, SHARDS).select(
        F.col("id").alias("doc_id"), "about.size", "about.text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_digests(documents: DataFrame, ranks: str | None = None) -> DataFrame:
    """Encode texts and decode the ids: the number of tokens, and digests of the ids and of the decoded bytes."""
    ranks = ranks or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    return decoded(encoded(documents, ranks), ranks).select(
        "doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenized(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of all documents."""
    return token_digests(_table(spark, folder, "documents"))


def quality(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and quality verdicts of all documents."""
    return judged_quality(_table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to the mix."""
    mix = mixed_sources(_table(spark, folder, "documents"), in_turn(*MIX_WEIGHTS))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")


def divergent_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language lie apart, and by which terms."""
    return source_divergence(_table(spark, folder, "documents"))


def toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity scores of all documents.  A fifth of the labelled ones is held out from training, to measure the scores by."""
    docs, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels").select("doc_id", "toxic")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = ToxicityModel(docs, docs.where(~held_out).join(labels, "doc_id"))
    return docs.select("doc_id", held_out.alias("held_out"), model.score("text").alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))
