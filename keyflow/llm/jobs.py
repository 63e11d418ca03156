"""Runnable text jobs over the stored tables, one function per job taking ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.attribution import section_counts
from keyflow.llm.bpe import decode_documents, encode_documents
from keyflow.llm.common import table
from keyflow.llm.jaccard import near_classes
from keyflow.llm.maxent import score_documents
from keyflow.llm.mixing import mix_sources
from keyflow.llm.neighbours import nearest
from keyflow.llm.pages import extract_main_text
from keyflow.llm.quality import quality_report
from keyflow.llm.repeats import remove_repeats
from keyflow.llm.shards import shard_by_bytes


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and verdict of the quality rules for every document."""
    return quality_report(table(spark, base_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its class of near-equal documents and its number of links."""
    return near_classes(table(spark, base_dir, "documents").select("doc_id", "text")).drop("text")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents to read how often, and in which order, so that no source is repeated more than twice."""
    return mix_sources(table(spark, base_dir, "documents")).select("doc_id", "source", "epoch", "mix_order")


def vocabulary(name: str, folder: str | None = None) -> str:
    """The text of a vocabulary file, from ``folder`` or the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def token_digests(docs: DataFrame, spec: str) -> DataFrame:
    """The number of tokens of every document, and digests of its ids and of the text they decode to."""
    coded = decode_documents(encode_documents(docs.select("doc_id", "text"), spec), spec)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Digests of every document's tokens under the word-end vocabulary."""
    return token_digests(table(spark, base_dir, "documents"), vocabulary("word_bpe_49k.json"))


def sharded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    docs = table(spark, base_dir, "documents").select("doc_id", "text")
    return shard_by_bytes(docs, 24).select(
        "doc_id",
        "size",
        F.coalesce(F.crc32("text"), F.lit(0)).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one, by inner product."""
    return nearest(table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def scored_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log probabilities of all documents, learnt from four fifths of them chosen by their id."""
    fold = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % 5
    return score_documents(table(spark, base_dir, "documents"), fold != 1)


def section_token_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the whole document."""
    return section_counts(table(spark, base_dir, "documents").select("doc_id", "text"), vocabulary("byte_bpe_50k.tiktoken"))


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every stored page."""
    return extract_main_text(table(spark, base_dir, "pages")).select("page_id", "url", "text", F.char_length("text").cast("long").alias("n_chars"))


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats an earlier one, and a digest of what remains."""
    cut = remove_repeats(table(spark, base_dir, "documents"))
    n_removed = F.aggregate("removed", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return cut.select(
        "doc_id", (F.octet_length("kept") + n_removed).alias("n_bytes"), n_removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
