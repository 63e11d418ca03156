"""From raw documents to token ids: quality rules, near duplicates, source mixture, encoding.

    from corpus_pipeline import run
    run(spark, "/data/tables").write.parquet("/data/out/corpus")

Each stage takes the rows its predecessor kept, as a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.bpe import decode_documents, encode_documents
from keyflow.llm.common import table
from keyflow.llm.jaccard import keep_one
from keyflow.llm.jobs import vocabulary
from keyflow.llm.mixing import mix_sources
from keyflow.llm.quality import keep_good
from keyflow.session import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass every quality rule."""
    return keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return keep_one(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document at least once, those of small sources up to twice."""
    return mix_sources(docs).select(docs.columns)


def encode_and_decode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a digest of the text they decode to."""
    spec = vocabulary("word_bpe_49k.json")
    coded = decode_documents(encode_documents(docs.select("doc_id", "source", "text"), spec), spec)
    return coded.select(
        "doc_id", "source", "token_ids", F.size("token_ids").alias("n_tokens"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("source mixture", mix_to_weights),
    ("token ids", encode_and_decode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply every stage to the documents, storing each one's rows before the next reads them."""
    docs = table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
