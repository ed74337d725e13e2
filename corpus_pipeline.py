"""From raw documents to training data: filter, deduplicate, decontaminate, redact, encode.

Each stage takes the session, the documents that the stage before kept, and
the folder of the tables, and returns what it keeps, with the columns of
``documents``; the last one returns encoded texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from wordcast.llm.benchmark_leaks import find_leaks
from wordcast.llm.id_filter import without_ids
from wordcast.llm.minhash_dedup import near_duplicate_groups
from wordcast.llm.personal_data import redact_personal_data
from wordcast.llm.pieces import default_model_path, encode_pieces
from wordcast.llm.quality import keep_good_text
from wordcast.storage import materialize


def drop_poor_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that the quality classifier accepts."""
    return keep_good_text(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near copies."""
    return without_ids(docs, near_duplicate_groups(docs, 0.8).where("not kept").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep documents that hold no benchmark question."""
    leaks = find_leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    return without_ids(docs, leaks.select("doc_id"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data and secrets by their kind."""
    return redact_personal_data(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def encode_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Piece ids of every document, and the text they decode to: ``doc_id, n_tokens, ids, text``."""
    encoded = encode_pieces(docs, default_model_path())
    return encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids", F.col("decoded").alias("text"))


STAGES = [
    ("quality classifier", drop_poor_text),
    ("near-copy removal", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("piece encoding", encode_texts),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to ``documents``, each written to the shared folder before the next reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), "pipeline")
    return docs
