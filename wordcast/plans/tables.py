"""Readers for the service's tables in a folder of Parquet files.

The folder holds ``corpus_lines``, ``saved_model``, ``typing_sessions``
and ``typed_inputs`` as ``<name>.parquet``. Every reader selects only the
columns its callers use, so the scans read only those columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wordcast.operators.audit import distinct_inputs
from wordcast.sources.corpus import corpus_from_ingest, tag_source, union_sources
from wordcast.sources.models import load_model


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw corpus ingest rows: one per loaded file line."""
    return table(spark, tables_dir, "corpus_lines")


def corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines, one per distinct ``(path, line_no)`` of corpus files."""
    return corpus_from_ingest(ingest(spark, tables_dir).select("path", "line_no", "text"))


def tagged_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corpus lines with ``lang, country, source``."""
    return tag_source(corpus(spark, tables_dir))


def corpus_line_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, line_no, lang, text`` for every corpus line."""
    return union_sources(tagged_corpus(spark, tables_dir))


def english_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id, line_no, lang, text`` for the English corpus lines."""
    return corpus_line_table(spark, tables_dir).where("lang = 'en'")


def saved_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model file as stored."""
    return table(spark, tables_dir, "saved_model")


def model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The typed model loaded from the saved model file."""
    return load_model(saved_model(spark, tables_dir))


def typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed input events as delivered (repeated deliveries included)."""
    return table(spark, tables_dir, "typed_inputs")


def inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per typed input_id."""
    return distinct_inputs(typed(spark, tables_dir))


def sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typing sessions."""
    return table(spark, tables_dir, "typing_sessions")
