"""One query for each text operator over its whole table.

Each takes the session and the folder that holds the tables as Parquet, and
sums up what its operator returns: counts, and digests of the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from wordcast.llm.benchmark_leaks import find_leaks
from wordcast.llm.chats import format_conversations, read_conversations
from wordcast.llm.conversation_repair import conversation_digests, repair_conversations
from wordcast.llm.labelled import held_out
from wordcast.llm.minhash_dedup import near_duplicate_groups
from wordcast.llm.page_text import extract_main_text
from wordcast.llm.personal_data import KINDS, find_personal_data
from wordcast.llm.pieces import default_model_path, encode_pieces
from wordcast.llm.quality import score_quality
from wordcast.llm.substring_dedup import remove_repeated_passages
from wordcast.llm.toxicity import score_toxicity
from wordcast.llm.vector_dedup import near_duplicate_vectors
from wordcast.llm.vector_search import exact_top_k
from wordcast.llm.word_runs import find_word_runs

#: Shares of equal shingles, and cosines, from which documents and vectors count as copies.
SIMILAR_TEXTS, SIMILAR_VECTORS = 0.85, 0.93
#: Scores from which a text counts as good and as toxic.
GOOD_FROM, TOXIC_FROM = 0.3, 0.5


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of every document: counts by kind, and all spans as ``kind:start:end``."""
    found = find_personal_data(_table(spark, folder, "documents"))
    fixed = F.filter("spans", lambda span: span["pattern"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(fixed, lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, KINDS[:4]), _sha256(listed(fixed)).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, with the labelled examples that speak for it."""
    scored = score_toxicity(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted, "evidence")


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark question, also with other numbers, names or units."""
    return find_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    texts = extract_main_text(_table(spark, folder, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of what is left."""
    left = remove_repeated_passages(_table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", _sha256(F.col("kept_text")).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Likelihood of every document to be good text."""
    scored = score_quality(_table(spark, folder, "documents"), _table(spark, folder, "labels"))
    predicted = (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read them back, and sum up turns and learned text."""
    read = read_conversations(format_conversations(turns))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        _sha256(told).alias("turns_sha256"),
        F.length("learned_text").cast("long").alias("loss_chars"),
        _sha256(F.col("learned_text")).alias("loss_sha256"),
        "formatted_chars",
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digest of every document's piece ids, and a digest of the text they decode to."""
    encoded = encode_pieces(_table(spark, folder, "documents"), default_model_path())
    return encoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        _sha256(F.array_join(F.col("ids").cast("array<string>"), ",")).alias("ids_sha256"),
        _sha256(F.col("decoded")).alias("decoded_sha256"),
    )


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal embeddings of the same label."""
    return near_duplicate_vectors(_table(spark, folder, "embeddings"), SIMILAR_VECTORS)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents."""
    return near_duplicate_groups(_table(spark, folder, "documents"), SIMILAR_TEXTS)


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Ten nearest embeddings of every hundredth one, by exact inner product."""
    return exact_top_k(_table(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def repair_digests(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """Faults and repair of conversations, with a digest of the repaired turns.

    Returns a row for each of ``conversations`` (column ``conv_id``), also for
    those without turns.
    """
    found, repaired = repair_conversations(turns)
    known = conversations.select("conv_id").distinct()
    summed = known.join(found, "conv_id", "left").join(conversation_digests(repaired), "conv_id", "left")
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return summed.select(
        "conv_id", *counts, F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("sha256", _sha256(F.lit(""))).alias("repaired_sha256"),
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of periodic runs of each document, its strongest run, and digests of all runs and of the rest.

    The strongest run repeats its period most often; ties go to the first one, then to the shortest period.
    """

    def stronger(a: Column, b: Column) -> Column:
        gain = b["length"] * a["period"] - a["length"] * b["period"]
        first = F.when(gain != 0, gain).when(a["start"] != b["start"], a["start"] - b["start"]).otherwise(a["period"] - b["period"])
        return F.signum(first).cast("int")

    best = F.get(F.array_sort("runs", stronger), F.lit(0))
    line = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = find_word_runs(docs).withColumn("best", best)
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "best.start", "best.length", "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        _sha256(F.array_join(line, "")).alias("runs_sha256"),
        _sha256(F.col("collapsed")).alias("collapsed_sha256"),
    )
