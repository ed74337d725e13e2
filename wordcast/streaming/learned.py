"""A model that learns in small steps: a base and the n-grams changed since.

Rewriting a large model for every batch of inputs would cost the same however
few inputs arrive. Here the model is a *base*, written once, and a small table
of *changes* with the present frequency of each n-gram that was learned since.
Frequencies only ever grow, so the larger of both counts, and the best
continuation of a phrase is the better one of the base's and the changes'.

The base, its continuation index and the ids of answered inputs are stored in
buckets by hash, and a batch reads only the buckets that its phrases fall in.
Once the changes reach a share of the base, both are merged into a new one, so
over time the merges cost a constant factor of what is learned.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wordcast.operators import learn, predict
from wordcast.operators.matching import best_per_key, match_keys
from wordcast.operators.model import annotate, with_proportions
from wordcast.storage import materialize, new_folder

# Buckets of the stored tables.
BUCKETS = 32
# The changes are merged into a new base when they reach this share of its rows.
MERGE_SHARE = 0.25

INDEX_COLUMNS = ["match_key", "ngram", "next_word", "frequency"]
# Stored tables; an empty one has no file to read its columns from.
ROWS = "ngram string, frequency bigint"
INDEX = "match_key string, ngram string, next_word string, frequency bigint"
ANSWERED = "input_id bigint, batch_id bigint"


class State(NamedTuple):
    """Where the parts of a learned model lie, and their sizes."""

    base: str
    changes: str
    answered: str
    base_rows: int
    max_order: int


STATE_SCHEMA = "base string, changes string, answered string, base_rows bigint, max_order int"


def _bucket(key: str) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(BUCKETS)).cast("int")


def _write_buckets(rows: DataFrame, key: str, path: str, mode: str = "errorifexists") -> None:
    rows.withColumn("bucket", _bucket(key)).repartition("bucket").write.mode(mode).partitionBy("bucket").parquet(path)


def _read_buckets(spark: SparkSession, path: str, schema: str, keys: DataFrame) -> DataFrame:
    """The buckets of a stored table that ``keys`` (one column) fall in."""
    wanted = [r[0] for r in keys.select(_bucket(keys.columns[0])).distinct().collect()]
    return spark.read.schema(f"{schema}, bucket int").parquet(path).where(F.col("bucket").isin(wanted)).drop("bucket")


def _merged(*parts: DataFrame) -> DataFrame:
    """One row per n-gram with its largest frequency: ``ngram, frequency``."""
    rows = parts[0].select("ngram", "frequency")
    for part in parts[1:]:
        rows = rows.unionByName(part.select("ngram", "frequency"))
    return rows.groupBy("ngram").agg(F.max("frequency").alias("frequency"))


def write_base(counts: DataFrame, folder: str) -> tuple[str, int]:
    """Store ``ngram, frequency`` rows and their continuation index in a new folder: (path, rows)."""
    path = new_folder(f"{folder}/bases")
    spark = counts.sparkSession
    _write_buckets(counts.select("ngram", "frequency"), "ngram", f"{path}/rows")
    stored = spark.read.schema(ROWS).parquet(f"{path}/rows").drop("bucket")
    index = predict.continuation_index(annotate(stored)).select(*INDEX_COLUMNS)
    _write_buckets(index, "match_key", f"{path}/index")
    return path, stored.count()


def start_state(model: DataFrame, folder: str) -> State:
    """Store a starting model below ``folder``; nothing is learned or answered yet."""
    spark = model.sparkSession
    base, rows = write_base(model, folder)
    changes, answered = (new_folder(f"{folder}/{kind}") for kind in ("changes", "answered"))
    spark.createDataFrame([], ROWS).write.parquet(changes)
    _write_buckets(spark.createDataFrame([], ANSWERED), "input_id", answered)
    return State(base, changes, answered, rows, predict.model_max_order(model))


def read_model(spark: SparkSession, state: State) -> DataFrame:
    """The whole model as it stands: base and changes merged, proportions recomputed."""
    base = spark.read.schema(ROWS).parquet(f"{state.base}/rows")
    merged = annotate(_merged(base, spark.read.parquet(state.changes)))
    return with_proportions(merged).select("ngram", "n", "frequency", "prop", "context", "next_word")


def unanswered(inputs: DataFrame, state: State, batch_id: int) -> DataFrame:
    """Inputs that no batch before ``batch_id`` has answered, however long ago.

    A batch that failed is repeated with the same inputs under its own id, so
    ids that an attempt of it has left behind do not count.
    """
    ids = inputs.select("input_id")
    answered = _read_buckets(inputs.sparkSession, state.answered, ANSWERED, ids)
    return inputs.join(answered.where(F.col("batch_id") < batch_id).select("input_id").distinct(), "input_id", "left_anti")


def matching_index(normalized: DataFrame, state: State) -> DataFrame:
    """Best continuations of all phrases that normalized inputs end with, written to the shared folder."""
    spark = normalized.sparkSession
    phrases = normalized.select("key", "words", "is_empty").distinct().withColumn("input_id", F.lit(0))
    keys = materialize(
        predict.backoff_contexts(phrases, max(state.max_order - 1, 1)).select(F.col("suffix").alias("match_key")).distinct(),
        "learn-keys",
    )
    base = _read_buckets(spark, f"{state.base}/index", INDEX, keys)
    changed = match_keys(annotate(spark.read.parquet(state.changes))).select(*INDEX_COLUMNS)
    return materialize(best_per_key(base.unionByName(changed).join(keys, "match_key", "left_semi")), "learn-index")


def judge(normalized: DataFrame, state: State, index: DataFrame | None = None) -> DataFrame:
    """Back-off predictions of normalized inputs by the model as it stands, written to the shared folder.

    ``index`` is their :func:`matching_index`, built here if absent.
    """
    index = index if index is not None else matching_index(normalized, state)
    return materialize(predict.predict_normalized(normalized, index, state.max_order - 1), "learn-judged")


def frequencies(ngrams: DataFrame, state: State) -> DataFrame:
    """Present ``ngram, frequency`` rows of the model, at least those that ``ngrams`` (one column) names."""
    spark = ngrams.sparkSession
    return _merged(_read_buckets(spark, f"{state.base}/rows", ROWS, ngrams), spark.read.parquet(state.changes))


def learn_from(judged: DataFrame, state: State, folder: str, batch_id: int) -> State:
    """Learn from inputs judged by one model and note them as answered; returns the new state."""
    texts = judged.select(F.col("text").alias("ngram")).unionByName(learn.learn_unknown(judged).select("ngram"))
    known = frequencies(texts, state)
    return store(raised(known, learn.batch_deltas(annotate(known), judged)), judged, state, folder, batch_id)


def raised(known: DataFrame, deltas: DataFrame) -> DataFrame:
    """New frequencies of the n-grams in ``deltas``: ``ngram, frequency, n``."""
    return deltas.join(known, "ngram", "left").select(
        "ngram", (F.coalesce("frequency", F.lit(0)) + F.col("delta")).alias("frequency"), "n"
    )


def store(learned: DataFrame, answered: DataFrame, state: State, folder: str, batch_id: int) -> State:
    """Add new frequencies to the model and note inputs as answered; returns the new state.

    Nothing that ``state`` names is changed, apart from ids added under ``batch_id``.
    """
    spark = learned.sparkSession
    learned = materialize(learned, "learned")
    path = new_folder(f"{folder}/changes")
    _merged(spark.read.parquet(state.changes), learned).write.parquet(path)
    now = state._replace(changes=path, max_order=max(state.max_order, learned.agg(F.max("n")).first()[0] or 0))
    ids = answered.select("input_id", F.lit(batch_id).cast("bigint").alias("batch_id"))
    if spark.read.parquet(path).count() <= MERGE_SHARE * state.base_rows:
        _write_buckets(ids, "input_id", state.answered, "append")
        return now
    base, rows = write_base(read_model(spark, now), folder)
    empty, answered_ids = (new_folder(f"{folder}/{kind}") for kind in ("changes", "answered"))
    spark.createDataFrame([], ROWS).write.parquet(empty)
    before = spark.read.schema(ANSWERED).parquet(state.answered).drop("bucket").where(F.col("batch_id") < batch_id)
    _write_buckets(before.unionByName(ids), "input_id", answered_ids)
    return State(base, empty, answered_ids, rows, now.max_order)
