"""Answering typed inputs as they arrive, against a fixed model.

The stream is a folder of Parquet files of typed-input events. Each
micro-batch is answered like a table: its inputs are expanded into their word
suffixes and joined once to the model's best continuations, whatever the
model's longest order. An answer depends on nothing but the input and the
model, so late inputs are answered like all others, and repeated deliveries
get equal answers, which are collapsed when the answers are read.

A batch counts as done once its answers are fully written. A batch replayed
after a failure finds them and does nothing, so a restart neither loses nor
repeats answers.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wordcast.operators.audit import distinct_inputs
from wordcast.operators.predict import continuation_index, model_max_order, normalize_inputs, predict_normalized
from wordcast.storage import materialize
from wordcast.streaming.commits import committed_batches

TYPED_INPUT_SCHEMA = (
    "input_id bigint, session_id bigint, seq int, typed_at timestamp_ntz, received_at timestamp_ntz, text string, locale string"
)
PREDICTION_COLUMNS = ["input_id", "status", "matched_context", "next_word", "completion"]
PREDICTION_SCHEMA = "input_id bigint, status string, matched_context string, next_word string, completion string"


def read_typed_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Typed-input events from a folder (or glob) of Parquet files, as a stream."""
    reader = spark.readStream.schema(TYPED_INPUT_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source)


def start_stream_predict(
    model: DataFrame,
    source: str,
    output_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start answering the typed-input stream in ``source`` into tables below ``output_dir``.

    ``available_now`` processes what is in the source and stops; otherwise
    the query runs until stopped. Restarting with the same folders resumes
    where the last committed batch ended.
    """
    spark = model.sparkSession
    index = materialize(continuation_index(model), "stream-index")
    max_context = max(model_max_order(model) - 1, 0)

    def answer(batch: DataFrame, batch_id: int) -> None:
        if committed_batches(batch.sparkSession, output_dir, str(batch_id)):
            return
        inputs = normalize_inputs(distinct_inputs(batch).select("input_id", "text"))
        answers = predict_normalized(inputs, index, max_context).select(*PREDICTION_COLUMNS)
        answers.write.mode("errorifexists").parquet(f"{output_dir}/commits/batch={batch_id}/{uuid.uuid4().hex}")

    events = read_typed_stream(spark, source, max_files_per_trigger)
    writer = events.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_stream_answers(spark: SparkSession, output_dir: str) -> DataFrame:
    """The committed answers of a stream, one row per input."""
    done = list(committed_batches(spark, output_dir).values())
    if not done:
        return spark.createDataFrame([], PREDICTION_SCHEMA)
    return spark.read.schema(PREDICTION_SCHEMA).parquet(*done).distinct()
