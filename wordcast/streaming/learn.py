"""Learning from the typed-input stream, batch by batch.

Every micro-batch is judged against the model as it stood after the previous
batch, and what it teaches is added to the model's changes (see
:mod:`wordcast.streaming.learned`), so the work follows the size of the batch,
not that of the model. Within a batch every input sees the same model, or, with
``in_turn``, the model as all earlier inputs left it (see
:mod:`wordcast.streaming.in_turn`). Inputs that an earlier batch answered are
repeated deliveries and are left out, however late they come.

Layout under the state folder (all paths are new for every write, so no table
that is being read is ever overwritten)::

    bases/, changes/, answered/        parts of the model and ids of answered inputs
    predictions/batch=<id>/<attempt>/  the batch's answers
    commits/batch=<id>/<attempt>/      one row: the paths of all these after the batch

A batch counts as done once its commit row is written. A batch replayed after
a failure finds its commit and does nothing, so a restart neither loses nor
repeats an update. Batch ``-1`` is the starting model. Parts of the model that
a batch has replaced are removed after its commit, as far as this process wrote
them, so read :func:`latest_model` while no batch is running.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wordcast.operators import learn, predict
from wordcast.operators.audit import distinct_inputs
from wordcast.sources.models import read_snapshot, save_model
from wordcast.storage import fresh_path, helper_tables, materialize, remove_own
from wordcast.streaming import learned
from wordcast.streaming.commits import committed_batches
from wordcast.streaming.in_turn import learn_in_turn
from wordcast.streaming.predict import PREDICTION_COLUMNS, read_typed_stream

INITIAL_BATCH = -1


def _commit(spark: SparkSession, state_dir: str, batch_id: int, state: learned.State, predictions: str | None) -> None:
    row = spark.createDataFrame([(*state, predictions)], f"{learned.STATE_SCHEMA}, predictions string")
    row.coalesce(1).write.mode("errorifexists").parquet(f"{state_dir}/commits/batch={batch_id}/{uuid.uuid4().hex}")


def _state_before(spark: SparkSession, state_dir: str, before: int | None = None) -> learned.State:
    """The model's parts after the last committed batch (before batch ``before`` when given).

    Batch ids run without gaps, so the previous batch is looked up first;
    all commits are listed only when it has none.
    """
    done = committed_batches(spark, state_dir, str(before - 1)) if before is not None else {}
    if not done:
        done = committed_batches(spark, state_dir)
    ids = [b for b in done if before is None or b < before]
    if not ids:
        raise RuntimeError(f"no committed model under {state_dir}")
    return learned.State(*spark.read.parquet(done[max(ids)]).select(*learned.State._fields).first())


def latest_model(spark: SparkSession, state_dir: str) -> DataFrame:
    """The model after the last committed batch."""
    return learned.read_model(spark, _state_before(spark, state_dir))


def learn_batch(model: DataFrame, typed: DataFrame, snapshot: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Judge one batch of typed events against a whole ``model``: (predictions, updated model).

    Repeated deliveries are collapsed by input_id. The updated model is
    written to ``snapshot`` (a fresh path by default) and returned read back,
    so learning from one batch after another does not pile up plans.
    """
    index = materialize(predict.continuation_index(model), "stream-learn-index")
    normalized = predict.normalize_inputs(distinct_inputs(typed).select("input_id", "text"))
    judged = materialize(
        predict.predict_normalized(normalized, index, predict.model_max_order(model) - 1), "stream-learn-judged"
    )
    updated = learn.update_model(model, learn.batch_deltas(model, judged))
    path = save_model(updated, snapshot or fresh_path(model.sparkSession, "stream-learn-model"))
    answers = judged.select("input_id", "status", "matched_context", "next_word", "completion")
    return answers, read_snapshot(model.sparkSession, path)


def start_stream_learn(
    model: DataFrame,
    source: str,
    state_dir: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
    in_turn: bool = False,
) -> StreamingQuery:
    """Start learning from the typed-input stream in ``source``.

    ``model`` is the starting model; it is written as batch -1 the first
    time only, so a restart continues from the last committed batch. With
    ``in_turn`` the model learns from each input before it answers the next
    one, in order of arrival; files must then arrive in that order too.
    """
    spark = model.sparkSession
    if not committed_batches(spark, state_dir, str(INITIAL_BATCH)):
        _commit(spark, state_dir, INITIAL_BATCH, learned.start_state(model, state_dir), None)

    def handle(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        if committed_batches(session, state_dir, str(batch_id)):
            return
        state = _state_before(session, state_dir, before=batch_id)
        with helper_tables(session):
            inputs = distinct_inputs(batch).select("input_id", "text", "received_at")
            new = predict.normalize_inputs(learned.unanswered(inputs, state, batch_id))
            if in_turn:
                judged, raised = learn_in_turn(new, state)
                after = learned.store(raised, judged, state, state_dir, batch_id)
            else:
                judged = learned.judge(new, state)
                after = learned.learn_from(judged, state, state_dir, batch_id)
            predictions = f"{state_dir}/predictions/batch={batch_id}/{uuid.uuid4().hex}"
            judged.select(*PREDICTION_COLUMNS).write.mode("errorifexists").parquet(predictions)
        _commit(session, state_dir, batch_id, after, predictions)
        remove_own(session, {state.base, state.changes, state.answered} - {after.base, after.changes, after.answered})

    events = read_typed_stream(spark, source, max_files_per_trigger)
    writer = events.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_answers(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every committed batch's answers, with the batch id.

    The commit rows (one per batch) are read in one scan; the answer tables
    they name are then read together, and each file's batch id is taken
    from its path.
    """
    commits = [c for b, c in committed_batches(spark, state_dir).items() if b != INITIAL_BATCH]
    columns = "batch_id bigint, input_id bigint, status string, matched_context string, next_word string, completion string"
    if not commits:
        return spark.createDataFrame([], columns)
    paths = [r[0] for r in spark.read.parquet(*commits).select("predictions").collect()]
    answers = spark.read.parquet(*paths)
    batch = F.regexp_extract(F.col("_metadata.file_path"), r"/batch=(-?[0-9]+)/", 1).cast("bigint")
    return answers.select(
        batch.alias("batch_id"), "input_id", "status", "matched_context", "next_word", "completion"
    )
