"""Answering inputs one after another with a model that learns from each at once.

The order matters only where one input teaches what a later one asks, so a
batch is not walked through but solved as joins and aggregates:

1. Inputs that the model as it stands cannot answer may teach their beginnings.
   Such an input is answered after all if an earlier one that does teach has
   taught it. This is settled in rounds: an input teaches once no undecided or
   teaching input before it could have taught it. Each round settles at least
   the first undecided input, and usually nearly all of them.
2. It is then known when each phrase became answerable, hence the longest
   phrase that answers each input, and which inputs raise which n-gram.
3. Frequencies only grow. The best continuation at any time is therefore the
   best one seen in all earlier changes of its phrase: a running minimum.

Running values are folded by hour first and then within the hour, so a phrase
that everybody types is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wordcast.functions.text import ngram_order, word_runs
from wordcast.operators import predict
from wordcast.operators.matching import match_keys
from wordcast.operators.model import annotate
from wordcast.storage import materialize
from wordcast.streaming import learned

BEGINNING = "TIMESTAMP_NTZ'0001-01-01 00:00:00'"


def running(rows: DataFrame, by: str, value: str, fold: Callable[[str], Column], *ties: str) -> DataFrame:
    """Fold ``value`` over each row and all earlier ones of its group, in two parts.

    Adds ``within`` (rows of the same hour) and ``before`` (earlier hours, null
    if there are none). Rows are ordered by ``at``, then ``ties``.
    """
    rows = rows.withColumn("hour", F.struct(F.to_date("at.received_at").alias("day"), F.hour("at.received_at").alias("hour")))
    earlier = Window.partitionBy(by).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy(by, "hour").agg(fold(value).alias("total")).select(by, "hour", fold("total").over(earlier).alias("before"))
    same = Window.partitionBy(by, "hour").orderBy("at", *ties).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return rows.withColumn("within", fold(value).over(same)).join(hours, [by, "hour"]).drop("hour")


def beginnings(missed: DataFrame) -> DataFrame:
    """Every word prefix of each input's key: ``ngram, n, input_id, at``."""
    words = F.split("key", " ")
    lengths = missed.select("input_id", "at", "key", F.explode(F.sequence(F.lit(1), "words")).alias("n"))
    return lengths.select(F.array_join(F.slice(words, 1, F.col("n")), " ").alias("ngram"), "n", "input_id", "at")


def already_taught(missed: DataFrame) -> DataFrame:
    """Ids of ``missed`` inputs that an earlier one of them has taught to be answered.

    ``missed`` holds ``input_id, at, key, words, is_empty``.
    """
    taught = match_keys(beginnings(missed), carry=("input_id", "at")).select("match_key", "input_id", "at", F.lit(False).alias("sure"))
    first = taught.groupBy("match_key").agg(F.min("at").alias("first"))
    asked = predict.backoff_contexts(missed).join(missed.select("input_id", "at"), "input_id")
    asked = asked.join(first, asked["suffix"] == first["match_key"]).where(F.col("first") < F.col("at"))
    asked = materialize(asked.select("match_key", "input_id", "at"), "in-turn-asked")
    open_ids = asked.select("input_id").distinct().withColumn("open", F.lit(True))
    taught = taught.join(asked.select("match_key").distinct(), "match_key", "left_semi").join(open_ids, "input_id", "left")
    taught = materialize(taught.select("match_key", "input_id", "at", F.col("open").isNull().alias("sure")), "in-turn-taught")
    answered = [asked.select("input_id").limit(0)]
    while not asked.isEmpty():
        times = taught.groupBy("match_key").agg(F.min("at").alias("possible"), F.min(F.when(F.col("sure"), F.col("at"))).alias("certain"))
        settled = asked.join(times, "match_key", "left").groupBy("input_id").agg(
            F.coalesce(F.bool_or(F.col("certain") < F.col("at")), F.lit(False)).alias("answered"),
            F.coalesce(F.bool_or(F.col("possible") < F.col("at")), F.lit(False)).alias("open"),
        )
        settled = materialize(settled, "in-turn-settled")
        answered.append(settled.where("answered").select("input_id"))
        taught = taught.join(settled, "input_id", "left").where("answered is null or not answered")
        sure = F.col("sure") | F.coalesce(~F.col("open"), F.lit(False))
        taught = materialize(taught.select("match_key", "input_id", "at", sure.alias("sure")), "in-turn-taught")
        asked = materialize(asked.join(settled.where("open and not answered"), "input_id", "left_semi"), "in-turn-asked")
    return reduce(DataFrame.unionByName, answered)


def _longest_answerable(first: DataFrame, lessons: DataFrame) -> DataFrame:
    """Judge inputs again, now that phrases became answerable by ``lessons``; ``next_word`` is left open."""
    born = match_keys(lessons, carry=("at",)).groupBy("match_key").agg(F.min("at").alias("born"))
    waiting = first.where(~F.col("status").isin(predict.DIRECT, predict.EMPTY))
    asked = predict.backoff_contexts(waiting).join(born, F.col("suffix") == born["match_key"])
    later = asked.join(waiting.select("input_id", "at"), "input_id").where(F.col("born") < F.col("at"))
    later = later.groupBy("input_id").agg(F.max(F.struct("len", "suffix")).alias("later"))
    known = F.when(F.col("matched_context").isNull(), 0).otherwise(F.size(F.split("matched_context", " ")))
    longer = F.coalesce(F.col("later.len") > known, F.lit(False))
    found = first.join(later, "input_id", "left").withColumn("len", F.when(longer, F.col("later.len")).otherwise(known))
    status = (
        F.when(F.col("is_empty"), predict.EMPTY).when(F.col("len") == 0, predict.UNKNOWN)
        .when(F.col("len") == F.col("words"), predict.DIRECT).otherwise(predict.BACKOFF)
    )
    context = F.when(longer, F.col("later.suffix")).otherwise(F.col("matched_context"))
    return found.select("input_id", "at", "text", "squished", status.alias("status"), context.alias("matched_context"))


def _best_at_the_time(judged: DataFrame, index: DataFrame, changes: DataFrame, known: DataFrame) -> DataFrame:
    """Best continuation of each matched phrase when its input arrived: ``input_id, next_word``."""
    asked = judged.where(F.col("matched_context").isNotNull()).select(F.col("matched_context").alias("match_key"), "at")
    keys = match_keys(annotate(changes.select("ngram").distinct()), carry=("next_word",))
    keys = keys.join(asked.select("match_key").distinct(), "match_key", "left_semi").select("match_key", "ngram", "next_word")
    counted = running(changes.withColumn("one", F.lit(1)), "ngram", "one", F.sum).join(known, "ngram", "left")
    frequency = sum((F.coalesce(part, F.lit(0)) for part in ("frequency", "before")), F.col("within"))
    best = F.struct((-frequency).cast("bigint").alias("order"), "ngram", "next_word")
    options = counted.join(keys, "ngram").select("match_key", "at", best.alias("best"), F.lit(1).alias("change"))
    # An input's own change comes after its question.
    timeline = options.unionByName(asked.withColumns({"best": F.lit(None), "change": F.lit(0)}))
    seen = running(timeline, "match_key", "best", F.min, "change").where("change = 0")
    start = F.struct((-F.col("frequency")).cast("bigint").alias("order"), "ngram", "next_word")
    seen = seen.join(index.select("match_key", start.alias("start")), "match_key", "left")
    return seen.select("at.input_id", F.least("start", "before", "within")["next_word"].alias("next_word"))


def learn_in_turn(normalized: DataFrame, state: learned.State) -> tuple[DataFrame, DataFrame]:
    """Answer inputs in order of ``received_at``, then ``input_id``, each after learning from all before it.

    ``normalized`` holds normalized inputs with ``received_at``, one row per
    ``input_id``; those without a time come first. Returns the answers and the
    new frequencies of all n-grams that were learned (``ngram, frequency, n``).
    """
    at = F.struct(F.coalesce("received_at", F.expr(BEGINNING)).alias("received_at"), "input_id")
    normalized = materialize(normalized.withColumn("at", at), "in-turn-inputs")
    index = learned.matching_index(normalized, state)
    first = learned.judge(normalized, state, index)
    missed = first.where(F.col("status") == predict.UNKNOWN).select("input_id", "at", "key", "words", "is_empty")
    lessons = materialize(beginnings(missed.join(already_taught(missed), "input_id", "left_anti")), "in-turn-lessons")
    judged = materialize(_longest_answerable(first, lessons), "in-turn-judged")

    direct = judged.where((F.col("status") == predict.DIRECT) & (ngram_order("text") == F.size(word_runs("text"))))
    direct = direct.select(F.col("text").alias("ngram"), "at")
    known = materialize(learned.frequencies(direct.select("ngram").unionByName(lessons.select("ngram")), state), "in-turn-known")
    born = lessons.groupBy("ngram").agg(F.min("at").alias("born"))
    raised = direct.join(known, "ngram", "left").join(born, "ngram", "left")
    raised = raised.where(F.col("frequency").isNotNull() | (F.col("born") < F.col("at"))).select("ngram", "at")
    changes = materialize(lessons.select("ngram", "at").unionByName(raised), "in-turn-changes")

    words = _best_at_the_time(judged, index, changes, known)
    completion = F.concat("squished", F.lit(" "), "next_word")
    answers = judged.join(words, "input_id", "left").withColumn("completion", completion)
    deltas = changes.groupBy("ngram").agg(F.count(F.lit(1)).alias("delta")).withColumn("n", ngram_order("ngram"))
    return materialize(answers, "in-turn-answers"), learned.raised(known, deltas)
