"""Replaying typing sessions in order, each value seeing the learning of the session's earlier values.

A session's successive text-box values are judged one after another against
the loaded model plus everything the session itself has learned so far: a
direct hit raises the row equal to the raw value, a total miss adds every
lower-cased word prefix of the value. Sessions start from the same loaded
model and do not see each other.

Spark does all lookups against the model up front, for every input at once:

* the best base continuation of each of its back-off suffixes (a join to the
  per-key index of best continuations);
* the base frequency of every row the input could change - its raw value and
  its word prefixes up to the model's longest order (a join to the model).

Only the order-dependent part is left: inputs are hash-partitioned by
session and sorted by ``seq`` within each task, and one ``mapInPandas`` pass
walks them keeping, for the current session only, the rows the session has
changed and their match keys. A changed row only ever gains count, so an
unchanged base row can never overtake the base best of its key; the best
answer is therefore the best of the base best and the session's changed rows.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wordcast.functions.text import word_runs
from wordcast.operators.audit import distinct_inputs
from wordcast.operators.predict import BACKOFF, DIRECT, EMPTY, UNKNOWN, continuation_index, model_max_order, normalize_inputs

REPLAY_SCHEMA = (
    "session_id bigint, seq int, input_id bigint, status string, matched_context string, "
    "next_word string, completion string"
)


def _is_word_char(ch: str) -> bool:
    category = unicodedata.category(ch)
    return ch == "_" or category[0] == "L" or category == "Nd"


def _runs(word: str) -> list[str]:
    """Maximal runs of word characters or of other characters."""
    runs: list[str] = []
    for ch in word:
        if runs and _is_word_char(runs[-1][-1]) == _is_word_char(ch):
            runs[-1] += ch
        else:
            runs.append(ch)
    return runs


def boundary_keys(ngram: str) -> list[str]:
    """The phrases that match ``ngram`` at a word boundary (its context cut inside the last context word)."""
    tokens = ngram.split(" ")
    if len(tokens) < 2:
        return []
    lead = " ".join(tokens[:-2]) + " " if len(tokens) > 2 else ""
    runs = _runs(tokens[-2])
    last = len(runs) if runs and _is_word_char(runs[-1][-1]) else len(runs) - 1
    return [lead + "".join(runs[:j]) for j in range(1, last + 1)]


class _SessionOverlay:
    """Rows one session has changed: current frequency and the keys that reach them."""

    def __init__(self) -> None:
        self.freq: dict[str, int] = {}
        self.by_key: dict[str, set[str]] = {}

    def add(self, ngram: str, base: int, delta: int) -> None:
        if ngram not in self.freq:
            self.freq[ngram] = base
            for key in boundary_keys(ngram):
                self.by_key.setdefault(key, set()).add(ngram)
        self.freq[ngram] += delta

    def best(self, suffix: str, base_best) -> tuple[str, str] | None:
        """(ngram, next_word) of the best candidate for ``suffix``, or None."""
        options = []
        if base_best is not None:
            ngram, next_word, frequency = base_best
            options.append((-self.freq.get(ngram, frequency), ngram, next_word))
        for ngram in self.by_key.get(suffix, ()):
            options.append((-self.freq[ngram], ngram, ngram.rsplit(" ", 1)[-1]))
        if not options:
            return None
        _, ngram, next_word = min(options)
        return ngram, next_word


def _listed(value) -> list:
    """An Arrow list cell as a list, or a map cell as a list of pairs (None gives an empty list)."""
    if value is None or (isinstance(value, float) and pd.isna(value)):
        return []
    if isinstance(value, dict):
        return list(value.items())
    return list(value)


def _replay_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    session = None
    overlay = _SessionOverlay()
    for batch in batches:
        out = []
        for row in batch.itertuples(index=False):
            if row.session_id != session:
                session, overlay = row.session_id, _SessionOverlay()
            if row.is_empty:
                out.append((row.session_id, row.seq, row.input_id, EMPTY, None, None, None))
                continue
            levels = {
                lvl["len"]: (lvl["ngram"], lvl["next_word"], lvl["frequency"]) for lvl in _listed(row.levels)
            }
            words = row.key.split(" ")
            hit = None
            for length in range(len(words), 0, -1):
                suffix = " ".join(words[-length:])
                found = overlay.best(suffix, levels.get(length))
                if found is not None:
                    hit = (length, suffix, found[1])
                    break
            prefix_base = dict(_listed(row.prefix_base))
            if hit is None:
                lowered = row.squished.lower().split(" ")
                for i in range(1, len(lowered) + 1):
                    prefix = " ".join(lowered[:i])
                    overlay.add(prefix, int(prefix_base.get(prefix, 0)), 1)
                out.append((row.session_id, row.seq, row.input_id, UNKNOWN, None, None, None))
                continue
            length, suffix, next_word = hit
            status = DIRECT if length == len(words) else BACKOFF
            if status == DIRECT:
                if row.text in overlay.freq:
                    overlay.add(row.text, 0, 1)
                elif row.raw_base is not None and not pd.isna(row.raw_base):
                    overlay.add(row.text, int(row.raw_base), 1)
            out.append(
                (row.session_id, row.seq, row.input_id, status, suffix, next_word, f"{row.squished} {next_word}")
            )
        yield pd.DataFrame(
            out, columns=["session_id", "seq", "input_id", "status", "matched_context", "next_word", "completion"]
        )


def session_replay(model: DataFrame, typed: DataFrame) -> DataFrame:
    """Every typed input of every session, answered in session order with in-session learning.

    ``typed`` holds typed-input events (repeated deliveries are collapsed by
    input_id). Columns: ``session_id, seq, input_id, status,
    matched_context, next_word, completion``.
    """
    max_order = model_max_order(model)
    max_context = max(max_order - 1, 0)
    inputs = normalize_inputs(distinct_inputs(typed).select("session_id", "seq", "input_id", "text"))
    live = inputs.where(~F.col("is_empty"))
    words = F.split(F.col("key"), " ")

    index = continuation_index(model).select("match_key", "ngram", "next_word", "frequency")
    suffixes = live.select(
        "input_id", "key", F.explode(F.sequence(F.lit(1), F.least(F.col("words"), F.lit(max(max_context, 1))))).alias("len")
    ).where(F.col("len") <= max_context)
    suffixes = suffixes.withColumn("suffix", F.array_join(F.slice(words, -F.col("len"), F.col("len")), " "))
    levels = (
        suffixes.join(index, suffixes["suffix"] == index["match_key"])
        .groupBy("input_id")
        .agg(F.collect_list(F.struct(F.col("len").cast("int").alias("len"), "ngram", "next_word", "frequency")).alias("levels"))
    )

    lowered = F.split(F.lower(F.col("squished")), " ")
    prefixes = live.select(
        "input_id", "squished", F.explode(F.sequence(F.lit(1), F.least(F.col("words"), F.lit(max(max_order, 1))))).alias("i")
    ).select("input_id", F.array_join(F.slice(lowered, 1, F.col("i")), " ").alias("ngram"))
    prefix_base = (
        prefixes.join(model.select("ngram", "frequency"), "ngram")
        .groupBy("input_id")
        .agg(F.map_from_entries(F.collect_list(F.struct("ngram", "frequency"))).alias("prefix_base"))
    )
    raw = live.select("input_id", F.col("text").alias("ngram"), F.size(word_runs("text")).cast("int").alias("n"))
    raw_base = raw.join(model.select("ngram", "n", "frequency"), ["ngram", "n"]).select(
        "input_id", F.col("frequency").alias("raw_base")
    )

    prepared = (
        inputs.join(levels, "input_id", "left")
        .join(prefix_base, "input_id", "left")
        .join(raw_base, "input_id", "left")
        .select("session_id", "seq", "input_id", "text", "squished", "key", "is_empty", "levels", "prefix_base", "raw_base")
    )
    ordered = prepared.repartition("session_id").sortWithinPartitions("session_id", "seq", "input_id")
    return ordered.mapInPandas(_replay_partition, REPLAY_SCHEMA)
