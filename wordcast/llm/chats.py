"""Conversations as training text, and back.

Turns are written by a template (see ``templates``). Control strings inside
texts get one more backslash, so turns can always be read back.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from wordcast.llm.batches import bound_text_batches
from wordcast.llm.templates import compile_template

DEFAULT_TEMPLATE = (
    "{% for turn in turns %}<turn>{{ turn.role | one_line }}\n"
    '{% if turn.role == "assistant" %}{% generation %}{{ turn.text | escape }}{% end %}'
    "{% else %}{{ turn.text | escape }}{% end %}\n</turn>\n{% end %}"
)
_CONTROL = re.compile(r"(\\*</?turn>)")
_ESCAPED = re.compile(r"\\(\\*</?turn>)")
_TURN = re.compile(r"<turn>([^\n]*)\n(.*?)\n</turn>\n", re.DOTALL)

FORMATTED = "conv_id long, formatted string, learned array<struct<start:int,end:int>>"
READ = "conv_id long, turns array<struct<role:string,text:string>>, learned_text string, formatted_chars long"


def escape(text: str) -> str:
    """Put one more backslash before each control string."""
    return _CONTROL.sub(r"\\\1", text)


def unescape(text: str) -> str:
    """Take one backslash away from each escaped control string."""
    return _ESCAPED.sub(r"\1", text)


def one_line(role: str) -> str:
    """A role without line feeds, reversibly."""
    return role.replace("\\", "\\\\").replace("\n", "\\n")


def _many_lines(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], role)


FILTERS = {"escape": escape, "one_line": one_line}


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a conversation in the default format."""
    return [(_many_lines(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def _format(template: str):
    def rows(done: list[tuple[int | None, str, list[tuple[int, int]]]]) -> pa.RecordBatch:
        ids, texts, spans = zip(*done)
        spans = [[{"start": start, "end": end} for start, end in row] for row in spans]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()), pa.array(texts, pa.string()), pa.array(spans, kind)],
            ["conv_id", "formatted", "learned"],
        )

    def format_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        render = compile_template(template, FILTERS)
        conversation, turns, done, size = None, [], [], 0
        for batch in batches:
            for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                if turns and conv_id != conversation:
                    done.append((conversation, *render({"turns": turns})))
                    size += len(done[-1][1])
                    turns = []
                    if size > 1 << 22:
                        yield rows(done)
                        done, size = [], 0
                conversation = conv_id
                turns.append({"role": role, "text": text})
        if turns:
            done.append((conversation, *render({"turns": turns})))
        if done:
            yield rows(done)

    return format_batches


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
    for batch in batches:
        turns, learned, sizes = [], [], []
        for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            turns.append([{"role": role, "text": said} for role, said in read_turns(text)])
            learned.append("".join(unescape(text[span["start"] : span["end"]]) for span in spans))
            sizes.append(len(text))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(turns, kind), pa.array(learned, pa.string()), pa.array(sizes, pa.int64())],
            ["conv_id", "turns", "learned_text", "formatted_chars"],
        )


def format_conversations(turns: DataFrame, template: str = DEFAULT_TEMPLATE) -> DataFrame:
    """Write each conversation as one text, with the spans a model learns from.

    ``turns`` has the columns ``conv_id, turn, role, text``; others are
    ignored. Turns are ordered by ``turn`` (null first), then by role and
    text; repeated rows are repeated turns. A null role or text is empty, and
    rows without ``conv_id`` form one conversation. Returns ``conv_id,
    formatted, learned``. Rows are sorted by Spark and streamed, so a task
    holds one conversation at a time.
    """
    bound_text_batches(turns.sparkSession)
    filled: list[Column] = [F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text")]
    ordered = (
        turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", *filled)
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
    )
    return ordered.select("conv_id", "role", "text").mapInArrow(_format(template), FORMATTED)


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read conversations in the default format back into turns and learned text."""
    return formatted.select("conv_id", "formatted", "learned").mapInArrow(_read, READ)
