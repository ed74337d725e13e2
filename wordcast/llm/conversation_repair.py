"""Repair of damaged conversations at the least cost.

A whole conversation has roles in the order ``(system? (user assistant)+)?``.
Turns can be kept, given another role or deleted, and empty turns can be
inserted. The cheapest edits are a shortest path through the turns and the
places of that order. A path is weighed by one whole number: its high digits
are the cost, and below them every turn has two digits that spell its edits.
So the smaller number is the cheaper path or, at equal cost, the one whose
edits come first in the alphabet, and a plain minimum decides everything.

Turns are sorted by Spark across all tasks and solved in tiles, for each place
at which a tile may be entered, and the tiles of a conversation are then
joined. A conversation of any length is thus shared by many tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from wordcast.llm.batches import bound_text_batches
from wordcast.storage import materialize

#: Turns of a tile, as a power of two.
TILE_BITS = 10

# Where a path stands: nothing yet, after the system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
#: Digits of the edits, in the order of their letters; 0 fills up. Insertions and new roles have one for either
#: role. The letters before it fix that role, so it never decides between two paths.
DELETE, INSERT_USER, INSERT_ASSISTANT, KEEP, TO_USER, TO_ASSISTANT = range(1, 7)
DIGITS, LETTERS = "1234560", "DIIKRR"
#: Cost of an insertion, a new role, a deletion, and of a truncated turn that stays.
INSERTION, NEW_ROLE, DELETION, TRUNCATED = 2, 2, 3, 1
#: What closes a conversation from each place: cost and digits.
CLOSING = {START: (0, ""), ASSISTANT: (0, ""), USER: (INSERTION, "3"), SYSTEM: (2 * INSERTION, "23")}
#: Roles that may follow each other, by their first letters.
NEIGHBOURS = {"su", "ua", "au"}

_RUN = (
    "conv_id long, first long, blank long, duplicate long, truncated long, illegal long, head string, tail string, "
    "ways array<struct<start:int,end:int,cost:long,edits:string>>"
)
_WAYS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()), ("edits", pa.string())]))
_PLAN = (
    "conv_id long, blank long, duplicate long, truncated long, illegal long, cost long, last long, closing string, "
    "runs array<struct<first:long,edits:string>>"
)
_RUNS = pa.list_(pa.struct([("first", pa.int64()), ("edits", pa.string())]))


def _steps(initial: str, fault: str | None) -> list[tuple[int, int, int, int]]:
    """Edits of a turn, as place before, place after, cost and digits.

    Two insertions in a row lead back to where they began (and deleting a lone
    system turn is cheaper than them), and deletions come first in the
    alphabet, so at most one insertion before a turn that stays is needed.
    """
    steps = [(place, place, DELETION, DELETE << 4) for place in range(4)]
    if fault in ("blank", "duplicate"):
        return steps
    stays = TRUNCATED if fault == "truncated" else 0
    if initial == "s":
        steps.append((START, SYSTEM, stays, KEEP << 4))
    as_user = (stays, KEEP) if initial == "u" else (stays + NEW_ROLE, TO_USER)
    as_assistant = (stays, KEEP) if initial == "a" else (stays + NEW_ROLE, TO_ASSISTANT)
    for place in (START, SYSTEM, ASSISTANT):
        steps.append((place, USER, as_user[0], as_user[1] << 4))
        steps.append((place, ASSISTANT, INSERTION + as_assistant[0], INSERT_USER << 4 | as_assistant[1]))
    steps.append((USER, ASSISTANT, as_assistant[0], as_assistant[1] << 4))
    steps.append((USER, USER, INSERTION + as_user[0], INSERT_ASSISTANT << 4 | as_user[1]))
    return steps


_STEPS = {(i, f): _steps(i, f) for i in ("s", "u", "a", "") for f in (None, "blank", "duplicate", "truncated")}


def cheapest_edits(turns: list[tuple[str, str | None]], start: int) -> dict[int, tuple[int, str]]:
    """Cost and digits of the best path from ``start`` to every place, over turns given by initial and fault."""
    weights = {start: 0}
    for done, (initial, fault) in enumerate(turns):
        reached: dict[int, int] = {}
        cost_at = 8 * (done + 1)
        for place, after, cost, digits in _STEPS[initial if initial in ("s", "u", "a") else "", fault]:
            if place in weights:
                weight = (weights[place] << 8) + (cost << cost_at) + digits
                if after not in reached or weight < reached[after]:
                    reached[after] = weight
        weights = reached
    size = 8 * len(turns)
    return {place: (w >> size, f"{w & ((1 << size) - 1):0{size // 4}x}") for place, w in weights.items()}


def _illegal(initials: list[str]) -> int:
    return sum(a + b not in NEIGHBOURS for a, b in zip(initials, initials[1:]))


def _solve(tile_bits: int):
    """Solve each run of turns of one conversation within one tile."""

    def solved(conversation: int | None, first: int, turns: list[tuple[str, str | None]]) -> dict:
        # A run that does not begin its tile begins its conversation.
        starts = range(4) if first % (1 << tile_bits) == 0 else (START,)
        initials, faults = [t[0] for t in turns], [t[1] for t in turns]
        return {
            "conv_id": conversation, "first": first,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": _illegal(initials), "head": initials[0], "tail": initials[-1],
            "ways": [
                {"start": start, "end": end, "cost": cost, "edits": edits}
                for start in starts for end, (cost, edits) in cheapest_edits(turns, start).items()
            ],
        }

    def packed(runs: list[dict]) -> pa.RecordBatch:
        kinds = {"ways": _WAYS, "head": pa.string(), "tail": pa.string()}
        return pa.RecordBatch.from_arrays(
            [pa.array([run[name] for run in runs], kinds.get(name, pa.int64())) for name in runs[0]], list(runs[0])
        )

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, first, turns, done = None, 0, [], []
        for batch in batches:
            for row, conversation, initial, fault in zip(*(batch.column(i).to_pylist() for i in range(4))):
                if turns and key != (conversation, row >> tile_bits):
                    done.append(solved(key[0], first, turns))
                    turns = []
                    if len(done) >= 1000:
                        yield packed(done)
                        done = []
                if not turns:
                    key, first = (conversation, row >> tile_bits), row
                turns.append((initial, fault))
        if turns:
            done.append(solved(key[0], first, turns))
        if done:
            yield packed(done)

    return solve


def _join_runs(runs: list[dict]) -> dict:
    """Cheapest way through all runs of one conversation.

    Edits up to a run have the same number of digits on every path, so it is
    enough to know their order: each place carries its cost and its rank.
    """
    places, steps = {START: (0, 0)}, []
    for run in runs:
        chosen: dict[int, tuple[int, int, str, int]] = {}
        for way in run["ways"]:
            if way["start"] in places:
                cost, rank = places[way["start"]]
                option = (cost + way["cost"], rank, way["edits"], way["start"])
                chosen[way["end"]] = min(option, chosen.get(way["end"], option))
        order = {edits: i for i, edits in enumerate(sorted({option[1:3] for option in chosen.values()}))}
        places = {end: (option[0], order[option[1:3]]) for end, option in chosen.items()}
        steps.append({end: option[2:] for end, option in chosen.items()})
    cost, _, closing, place = min((c + CLOSING[p][0], rank, CLOSING[p][1], p) for p, (c, rank) in places.items())
    picked = []
    for run, step in zip(reversed(runs), reversed(steps)):
        edits, place = step[place]
        picked.append({"first": run["first"], "edits": edits})
    between = [run["tail"] + after["head"] for run, after in zip(runs, runs[1:])]
    return {
        "conv_id": runs[0]["conv_id"],
        **{name: sum(run[name] for run in runs) for name in ("blank", "duplicate", "truncated")},
        "illegal": sum(run["illegal"] for run in runs) + sum(pair not in NEIGHBOURS for pair in between),
        "cost": cost, "last": picked[0]["first"] + len(picked[0]["edits"]) // 2 - 1, "closing": closing, "runs": picked[::-1],
    }


def _join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def packed(plans: list[dict]) -> pa.RecordBatch:
        kinds = {"closing": pa.string(), "runs": _RUNS}
        return pa.RecordBatch.from_arrays(
            [pa.array([plan[name] for plan in plans], kinds.get(name, pa.int64())) for name in plans[0]], list(plans[0])
        )

    runs: list[dict] = []
    for batch in batches:
        plans = []
        for run in batch.to_pylist():
            if runs and runs[0]["conv_id"] != run["conv_id"]:
                plans.append(_join_runs(runs))
                runs = []
            runs.append(run)
        if plans:
            yield packed(plans)
    if runs:
        yield packed([_join_runs(runs)])


def sort_turns(turns: DataFrame) -> DataFrame:
    """Turns in order over all conversations, numbered by ``row``, and written to the shared folder.

    Sorted by conversation, turn (null first), role and text; a null role or
    text counts as one space. The last sort key only spreads equal rows.
    """
    keys = ["conv_id", "turn", "role", "text"]
    filled = [F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name) for name in keys[2:]]
    rows = turns.select(*(F.col(name).cast("long").alias(name) for name in keys[:2]), *filled)
    ordered = rows.withColumn("row", F.monotonically_increasing_id()).orderBy(*keys, "row")
    return materialize(ordered.withColumn("row", F.monotonically_increasing_id()), "turns")


def plan_repairs(ordered: DataFrame, tile_bits: int = TILE_BITS) -> DataFrame:
    """Faults, cost and edits of each conversation of ``sort_turns``, written to the shared folder."""
    said = ["conv_id", "role", F.md5("text").alias("said")]
    earliest = ordered.select(*said, "row").groupBy("conv_id", "role", "said").agg(F.min("row").alias("row"))
    last = F.regexp_extract("text", r"([^\x20\x09-\x0D])[\x20\x09-\x0D]*\z", 1)
    fault = (
        F.when(F.col("last") == "", "blank")
        .when(F.col("earliest").isNull(), "duplicate")
        .when(~F.col("last").isin(".", "!", "?"), "truncated")
    )
    faults = (
        ordered.select("row", "conv_id", F.substring("role", 1, 1).alias("initial"), last.alias("last"))
        .join(earliest.select("row", F.lit(True).alias("earliest")), "row", "left")
        .select("row", "conv_id", "initial", fault.alias("fault"))
    )
    tiles = faults.repartition(F.shiftright("row", tile_bits)).sortWithinPartitions("row")
    runs = tiles.mapInArrow(_solve(tile_bits), _RUN)
    plans = runs.repartition("conv_id").sortWithinPartitions("conv_id", "first").mapInArrow(_join, _PLAN)
    return materialize(plans, "repairs")


def report(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """Faults, cost and edits of each conversation.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost,
    audit``. ``gaps`` counts missing turn numbers, ``illegal`` neighbours
    whose roles can't follow each other, and ``audit`` spells the edits: Keep,
    Rerole, Delete and Insert, in order.
    """
    turns = ordered.groupBy("conv_id", "turn").agg(F.lit(1).alias("one")).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps")
    )
    digits = F.concat(F.array_join("runs.edits", ""), "closing")
    made = plans.select(
        F.col("conv_id").alias("id"), "blank", "duplicate", "truncated", "illegal", "cost",
        F.translate(digits, DIGITS, LETTERS).alias("audit"),
    )
    return turns.join(made, F.col("conv_id").eqNullSafe(F.col("id"))).drop("id")


def repaired_turns(ordered: DataFrame, plans: DataFrame) -> DataFrame:
    """Turns of the repaired conversations: ``conv_id, row, part, role, text``, in the order of ``row, part``."""
    run = plans.select(F.explode("runs").alias("run")).select("run.*")
    edit = F.transform(F.expr("sequence(0, length(edits) div 2 - 1)"), lambda i: F.struct(
        (F.col("first") + i).alias("row"), F.substring("edits", (2 * i + 1).cast("int"), F.lit(2)).alias("edit")
    ))
    edits = run.select(F.inline(edit)).where(F.col("edit") != f"{DELETE}0")
    letter = F.explode(F.filter(F.split("edit", ""), lambda x: (x != "") & (x != "0")))
    inserted = F.col("letter").isin(str(INSERT_USER), str(INSERT_ASSISTANT))
    role = (
        F.when(F.col("letter").isin(str(INSERT_USER), str(TO_USER)), "user")
        .when(F.col("letter").isin(str(INSERT_ASSISTANT), str(TO_ASSISTANT)), "assistant")
    )
    kept = ordered.join(edits, "row").withColumn("letter", letter).select(
        "conv_id", "row", F.when(inserted, 0).otherwise(1).alias("part"), F.coalesce(role, "role").alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )
    closing = plans.select("conv_id", F.col("last").alias("row"), F.posexplode(F.filter(F.split("closing", ""), lambda x: x != "")))
    closing = closing.select(
        "conv_id", "row", (F.col("pos") + 2).alias("part"),
        F.when(F.col("col") == str(INSERT_USER), "user").otherwise("assistant").alias("role"), F.lit("").alias("text"),
    )
    return kept.union(closing)


def repair_conversations(turns: DataFrame, tile_bits: int = TILE_BITS) -> tuple[DataFrame, DataFrame]:
    """Find the faults of conversations, and repair them at the least cost.

    ``turns`` has the columns ``conv_id, turn, role, text``; others are
    ignored. A turn's first fault counts: blank, duplicate (role and text
    were seen earlier in the conversation) or truncated (the last visible
    character does not end a sentence). Keeping a turn is free, another role
    costs 2, a deletion 3, an inserted empty turn 2, and a truncated turn that
    stays 1. Blank and duplicate turns are always deleted. Of equally cheap
    repairs, the one whose ``audit`` comes first in the alphabet is taken.

    Turns are taken in the order of ``turn`` (null first), then role and text;
    a null role or text counts as one space, and roles go by their first
    letter. Rows without ``conv_id`` form one conversation. Tiles hold
    ``2 ** tile_bits`` turns; their size never changes the result. Returns two
    tables: ``report`` with one row for each conversation, and
    ``repaired_turns``.
    """
    ordered = sort_turns(turns)
    plans = plan_repairs(ordered, tile_bits)
    return report(ordered, plans), repaired_turns(ordered, plans)


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conversation, digest = None, None
    for batch in batches:
        ids, digests = [], []
        for conv_id, role, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
            if digest is None or conv_id != conversation:
                if digest is not None:
                    ids.append(conversation)
                    digests.append(digest.hexdigest())
                conversation, digest = conv_id, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(digests, pa.string())], ["conv_id", "sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([conversation]), pa.array([digest.hexdigest()])], ["conv_id", "sha256"])


def conversation_digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of the lines ``role:text`` of each conversation: ``conv_id, sha256``.

    Texts stream through a task in their order, so none holds a conversation.
    """
    bound_text_batches(repaired.sparkSession)
    ordered = repaired.repartition("conv_id").sortWithinPartitions("conv_id", "row", "part")
    return ordered.select("conv_id", "role", "text").mapInArrow(_digest, "conv_id long, sha256 string")
