"""Repair the turns of conversations with the fewest edits, so that user and assistant alternate.

A repaired conversation is empty, or an optional system turn followed by pairs of a user and an assistant turn.
Blank and repeated turns must go; others may be kept, given the other role or deleted, and empty turns may be
inserted. Every turn becomes one letter for its role and fault, so a conversation is a short string. Equal
letters in a row form a run, and one min-plus matrix per letter says what a turn costs between any two states:
its binary powers, which are cached, carry the costs over a whole run at once. The edits are then read off from
the first turn on. Texts only meet the edits in a last, sorted pass, a batch at a time.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inspectra.llm.shared import prepare_python, stored

RETYPE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
#: Turn numbers that one stretch of a conversation covers; long conversations are put together from stretches.
STRETCH = 4096
SPACE = " \t\n\x0b\x0c\r"
ROLES, FAULTS = "sua", ("", "truncated", "duplicate", "blank")
#: One letter for each role (system, user, assistant, other) and fault.
LETTERS = "abcdefghijklmnop"

# States: nothing written yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)
AT_END = (0, 2 * INSERT, INSERT, 0)
FAR = 1 << 60


def _kept(role: int, state: int) -> int | None:
    """The state after a turn that keeps its role; None where that role can't follow."""
    if role == 0:
        return SYSTEM if state == START else None
    return NEXT[state] if role < 3 and NEXT[state] == role + 1 else None


def _moves(letter: str) -> list[list[tuple[str, int, int]]]:
    """For each state the edits of one turn: initial, cost and next state."""
    role, fault = divmod(LETTERS.index(letter), 4)
    out = []
    for state in range(4):
        moves = [("D", DELETE, state)]
        if fault < 2:
            extra = TRUNCATED if fault else 0
            if (after := _kept(role, state)) is not None:
                moves.append(("K", extra, after))
            moves.append(("R", RETYPE + extra, NEXT[state]))
        out.append(moves)
    return out


MOVES = {letter: _moves(letter) for letter in LETTERS}


@functools.cache
def _power(letter: str, exponent: int) -> tuple[tuple[int, ...], ...]:
    """The least costs between states over ``2 ** exponent`` turns of one letter, insertions included."""
    if exponent:
        half = _power(letter, exponent - 1)
        return tuple(tuple(min(half[a][b] + half[b][c] for b in range(4)) for c in range(4)) for a in range(4))
    rows = []
    for state in range(4):
        row, at, spent = [FAR] * 4, state, 0
        for _ in range(4):
            for _, cost, after in MOVES[letter][at]:
                row[after] = min(row[after], spent + cost)
            at, spent = NEXT[at], spent + INSERT
        rows.append(tuple(row))
    return tuple(rows)


def _before(letter: str, count: int, costs: tuple[int, ...]) -> tuple[int, ...]:
    """The costs left before a run, given those after it."""
    exponent = 0
    while count:
        if count & 1:
            step = _power(letter, exponent)
            costs = tuple(min(step[a][b] + costs[b] for b in range(4)) for a in range(4))
        count >>= 1
        exponent += 1
    return costs


def _edits(letter: str, count: int, costs: tuple[int, ...], state: int, out: list[str]) -> int:
    """Append the cheapest edits of a run to ``out``, least initial first; returns the state after it."""
    if count > 1:
        half = count // 2
        state = _edits(letter, count - half, _before(letter, half, costs), state, out)
        return _edits(letter, half, costs, state, out)
    left = _before(letter, 1, costs)
    while True:
        best = {initial: after for initial, cost, after in MOVES[letter][state] if cost + costs[after] == left[state]}
        if "D" not in best and INSERT + left[NEXT[state]] == left[state]:
            out.append("I")
            state = NEXT[state]
            continue
        initial = min(best)
        out.append(initial)
        return best[initial]


@functools.lru_cache(maxsize=50_000)
def _repair_short(symbols: tuple[str, ...]) -> tuple[int, list[tuple[int, str]]]:
    return _repair(symbols)


def _repair(stretches: tuple[str, ...]) -> tuple[int, list[tuple[int, str]]]:
    """The cost of a repair, and for every stretch the state it begins in and its edits."""
    runs = [[(letter, sum(1 for _ in run)) for letter, run in groupby(symbols)] for symbols in stretches]
    after, costs = [], AT_END
    for stretch in reversed(runs):
        after.append(costs)
        for letter, count in reversed(stretch):
            costs = _before(letter, count, costs)
    total, state, out = costs[START], START, []
    for stretch in runs:
        costs, ends = after.pop(), []
        for letter, count in reversed(stretch):
            ends.append(costs)
            costs = _before(letter, count, costs)
        edits, begins = [], state
        for letter, count in stretch:
            state = _edits(letter, count, ends.pop(), state, edits)
        out.append((begins, "".join(edits)))
    while AT_END[state]:
        out[-1] = (out[-1][0], out[-1][1] + "I")
        state = NEXT[state]
    return total, out


def _illegal(symbols: str) -> int:
    """Neighbouring turns other than system-user, user-assistant and assistant-user."""
    roles = [(role, sum(1 for _ in run)) for role, run in groupby(symbols, lambda letter: LETTERS.index(letter) // 4)]
    steps = sum((a, b) not in ((0, 1), (1, 2), (2, 1)) for (a, _), (b, _) in zip(roles, roles[1:]))
    return steps + sum(count - 1 for _, count in roles)


PLAN = ("blank long, duplicate long, truncated long, illegal long, cost long, "
        "edits array<struct<stretch:long,state:int,letters:string>>")


def _plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for stretches in batch.column("stretches").to_pylist():
            symbols = tuple(s["symbols"] for s in stretches)
            whole = "".join(symbols)
            cost, edits = (_repair_short if len(whole) < 64 else _repair)(symbols)
            faults = [sum(whole.count(LETTERS[4 * role + fault]) for role in range(4)) for fault in (3, 2, 1)]
            rows.append([*faults, _illegal(whole), cost,
                         [{"stretch": s["stretch"], "state": state, "letters": letters}
                          for s, (state, letters) in zip(stretches, edits)]])
        types = [pa.int64()] * 5 + [pa.list_(pa.struct(
            [("stretch", pa.int64()), ("state", pa.int32()), ("letters", pa.string())]))]
        columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), types)] if rows else [
            pa.array([], kind) for kind in types]
        kept = [name for name in batch.schema.names if name != "stretches"]
        names = ["blank", "duplicate", "truncated", "illegal", "cost", "edits"]
        yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *columns], [*kept, *names])


def _turns(turns: DataFrame) -> DataFrame:
    """The columns that matter; a missing role or text counts as one space. ``place`` orders turns, NULL first."""
    return turns.select(
        "conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"),
        F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-1 << 60)).alias("stretch"),
        F.struct(F.col("turn").isNotNull().alias("known"), F.coalesce("turn", F.lit(0)).alias("turn")).alias("place")
    ).withColumn("digest", F.unhex(F.md5(F.concat_ws("\n", "role", "text"))))


def _letter(fault: Column) -> Column:
    role = F.instr(F.lit(ROLES), F.substring("role", 1, 1))
    role = F.when((role == 0) | (F.col("role") == ""), F.lit(3)).otherwise(role - 1)
    return F.substring(F.lit(LETTERS), role * 4 + fault + 1, F.lit(1))


def repair_plans(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``): its faults and the cheapest edits.

    Turns are taken in the order of their number, those without one first; equal numbers by role and the hash of
    role and text. ``gaps`` counts the missing numbers. A turn's first fault counts: blank, a copy of an earlier
    turn, or truncated, which is one that doesn't end with a full stop, exclamation or question mark. Of equally
    cheap repairs the one whose initials (Delete, Insert, Keep, Retype) come first in the alphabet is taken.
    """
    prepare_python(turns.sparkSession)
    ends = F.rtrim("text", F.lit(SPACE))
    fault = F.when(ends == "", 3).when(F.substring(ends, -1, 1).isin(".", "!", "?"), 0).otherwise(1)
    steps = _turns(turns).select("conv_id", "stretch", "place", "digest", _letter(fault).alias("letter"),
                                 _letter(F.lit(2)).alias("copy"), F.col("turn"))
    keys = ["conv_id", "stretch", "place", "digest", "letter", "copy", "turn"]
    steps = stored(steps.groupBy(*keys).agg(F.count("*").alias("times")), "turn-letters")
    first = steps.groupBy(F.col("conv_id").alias("first_id"), F.col("digest").alias("first_digest")).agg(
        F.min("place").alias("first_place")).withColumn("new", F.lit(True))
    same = F.expr("conv_id <=> first_id AND digest = first_digest AND place = first_place")
    steps = steps.join(first, same, "left")
    blank = F.instr(F.lit(LETTERS), F.col("letter")) % 4 == 0
    symbols = F.when(blank, F.expr("repeat(letter, int(times))")).when(
        F.col("new"), F.expr("concat(letter, repeat(copy, int(times - 1)))")).otherwise(F.expr("repeat(copy, int(times))"))
    stretches = steps.groupBy("conv_id", "stretch").agg(
        F.array_join(F.array_sort(F.collect_list(F.struct("place", "digest", symbols.alias("symbols"))))["symbols"], "")
        .alias("symbols"), F.min("turn").alias("low"), F.max("turn").alias("high"), F.count_distinct("turn").alias("known"))
    whole = stretches.groupBy("conv_id").agg(
        F.array_sort(F.collect_list(F.struct("stretch", "symbols"))).alias("stretches"),
        F.coalesce(F.max("high") - F.min("low") + 1 - F.sum("known"), F.lit(0)).alias("gaps"))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return stored(whole.mapInArrow(_plan, f"conv_id {id_type}, gaps long, {PLAN}"), "repair-plans")


NAMES = {START: None, SYSTEM: "system", USER: "user", ASSISTANT: "assistant"}
REPAIRED = "conv_id {}, stretch long, step long, edit string, turn long, role string, text string"


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Turns of a stretch follow the row that holds its edits, and each takes the next edit that isn't an insertion."""
    letters, at, state, head = "", 0, START, (None, None)
    for batch in batches:
        rows = []

        def insert() -> None:
            nonlocal at, state
            while at < len(letters) and letters[at] == "I":
                state = NEXT[state]
                rows.append((*head, at, "I", None, NAMES[state], ""))
                at += 1

        columns = (batch.column(n).to_pylist() for n in ("conv_id", "stretch", "state", "letters", "turn", "role", "text"))
        for conversation, stretch, begins, edits, turn, role, text in zip(*columns):
            if edits is not None:
                letters, at, state, head = edits, 0, begins, (conversation, stretch)
                insert()
                continue
            edit = letters[at]
            if edit == "R":
                state = NEXT[state]
                role = NAMES[state]
            elif edit == "K":
                state = _kept(ROLES.index(role[0]), state)
            rows.append((*head, at, edit, turn, role, text))
            at += 1
            insert()
        schema = pa.schema([("conv_id", batch.schema.field("conv_id").type), ("stretch", pa.int64()), ("step", pa.int64()),
                            ("edit", pa.string()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string())])
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)] if rows else [
            pa.array([], f.type) for f in schema], schema=schema)


def repaired_turns(turns: DataFrame, plans: DataFrame, whole: bool = False) -> DataFrame:
    """The edited turns, deleted ones (edit ``D``) included, ordered by ``stretch`` and ``step``.

    With ``whole`` each conversation stays in one task, in order; otherwise long ones are split.
    """
    nothing = F.lit(None)
    heads = plans.select("conv_id", F.explode("edits").alias("e")).select(
        "conv_id", "e.stretch", "e.state", "e.letters", nothing.cast("long").alias("turn"),
        nothing.cast("string").alias("role"), nothing.cast("string").alias("text"),
        F.struct(F.lit(False).alias("known"), F.lit(0).cast("long").alias("turn")).alias("place"), nothing.cast("binary").alias("digest"))
    rows = _turns(turns).select("conv_id", "stretch", nothing.cast("int").alias("state"), nothing.cast("string").alias("letters"),
                                F.col("turn").cast("long").alias("turn"), "role", "text", "place", "digest")
    order = ["conv_id", "stretch", F.col("letters").isNull(), "place", "digest"]
    dealt = heads.unionByName(rows).repartition(*(["conv_id"] if whole else ["conv_id", "stretch"]))
    id_type = turns.schema["conv_id"].dataType.simpleString()
    return dealt.sortWithinPartitions(*order).drop("place", "digest").mapInArrow(_apply, REPAIRED.format(id_type))


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, digest, begun = None, None, False
    for batch in batches:
        done = []
        for conversation, edit, role, text in zip(*(batch.column(n).to_pylist() for n in ("conv_id", "edit", "role", "text"))):
            if digest is None or conversation != current:
                if digest is not None:
                    done.append((current, digest.hexdigest()))
                current, digest, begun = conversation, hashlib.sha256(), False
            if edit != "D":
                digest.update(f"{chr(10) if begun else ''}{role}:{text}".encode())
                begun = True
        kind = batch.schema.field("conv_id").type
        yield pa.RecordBatch.from_arrays([pa.array([d[0] for d in done], kind), pa.array([d[1] for d in done], pa.string())],
                                         ["conv_id", "repaired_sha256"])
    if digest is not None:
        yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([digest.hexdigest()])],
                                         ["conv_id", "repaired_sha256"])


def repair_report(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, the cost and initials of its edits, and the hash of what it becomes.

    The hash covers ``role:text`` of all remaining turns, joined by line breaks. A hash has to be fed in order, so
    this step passes a conversation through one task, a batch at a time.
    """
    plans = repair_plans(turns)
    id_type = turns.schema["conv_id"].dataType.simpleString()
    digests = repaired_turns(turns, plans, whole=True).mapInArrow(_digests, f"conv_id {id_type}, repaired_sha256 string")
    plans = plans.withColumn("audit", F.array_join("edits.letters", "")).drop("edits")
    return plans.join(digests.withColumnRenamed("conv_id", "id"), plans["conv_id"].eqNullSafe(F.col("id"))).drop("id")
