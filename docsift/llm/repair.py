"""Cheapest repair of the structure of conversations.

A repaired conversation is empty, or an optional system turn followed by
pairs of a user and an assistant turn. Blank and repeated turns must go; other
turns may be kept, given another role or deleted, and empty turns may be
inserted. Dynamic programming finds the cheapest edits.

The program walks a conversation backwards and keeps, for each turn, the cost
of finishing from every state. It stores these vectors only at checkpoints, a
square root of the length apart, and computes the blocks between them again
while it walks forward and writes the edits. It needs a byte for each turn
besides; texts never take part. They meet their edits in a second pass over
the sorted turns, which holds one batch at a time however long a
conversation is.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from functools import cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docsift.llm.common import prepare, slices, stage

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}

#: White space of the blank rule, and the marks that end a finished turn.
SPACE, FINAL = " \t\n\x0b\x0c\r", ".!?"

#: Turns whose edits travel in one row.
EDITS_ROWS = 1 << 16

# States: nothing written yet, after a system turn, after a user turn, after an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
_WANTED = (USER, USER, ASSISTANT, USER)
_NEXT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}
_INITIALS = ("s", "u", "a", "")
#: What finishing costs after the last turn, and the edits that do it.
_LAST = (0, 2 * COST[INSERT], COST[INSERT], 0)
_TAIL = ("", INSERT * 2, INSERT, "")


def symbol(initial: str, gone: bool, truncated: bool) -> int:
    """A turn as the program sees it: its role's initial, whether it must go, whether it ends early."""
    return (_INITIALS.index(initial) if initial in _INITIALS else 3) + 4 * truncated + 8 * gone


@cache
def _options(sign: int, after: tuple[int, ...], state: int) -> tuple[tuple[int, str, int], ...]:
    """Edits that use up a turn in ``state``: total cost, edit and next state."""
    initial, late, gone = _INITIALS[sign & 3], sign >> 2 & 1, sign >> 3
    found = [(COST[DELETE] + after[state], DELETE, state)]
    if not gone:
        if (state, initial) in _NEXT:
            to = _NEXT[state, initial]
            found.append((COST[KEEP] + late + after[to], KEEP, to))
        found.append((COST[REROLE] + late + after[_WANTED[state]], REROLE, _WANTED[state]))
    return tuple(found)


@cache
def _before(sign: int, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs before a turn from those after it, less their smallest, which comes second."""
    costs = [min(o[0] for o in _options(sign, after, s)) for s in range(4)]
    for _ in range(2):  # two inserted turns reach every state
        costs = [min(c, COST[INSERT] + costs[_WANTED[s]]) for s, c in enumerate(costs)]
    least = min(costs)
    return tuple(c - least for c in costs), least


@cache
def _edits(sign: int, after: tuple[int, ...], state: int) -> tuple[str, int]:
    """The ASCII-least edits of a turn among the cheapest, and the next state."""
    costs, least = _before(sign, after)
    best = costs[state] + least
    tight = [(edit, edit, to) for cost, edit, to in _options(sign, after, state) if cost == best]
    if COST[INSERT] + costs[_WANTED[state]] + least == best:
        rest, to = _edits(sign, after, _WANTED[state])
        tight.append((INSERT, INSERT + rest, to))
    return min(tight)[1:]


def cheapest_edits(signs: bytes) -> Iterator[tuple[str, int]]:
    """For each turn its edits, insertions before it included, and the cost of all edits.

    The last item holds what is inserted after the last turn.
    """
    step = math.isqrt(len(signs)) + 1
    after, total, marks = _LAST, 0, []
    for i in range(len(signs) - 1, -1, -1):
        if (i + 1) % step == 0 or i == len(signs) - 1:
            marks.append(after)
        after, least = _before(signs[i], after)
        total += least
    total, state = total + after[START], START
    for start in range(0, len(signs), step):
        block = signs[start:start + step]
        vectors = [marks.pop()]
        for sign in reversed(block[1:]):
            vectors.append(_before(sign, vectors[-1])[0])
        for sign in block:
            done, state = _edits(sign, vectors.pop(), state)
            yield done, total
    yield _TAIL[state], total


def _last_mark(text: str) -> Column:
    """The last character that isn't white space, empty if there is none."""
    return F.substring(F.rtrim(text, F.lit(SPACE)), -1, 1)


def _ordered(turns: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    said = F.coalesce(turns[text], F.lit(""))
    return turns.select(turns[conversation].alias("conv"), turns[turn].alias("turn"),
                        F.coalesce(turns[role], F.lit("")).alias("role"), said.alias("text"),
                        F.unhex(F.sha2(said, 256)).alias("digest"))


def diagnose(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
             text: str = "text") -> DataFrame:
    """``conv, turn, role, digest, fault`` for each turn.

    ``fault`` is the first that applies: ``blank`` (no character but white
    space), ``duplicate`` (its role and text came earlier in the conversation)
    or ``truncated`` (doesn't end with a final mark), else null.
    """
    rows = _ordered(turns, conversation, turn, role, text)
    rows = rows.select("conv", "turn", "role", "digest", _last_mark("text").alias("last"))
    copy = F.row_number().over(Window.partitionBy("conv", "role", "digest").orderBy("turn"))
    return rows.withColumn("copy", copy).select(
        "conv", "turn", "role", "digest", "copy",
        F.when(F.col("last") == "", "blank").when(F.col("copy") > 1, "duplicate")
        .when(~F.col("last").isin(*FINAL), "truncated").alias("fault"))


def plan_edits(faults: DataFrame) -> DataFrame:
    """The cheapest edits of every conversation, in blocks, from what :func:`diagnose` returns.

    ``conv, turn, role, digest, first, edits, report``: each block begins with
    the turn that the first columns name, the conversation's ``first``-th. The
    first block also carries the conversation's figures.
    """
    kinds = {c: faults.schema[c].dataType.simpleString() for c in ("conv", "turn")}
    figures = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    schema = (f"conv {kinds['conv']}, turn {kinds['turn']}, role string, digest binary, first bigint, edits string, "
              f"report struct<{', '.join(f'{f}: bigint' for f in figures)}>")

    def finished(conv: object, signs: bytearray, starts: list, seen: dict) -> Iterator[tuple]:
        report, edits, place = None, [], 0
        for i, (done, cost) in enumerate(cheapest_edits(bytes(signs))):
            if i and i % EDITS_ROWS == 0 and i < len(signs):
                yield conv, *starts[place], place * EDITS_ROWS, "".join(edits), report
                report, edits, place = None, [], place + 1
            if i == 0:
                gaps = seen["last"] - seen["low"] + 1 - seen["turns"] if seen["turns"] else 0
                report = {"gaps": gaps, "cost": cost} | {f: seen[f] for f in figures[1:5]}
            edits.append(done)
        yield conv, *starts[place], place * EDITS_ROWS, "".join(edits), report

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types, done = None, []
        conv, signs, starts, seen, before = None, bytearray(), [], {}, None

        def flushed() -> pa.RecordBatch:
            report = pa.struct([(f, pa.int64()) for f in figures])
            columns = [pa.array(c, t) for c, t in zip(zip(*done), [*types, pa.int64(), pa.string(), report])]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, ["conv", "turn", "role", "digest", "first", "edits", "report"])

        for batch in batches:
            types = [batch.schema.field(c).type for c in ("conv", "turn", "role", "digest")]
            for now, turn, role, digest, fault in zip(*(batch.column(c).to_pylist() for c in (
                    "conv", "turn", "role", "digest", "fault"))):
                if signs and now != conv:
                    done.extend(finished(conv, signs, starts, seen))
                    signs, starts = bytearray(), []
                    if len(done) >= 1000:
                        yield flushed()
                if not signs:
                    conv, before = now, None
                    seen = dict.fromkeys(["turns", "blank", "duplicate", "truncated", "illegal"], 0) | {"last": None}
                if len(signs) % EDITS_ROWS == 0:
                    starts.append((turn, role, digest))
                if turn is not None and turn != seen["last"]:
                    seen["low"] = turn if seen["last"] is None else seen["low"]
                    seen["last"], seen["turns"] = turn, seen["turns"] + 1
                if before is not None and before + role[:1] not in ("su", "ua", "au"):
                    seen["illegal"] += 1
                if fault:
                    seen[fault] += 1
                before = role[:1]
                signs.append(symbol(before, fault in ("blank", "duplicate"), fault == "truncated"))
        if signs:
            done.extend(finished(conv, signs, starts, seen))
        if done:
            yield flushed()

    return (faults.repartition("conv").sortWithinPartitions("conv", "turn", "role", "digest", "copy")
            .select("conv", "turn", "role", "digest", "fault").mapInArrow(run, schema))


def repair_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                         text: str = "text") -> tuple[DataFrame, DataFrame]:
    """Repair every conversation with the cheapest edits, ties to the ASCII-least list of edits.

    Returns two tables. The first holds one row for each edit, those of a
    conversation together and in order: ``conv_id, position, edit, role,
    text``, where ``edit`` is ``K`` (kept), ``R`` (given the role ``user`` or
    ``assistant``), ``D`` (deleted; role and text are those it had) or ``I``
    (inserted, with an empty text). The second has one row for each
    conversation: ``conv_id, gaps, blank, duplicate, truncated, illegal,
    cost``.

    Costs: keep 0, rerole 2, delete 3, insert 2, and 1 for each turn left that
    ends early. Roles are told by their first letter. Turns are ordered by
    turn number, nulls first, ties by role and text digest. Null roles and
    texts count as empty, and turns with a null conversation form one.
    """
    prepare(turns.sparkSession)
    plans = stage(plan_edits(diagnose(turns, conversation, turn, role, text)), "edits")
    rows = _ordered(turns, conversation, turn, role, text)
    both = rows.withColumn("first", F.lit(None).cast("bigint")).unionByName(
        plans.select("conv", "turn", "role", "digest", "first", F.col("edits").alias("text")))
    kind = rows.schema["conv"].dataType.simpleString()
    names = ["conv_id", "position", "edit", "role", "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, waiting, position, last, out = None, [], 0, "", []

        def write(edit: str, role: str, text: str) -> None:
            nonlocal position, last
            if edit in (REROLE, INSERT):
                role = "assistant" if last == "u" else "user"
            if edit != DELETE:
                last = role[:1]
            out.append((conv, position, edit, role, text))
            position += 1

        def inserted() -> None:
            while waiting and waiting[-1] == INSERT:
                write(waiting.pop(), "", "")

        kinds = None
        for batch in slices(batches, "text"):
            kinds = [batch.schema.field("conv").type, pa.int64(), pa.string(), pa.string(), pa.string()]
            for now, first, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "first", "role", "text"))):
                if first == 0:  # a conversation begins with its first edits
                    inserted()
                    conv, waiting, position, last = now, [], 0, ""
                if first is not None:  # later blocks may come before the last turns of the block before them
                    waiting[:0] = reversed(text)
                    continue
                inserted()
                write(waiting.pop(), role, text)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)
                out = []
        inserted()
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), kinds)], names)

    edits = (both.repartition("conv")
             .sortWithinPartitions("conv", "turn", "role", "digest", F.col("first").asc_nulls_last())
             .select("conv", "first", "role", "text")
             .mapInArrow(run, f"conv_id {kind}, position bigint, edit string, role string, text string"))
    return edits, plans.where("first = 0").select(F.col("conv").alias("conv_id"), "report.*")


def edit_digests(edits: DataFrame) -> DataFrame:
    """``conv_id, audit, repaired_sha256`` of repaired conversations, as a check of what they became.

    ``edits`` must come straight from :func:`repair_conversations`, as its
    rows are read in the order in which they stand. ``audit`` lists the edits'
    letters; the digest covers ``role:text`` of the turns left, joined by
    newlines.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, state, type_ = [], None, None

        def flushed() -> pa.RecordBatch:
            columns = [pa.array([s[0] for s in done], type_), pa.array(["".join(s[1]) for s in done], pa.string()),
                       pa.array([s[2].hexdigest() for s in done], pa.string())]
            done.clear()
            return pa.RecordBatch.from_arrays(columns, names)

        for batch in slices(batches, "text"):
            type_ = batch.schema.field("conv_id").type
            for conv, position, edit, role, text in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "position", "edit", "role", "text"))):
                if position == 0:
                    if state:
                        done.append(state)
                    state = [conv, [], hashlib.sha256(), False]
                state[1].append(edit)
                if edit != DELETE:
                    state[2].update(f"{chr(10) * state[3]}{role}:{text}".encode())
                    state[3] = True
            if len(done) >= 1000:
                yield flushed()
        if state:
            done.append(state)
            yield flushed()

    return edits.mapInArrow(run, f"conv_id {kind}, audit string, repaired_sha256 string")
