r"""Chat formatting with prefix-target expansion.

Every assistant turn becomes one training example: all turns before it are
context, and only that reply is trainable. :func:`prefix_targets` renders each
turn once and marks where an example ends, which is all that is shuffled.
:func:`expand_examples` then builds the examples in full while it reads the
turns in order, so their text, which grows with the square of a conversation's
length, passes through a task and is never moved between machines.

Template: ``<turn ROLE>`` newline TEXT newline ``</turn>`` newline. In texts a
backslash becomes ``\\`` and the ``<`` of a turn mark becomes ``\l``, so a
text never holds a mark and escaping is reversible.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docsift.llm.common import SLICE_BYTES, prepare, slices

END = "\n</turn>\n"

_MARK = re.compile(r"<(?=/?turn)")
_ESCAPED = re.compile(r"\\(.)", re.S)
_PLAIN = {"\\": "\\", "l": "<", "n": "\n", "g": ">"}
_TURN = re.compile(r"<turn ([^>]*)>\n(.*?)\n</turn>\n", re.S)


def escape(text: str) -> str:
    return _MARK.sub(r"\\l", text.replace("\\", "\\\\"))


def unescape(text: str) -> str:
    return _ESCAPED.sub(lambda m: _PLAIN[m[1]], text)


def render(role: str, text: str) -> tuple[str, int, int]:
    """A rendered turn, and where its escaped text starts and ends in it."""
    name = escape(role).replace("\n", "\\n").replace(">", "\\g")
    head, body = f"<turn {name}>\n", escape(text)
    return head + body + END, len(head), len(head) + len(body)


def read_turns(rendered: str) -> Iterator[tuple[str, str]]:
    """The role and text of each rendered turn."""
    for turn in _TURN.finditer(rendered):
        yield unescape(turn[1]), unescape(turn[2])


def prefix_targets(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role",
                   text: str = "text", target: str = "assistant") -> DataFrame:
    """Render conversations and mark one example for each turn of the ``target`` role.

    One row for each input row, the rows of a conversation together and in
    order: ``conv_id, position, rendered, start, example, loss_start,
    loss_end``. ``start`` is the turn's place in the rendered conversation,
    in characters. ``example`` numbers the target turns from 0 and is null
    for others; its text is the conversation up to the end of this turn, and
    its loss mask covers ``loss_start`` to ``loss_end`` of ``rendered``.

    Turns are ordered by turn number, ties by role and text, nulls first. A
    null role or text counts as empty, rows with a null conversation form one
    conversation, and repeated rows are repeated turns.
    """
    prepare(turns.sparkSession)
    rows = turns.select(turns[conversation].alias("conv_id"), turns[turn].alias("turn"),
                        F.coalesce(turns[role], F.lit("")).alias("role"),
                        F.coalesce(turns[text], F.lit("")).alias("text"))
    schema = (f"conv_id {turns.schema[conversation].dataType.simpleString()}, position bigint, rendered string, "
              "start bigint, example bigint, loss_start bigint, loss_end bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: object = run  # no conversation has this identifier
        position = start = example = 0
        for batch in slices(batches, "text"):
            out = []
            for conv, who, said in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text"))):
                if conv != now:
                    now, position, start, example = conv, 0, 0, 0
                rendered, a, b = render(who, said)
                trained = who == target
                out.append((position, rendered, start, *((example, a, b) if trained else (None, None, None))))
                position, start, example = position + 1, start + len(rendered), example + trained
            columns = [pa.array(c, t) for c, t in zip(zip(*out), [pa.int64(), pa.string()] + [pa.int64()] * 4)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns],
                                             ["conv_id", "position", "rendered", "start", "example", "loss_start",
                                              "loss_end"])

    return (rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .mapInArrow(run, schema))


def expand_examples(rendered: DataFrame, rest: bool = False) -> DataFrame:
    """Examples in full: ``conv_id, example, text, loss_start, loss_end``, in order.

    ``rendered`` must come straight from :func:`prefix_targets`: its rows are
    read in the order in which they stand. With ``rest``, a conversation that
    doesn't end with a target turn also gives a row with its whole text and no
    example.
    """
    kind = rendered.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "example", "text", "loss_start", "loss_end"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out: list[tuple] = []
        conv, text, ended, size = None, "", True, 0

        def built(key: pa.DataType) -> pa.RecordBatch:
            types = [key, pa.int64(), pa.string(), pa.int64(), pa.int64()]
            batch = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)
            out.clear()
            return batch

        key = None
        for batch in slices(batches, "rendered"):
            key = batch.schema.field("conv_id").type
            for row in batch.to_pylist():
                if row["position"] == 0:
                    if rest and not ended:
                        out.append((conv, None, text, None, None))
                        size += len(text)
                    conv, text = row["conv_id"], ""
                start, text = len(text), text + row["rendered"]
                ended = row["example"] is not None
                if ended:
                    out.append((conv, row["example"], text, start + row["loss_start"], start + row["loss_end"]))
                    size += len(text)
                if size > SLICE_BYTES:
                    yield built(key)
                    size = 0
        if rest and not ended:
            out.append((conv, None, text, None, None))
        if out:
            yield built(key)

    return rendered.mapInArrow(run, f"conv_id {kind}, example bigint, text string, loss_start bigint, loss_end bigint")


def conversation_digests(rendered: DataFrame) -> DataFrame:
    """Read the examples of each conversation back into one row, as a check of what they train on.

    ``rendered`` must come straight from :func:`prefix_targets`.
    ``turns_sha256`` covers role, newline, text, newline of each turn, and
    ``loss_sha256`` all unescaped text under the loss masks.
    ``formatted_chars`` counts the text of all examples, and of turns after
    the last one with their context.
    """
    kind = rendered.schema["conv_id"].dataType.simpleString()
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "n_examples"]
    schema = (f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
              "formatted_chars bigint, n_examples bigint")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, types = [], None

        def flushed() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types)], names)
            done.clear()
            return out

        conv, state, read = None, None, 0
        for batch in slices(batches, "text"):
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(),
                     pa.int64(), pa.int64()]
            for row in batch.to_pylist():
                if state is None or row["conv_id"] != conv:
                    if state:
                        done.append(_closed(conv, state))
                    conv, state, read = row["conv_id"], [0, hashlib.sha256(), 0, hashlib.sha256(), 0, 0], 0
                for role, text in read_turns(row["text"][read:]):  # the turns before are those of the last example
                    state[0] += 1
                    state[1].update(f"{role}\n{text}\n".encode())
                read = len(row["text"])
                state[4] += read
                if row["example"] is not None:
                    trained = unescape(row["text"][row["loss_start"]:row["loss_end"]])
                    state[2] += len(trained)
                    state[3].update(trained.encode())
                    state[5] += 1
            if done:
                yield flushed()
        if state:
            done.append(_closed(conv, state))
            yield flushed()

    return expand_examples(rendered, rest=True).mapInArrow(run, schema)


def _closed(conv: object, state: list) -> tuple:
    turns, all_text, chars, trained, formatted, examples = state
    return conv, turns, all_text.hexdigest(), chars, trained.hexdigest(), formatted, examples
