"""Chat formatting with a grammar round trip.

Each turn is rendered, read again by the template's own parser and compared
with its source. Where the two differ, because a text holds the template's
control strings or what looks like an escaped one, its content is escaped and
tried again until the parser gives back the very same turn.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LEARNT_ROLE = "assistant"

# Control strings open with "<|". Escaping puts one more backslash between the
# two characters, and reading takes one away.
OPENING = re.compile(r"<(\\*)\|")
ESCAPED = re.compile(r"<\\(\\*)\|")
TURN = re.compile(re.escape(START) + r"([^\n]*)\n(.*?)" + re.escape(END) + "\n", re.DOTALL)

FORMATTED_SCHEMA = "conv_id long, place long, formatted string, loss_start int, loss_end int"
READ_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def escaped(text: str) -> str:
    return OPENING.sub(r"<\\\1|", text)


def unescaped(text: str) -> str:
    return ESCAPED.sub(r"<\1|", text)


def escaped_role(role: str) -> str:
    return escaped(role).replace("%", "%25").replace("\n", "%0A")


def unescaped_role(role: str) -> str:
    return unescaped(role.replace("%0A", "\n").replace("%25", "%"))


def parse_turns(formatted: str) -> list[tuple[str, str]] | None:
    """Roles and texts of formatted turns; None if anything else is between them."""
    turns, at = [], 0
    while at < len(formatted):
        if not (m := TURN.match(formatted, at)):
            return None
        turns.append((unescaped_role(m[1]), unescaped(m[2])))
        at = m.end()
    return turns


def render_turn(role: str, text: str) -> tuple[str, int, int]:
    """A formatted turn that reads back as exactly (role, text), and the place of its text in it."""
    for head, body in ((role, text), (role, escaped(text)), (escaped_role(role), escaped(text))):
        formatted = f"{START}{head}\n{body}{END}\n"
        if parse_turns(formatted) == [(role, text)]:
            start = len(START) + len(head) + 1
            return formatted, start, start + len(body)
    raise ValueError("a turn doesn't read back as it was written")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Render conversations turn by turn, with the text that a model learns from marked.

    Needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are
    ignored. Returns one row per turn: conv_id, place (0, 1, ... in the
    conversation), formatted, loss_start and loss_end (the assistant's text
    within formatted, null for other roles). A conversation is its rows'
    formatted texts by place. Turns come by turn number, a missing one first;
    equal numbers by role and text. Null roles and texts are empty. Rows
    without a conv_id form one conversation. Turns stream through their task,
    so a conversation may have any length.
    """

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, place = (), 0
        for batch in batches:
            rows = []
            for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                place = place + 1 if current == (conv_id,) else 0
                current = (conv_id,)
                formatted, start, end = render_turn(role, text)
                rows.append((conv_id, place, formatted, *((start, end) if role == LEARNT_ROLE else (None, None))))
            yield pa.RecordBatch.from_pylist(
                [dict(zip(names, row, strict=True)) for row in rows],
                pa.schema(list(zip(names, (pa.int64(), pa.int64(), pa.string(), pa.int32(), pa.int32()), strict=True))),
            )

    names = [field.split()[0] for field in FORMATTED_SCHEMA.split(", ")]
    blank = F.lit("")
    turns = conversations.select("conv_id", "turn", F.coalesce("role", blank).alias("role"), F.coalesce("text", blank).alias("text"))
    ordered = turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(render, FORMATTED_SCHEMA)


class Reading:
    """Running digests of one conversation that is read back."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.all, self.loss = hashlib.sha256(), hashlib.sha256()

    def add(self, formatted: str, loss_start: int | None, loss_end: int | None) -> None:
        for role, text in parse_turns(formatted):
            self.turns += 1
            self.all.update(f"{role}\n{text}\n".encode())
        if loss_start is not None:
            learnt = unescaped(formatted[loss_start:loss_end])
            self.loss_chars += len(learnt)
            self.loss.update(learnt.encode())
        self.chars += len(formatted)

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.all.hexdigest(), self.loss_chars, self.loss.hexdigest(), self.chars


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back and digest them.

    Returns one row per conversation: conv_id, n_turns, turns_sha256 (role,
    line feed, text, line feed of each turn), loss_chars and loss_sha256 (all
    text under the loss mask, unescaped), formatted_chars.
    """
    names = [field.split()[0] for field in READ_SCHEMA.split(", ")]
    kinds = (pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch_of(done: list[Reading]) -> pa.RecordBatch:
            rows = [r.row() for r in done]
            return pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], kind) for k, kind in enumerate(kinds)], names
            )

        current = None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if current is None or current.conv_id != conv_id:
                    done += [current] if current else []
                    current = Reading(conv_id)
                current.add(*turn)
            yield batch_of(done)
        yield batch_of([current] if current else [])

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.select("conv_id", "formatted", "loss_start", "loss_end").mapInArrow(read, READ_SCHEMA)
