"""Formatting conversations as training text that reads back exactly.

A turn is written as ``### Role: text </turn>`` and a line break. After writing, a
deterministic parser reads the turn back. If role or text differ from the source,
control strings in the text get a backslash (those that have some, one more) and the
turn is written and read again, until both are identical. A turn is a row, so a
conversation may have any number of them.
"""

from __future__ import annotations

import hashlib
import re
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame

from tessera.llm import arrays

END = " </turn>\n"
NAMES = {"user": "User", "assistant": "Assistant", "system": "System"}
ROLES = {name: role for role, name in NAMES.items()}
HEADER = re.compile(r"### ([^\s:]*): ")
CONTROL = re.compile(r"(\\*)(###|</turn>)")
TRAINED = "assistant"


def escape(text: str) -> str:
    return CONTROL.sub(r"\\\1\2", text)


def unescape(text: str) -> str:
    return re.sub(r"\\(\\*)(###|</turn>)", r"\1\2", text)


def write_turn(role: str, body: str) -> tuple[str, int]:
    """The written turn, and where its body starts."""
    head = f"### {NAMES.get(role) or '@' + quote(role, safe='')}: "
    return head + body + END, len(head)


def read_turns(written: str) -> list[tuple[str, str, int, int]] | None:
    """Role, text and body range of each turn; None if the text breaks the grammar."""
    turns, at = [], 0
    while at < len(written):
        head = HEADER.match(written, at)
        if not head:
            return None
        mark = next((m for m in CONTROL.finditer(written, head.end()) if not m[1]), None)
        if not mark or not written.startswith(END, mark.start() - 1) or mark.start() <= head.end():
            return None
        stop = mark.start() - 1
        role = ROLES.get(head[1]) or unquote(head[1].removeprefix("@"))
        turns.append((role, unescape(written[head.end() : stop]), head.end(), stop))
        at = stop + len(END)
    return turns


def format_turn(role: str, text: str) -> tuple[str, int, int]:
    """The written turn and the range of its body, escaped until it reads back as the source."""
    body = text
    while True:
        written, start = write_turn(role, body)
        back = read_turns(written)
        if back and len(back) == 1 and back[0][:2] == (role, text):
            return written, start, start + len(body)
        body = escape(body)


FORMATTED = "conv_id long, place long, formatted string, loss_start long, loss_stop long"


def _format(source):
    schema = pa.schema([("conv_id", pa.int64()), ("place", pa.int64()), ("formatted", pa.string()), ("loss_start", pa.int64()), ("loss_stop", pa.int64())])
    conversation, place, length = object(), 0, 0
    for batch in arrays.batches(source):
        rows = []
        for conv_id, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")), strict=True):
            if conv_id != conversation:
                conversation, place, length = conv_id, 0, 0
            written, start, stop = format_turn(role or "", text or "")
            loss = (length + start, length + stop) if role == TRAINED else (None, None)
            rows.append((conv_id, place, written, *loss))
            place, length = place + 1, length + len(written)
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def format_conversations(turns: DataFrame) -> DataFrame:
    """Write ``conv_id``, ``turn``, ``role`` and ``text`` as training text, a row per turn.

    ``formatted`` of a conversation's rows in order of ``place`` is its whole text;
    ``loss_start`` and ``loss_stop`` mark, in characters of that whole, what an
    assistant said. Turns with equal or null numbers are ordered by role and text,
    nulls first, and all are kept. Null roles and texts are empty. Turns without a
    conversation form one of their own.
    """
    ordered = turns.selectExpr("cast(conv_id as long) conv_id", "turn", "role", "text").repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(_format, FORMATTED)


def _read_back(source):
    schema = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()), ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])
    state = None

    def row():
        conv_id, n, turns, loss_chars, loss, length = state
        return pa.RecordBatch.from_arrays([pa.array([x], f.type) for x, f in zip((conv_id, n, turns.hexdigest(), loss_chars, loss.hexdigest(), length), schema, strict=True)], schema=schema)

    for batch in arrays.batches(source):
        done = []
        for conv_id, written, start, stop in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "formatted", "loss_start", "loss_stop")), strict=True):
            if state is None or state[0] != conv_id:
                if state:
                    done.append(row())
                state = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, _, _ in read_turns(written):
                state[1] += 1
                state[2].update(f"{role}\n{text}\n".encode())
            if start is not None:
                learned = unescape(written[start - state[5] : stop - state[5]])
                state[3] += len(learned)
                state[4].update(learned.encode())
            state[5] += len(written)
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
    if state:
        yield row()


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Parse formatted conversations: number and digest of turns, and of the text under the loss mask."""
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(_read_back, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
