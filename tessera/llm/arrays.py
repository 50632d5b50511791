"""Vectorised views of text columns inside Arrow batches.

Tasks read a whole column as one byte array with row offsets, so hashing words
or byte windows takes a few numpy passes and creates no Python string per word.
Batches are handled in pieces of a few megabytes: memory in a task does not
depend on how many rows a batch has, only on its longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

PIECE_BYTES = 2 << 20
BATCH_BYTES = "4MB"
# Odd multipliers of well-known 64-bit mixers.
MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xBF58476D1CE4E5B9)


def bound_batches(spark: SparkSession) -> None:
    """Hand rows to Python in batches of a few megabytes, however long their texts are."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def text_pieces(batch: pa.RecordBatch, column: str = "text", piece_bytes: int = PIECE_BYTES):
    """Yield ``(rows, data, offsets)``: a slice of the batch, its bytes, and row offsets.

    A null text reads as empty. ``data`` is the UTF-8 of all rows end to end.
    """
    values = batch.column(batch.schema.get_field_index(column)).cast(pa.large_binary())
    if values.null_count:
        values = values.fill_null(b"")
    if not len(values):
        return
    offsets = np.frombuffer(values.buffers()[1], np.int64)[values.offset : values.offset + len(values) + 1]
    buffer = values.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(values):
        last = int(np.searchsorted(offsets, offsets[first] + piece_bytes, "right")) - 1
        last = min(max(last, first + 1), len(values))
        yield batch.slice(first, last - first), data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(32))) * MIX_B
    return values ^ (values >> np.uint64(29))


def word_hashes(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray, fold: np.ndarray):
    """Hash each word of each row.

    ``separator`` marks, by byte value, what divides words; ``fold`` maps bytes
    (lower-casing). Returns the hashes, word starts and ends in ``data``, and
    the index of the first word of each row (with the total at the end).
    """
    inside = np.zeros(len(data) + 2, np.int8)
    inside[1:-1] = ~separator[data]
    step = np.diff(inside)
    starts, ends = np.flatnonzero(step == 1), np.flatnonzero(step == -1)
    # A row border inside a run of letters divides it into two words.
    borders = np.unique(offsets[1:-1])
    borders = borders[(borders > 0) & (borders < len(data))]
    borders = borders[(inside[borders] == 1) & (inside[borders + 1] == 1)]
    if len(borders):
        starts, ends = np.sort(np.concatenate([starts, borders])), np.sort(np.concatenate([ends, borders]))
    first = np.searchsorted(starts, offsets)
    if not len(starts):
        return np.zeros(0, np.uint64), starts, ends, first
    lengths = ends - starts
    power = np.cumprod(np.full(int(lengths.max()), MIX_A, np.uint64))
    within = np.arange(int(lengths.sum())) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    letters = fold[data[within + np.repeat(starts, lengths)]].astype(np.uint64) + np.uint64(1)
    sums = np.add.reduceat(letters * power[within], np.cumsum(lengths) - lengths)
    return mix(sums + lengths.astype(np.uint64)), starts, ends, first


def byte_set(members: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


def ascii_lower() -> np.ndarray:
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def record_batch(schema: pa.Schema, **columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in schema], schema=schema)


def binary_array(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """A binary column whose row i is the bytes of ``data`` up to ``ends[i]`` from the last end."""
    offsets = np.concatenate([[0], ends]).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(ends), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def release_unused() -> None:
    """Hand memory that Arrow keeps for later back to the system.

    A Python worker outlives its tasks, so what one task leaves behind would count
    against the executor while the next ones run.
    """
    pa.default_memory_pool().release_unused()


def batches(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The non-empty batches of a task; memory unused before and after them is released."""
    release_unused()
    yield from (b for b in source if b.num_rows)
    release_unused()
