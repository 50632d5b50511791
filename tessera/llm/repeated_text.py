"""Removing text that repeats anywhere earlier in a corpus, by suffix sorting.

A byte goes if a string of ``LENGTH`` bytes around it also starts earlier: in a
document with a smaller id, or further up in the same one.

1. Every string of ``LENGTH`` bytes contains one gram of ``GRAM`` bytes with the
   smallest hash, its anchor. Equal strings have equal anchors at equal places, so
   only surroundings of anchors that occur more than once can hold repeats.
2. Anchors are sorted by gram, by a hash of their whole surroundings, and by place.
   Where the whole surroundings occurred before, they are covered without more ado.
3. What remains are different surroundings of one gram. They are dealt out by gram
   and their suffixes sorted by induction (``induced_sort``); neighbours that share
   ``LENGTH`` bytes are the same string, and all but its first place are covered.
4. A gram with more different surroundings than a block holds, as at the edges of a
   passage that very many documents share, is not sorted in one task. Each string
   with this anchor is dealt out on its own, by a hash, and meets its first place.
5. Covered ranges meet their document again and are cut out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import arrays
from tessera.llm.induced_sort import sorted_suffixes
from tessera.session import ensure_checkpoint_dir

LENGTH, GRAM = 100, 32
REACH = LENGTH - GRAM
BLOCK_BYTES = 4 << 20
#: Different surroundings of one gram that are sorted together; a gram with more is split by string.
MOST_COMPARED = BLOCK_BYTES // (REACH + LENGTH)
#: A place packs a tag of its text above the offset, which tells apart rows that share an id.
TAG_SHIFT = 36
OFFSET = (1 << TAG_SHIFT) - 1


def anchored(data: np.ndarray, offsets: np.ndarray):
    """Start and anchor of each string of ``LENGTH`` bytes inside a row, the hashes of all grams, and the eight bytes from each place on.

    Byte i of ``data`` is at place ``REACH + i``. There must be ``LENGTH`` bytes at least.
    """
    n = len(data)
    padded = np.concatenate([np.zeros(REACH, np.uint8), data, np.zeros(LENGTH + 8, np.uint8)])
    words = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    hashed = words[REACH : REACH + n - GRAM + 1] * arrays.MIX_A
    for k in range(8, GRAM, 8):
        hashed ^= hashed >> np.uint64(31)
        hashed += words[REACH + k : REACH + k + len(hashed)]
        hashed *= arrays.MIX_B
    hashed = arrays.mix(hashed)
    # The leftmost smallest gram of each window, by minima over doubling widths.
    least = (hashed >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashed), dtype=np.uint64)
    width = 1
    while 2 * width <= REACH + 1:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    rest = REACH + 1 - width
    least = np.minimum(least[: len(least) - rest], least[rest:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(at)]
    starts = np.flatnonzero(np.arange(len(at)) + LENGTH <= ends)
    return starts, at[starts], hashed, words


def anchors(data: np.ndarray, offsets: np.ndarray):
    """Row, offset in the row, gram hash and surroundings hash of each anchor."""
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none.astype(np.uint64), none.astype(np.uint64)
    _, at, hashed, words = anchored(data, offsets)
    at = at[np.concatenate([[True], at[1:] != at[:-1]])] if len(at) else at
    row = np.searchsorted(offsets, at, "right") - 1
    before = np.minimum(REACH, at - offsets[row])
    after = np.minimum(LENGTH, offsets[row + 1] - at)
    around = arrays.mix((before * (LENGTH + 1) + after).astype(np.uint64))
    # Whole words from the first byte on; the last one overlaps, so nothing outside counts.
    first, last = REACH + at - before, REACH + at + after - 8
    for k in range(0, REACH + LENGTH, 8):
        around = arrays.mix(around * arrays.MIX_A + words[np.minimum(first + k, last)])
    return row, at - offsets[row], hashed[at], around


def _anchor_rows(source):
    schema = pa.schema([("doc_id", pa.int64()), ("place", pa.int64()), ("gram", pa.int64()), ("around", pa.int64())])
    for batch in arrays.batches(source):
        for rows, data, offsets in arrays.text_pieces(batch):
            row, at, gram, around = anchors(data, offsets)
            ids = rows.column("doc_id").to_numpy()[row]
            places = (rows.column("tag").to_numpy()[row] << TAG_SHIFT) | at
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(places), pa.array(gram.view(np.int64)), pa.array(around.view(np.int64))], schema=schema)


def _sort_out(source, most: int):
    """From anchors in order, tell repeated surroundings from those to be compared.

    A gram with more than ``most`` to be compared also gets a row that is neither.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("place", pa.int64()), ("gram", pa.int64()), ("repeated", pa.bool_())])
    held = np.zeros((4, 0), np.int64)  # the last row, and whether it still waits for company of its gram
    waits = False
    last_gram, last_count = 0, 0
    for batch in arrays.batches(source):
        rows = np.concatenate([held, np.stack([batch.column(c).to_numpy() for c in ("gram", "around", "doc_id", "place")])], axis=1)
        gram, around, ids, places = rows
        same_gram = np.append(False, gram[1:] == gram[:-1])
        same_around = same_gram & np.append(False, around[1:] == around[:-1])
        itself = same_around & np.append(False, (ids[1:] == ids[:-1]) & (places[1:] == places[:-1]))
        repeated = same_around & ~itself
        # A gram's first row is compared once another kind of surroundings turns up.
        other = same_gram & ~same_around
        leads = np.flatnonzero(~same_gram)
        compared = other.copy()
        run = np.cumsum(~same_gram) - 1
        with_others = np.bincount(run[other], minlength=len(leads)) > 0
        compared[leads] = with_others
        if held.shape[1]:
            repeated[0] = False
            compared[0] = waits and with_others[0]
        lead_waits = ~with_others[-1] and (waits if held.shape[1] and len(leads) == 1 else True)
        # The lead of an unfinished run must stay at hand until company comes.
        keep = leads[-1] if lead_waits else rows.shape[1] - 1
        tail = rows[:, -1:]
        if lead_waits and keep != rows.shape[1] - 1:
            lead = rows[:, keep : keep + 1]
            # Its copies so far have the same surroundings, so the lead stands for them all.
            tail = lead
        held, waits = tail.copy(), bool(lead_waits)
        for chosen, kind in ((repeated, True), (compared, False)):
            if chosen.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[chosen]), pa.array(places[chosen]), pa.array(gram[chosen]), pa.array(np.full(int(chosen.sum()), kind))], schema=schema)
        if compared.any():
            grams, counts = np.unique(gram[compared], return_counts=True)
            earlier = np.where(grams == last_gram, last_count, 0)
            counts += earlier
            crowded = grams[(earlier <= most) & (counts > most)]
            last_gram, last_count = grams[-1], counts[-1]
            if len(crowded):
                yield pa.RecordBatch.from_arrays([pa.nulls(len(crowded), pa.int64()), pa.nulls(len(crowded), pa.int64()), pa.array(crowded), pa.nulls(len(crowded), pa.bool_())], schema=schema)


def _strings(source, grams: np.ndarray):
    """Each string of ``LENGTH`` bytes whose anchor is one of the sorted ``grams``, as a hash."""
    schema = pa.schema([("gram", pa.int64()), ("string", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64())])
    for batch in arrays.batches(source):
        for rows, data, offsets in arrays.text_pieces(batch):
            if len(data) < LENGTH:
                continue
            starts, at, hashed, words = anchored(data, offsets)
            gram = hashed[at].view(np.int64)
            chosen = np.flatnonzero(grams[np.minimum(np.searchsorted(grams, gram), len(grams) - 1)] == gram)
            starts, at, gram = starts[chosen], at[chosen], gram[chosen]
            string = arrays.mix((at - starts).astype(np.uint64))
            for k in range(0, LENGTH, 8):
                string = arrays.mix(string * arrays.MIX_A + words[REACH + starts + min(k, LENGTH - 8)])
            row = np.searchsorted(offsets, starts, "right") - 1
            places = (rows.column("tag").to_numpy()[row] << TAG_SHIFT) | (starts - offsets[row])
            yield pa.RecordBatch.from_arrays([pa.array(gram), pa.array(string.view(np.int64)), pa.array(rows.column("doc_id").to_numpy()[row]), pa.array(places)], schema=schema)


def _surroundings(source):
    """The bytes around each anchor that is to be compared."""
    schema = pa.schema([("gram", pa.int64()), ("doc_id", pa.int64()), ("place", pa.int64()), ("text", pa.binary())])
    for batch in arrays.batches(source):
        for rows, data, offsets in arrays.text_pieces(batch):
            spots = rows.column("spots")
            row = np.repeat(np.arange(rows.num_rows), spots.value_lengths().to_numpy(zero_copy_only=False))
            places, grams = (spots.flatten().field(i).to_numpy() for i in (0, 1))
            at = (places & OFFSET) + offsets[row]
            starts, ends = np.maximum(at - REACH, offsets[row]), np.minimum(at + LENGTH, offsets[row + 1])
            sizes = ends - starts
            bytes_ = data[np.arange(int(sizes.sum())) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)]
            yield pa.RecordBatch.from_arrays([pa.array(grams), pa.array(rows.column("doc_id").to_numpy()[row]), pa.array(places - at + starts), arrays.binary_array(bytes_, np.cumsum(sizes))], schema=schema)


def repeats(text: np.ndarray, ends: np.ndarray, ids: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ranges, as id, first place and end, that are covered by strings with an earlier place.

    ``text`` holds pieces of documents end to end; piece i starts at ``places[i]`` of ``ids[i]``.
    """
    starts, classes, n_classes, open_ = [], [], 0, None
    for at, common in sorted_suffixes(text, LENGTH):
        same = common >= LENGTH
        label = n_classes + np.cumsum(~same)
        n_classes = int(label[-1])
        member = same.copy()
        member[:-1] |= same[1:]
        if same[0] and open_ is not None:
            starts.append(open_[:1])
            classes.append(label[:1])
        open_ = None if member[-1] else at[-1:]
        starts.append(at[member])
        classes.append(label[member])
    at, label = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (starts, classes))
    piece = np.searchsorted(ends, at, "right")
    whole = at + LENGTH <= ends[piece]
    at, label, piece = at[whole], label[whole], piece[whole]
    ids, places = ids[piece], places[piece] + at - np.append(0, ends)[piece]
    order = np.lexsort([places, ids, label])
    ids, places, label = ids[order], places[order], label[order]
    lead = np.append(True, label[1:] != label[:-1])[: len(label)]
    lead = np.maximum.accumulate(np.where(lead, np.arange(len(label)), 0))
    later = (ids != ids[lead]) | (places != places[lead])
    ids, places = ids[later], places[later]
    order = np.lexsort([places, ids])
    ids, places = ids[order], places[order]
    fresh = np.append(True, (ids[1:] != ids[:-1]) | (places[1:] > places[:-1] + LENGTH))[: len(ids)]
    last = np.append(np.flatnonzero(fresh)[1:], len(ids)) - 1 if len(ids) else np.zeros(0, np.int64)
    return ids[fresh], places[fresh], places[last] + LENGTH


def _compare(source):
    """Sort the suffixes of surroundings, in blocks that hold whole grams."""
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("stop", pa.int64())])

    def block(parts):
        table = pa.Table.from_batches(parts).combine_chunks().to_batches()[0]
        _, text, offsets = next(arrays.text_pieces(table, piece_bytes=1 << 62))
        ids, starts, stops = repeats(text, offsets[1:], table.column("doc_id").to_numpy(), table.column("place").to_numpy())
        return pa.RecordBatch.from_arrays([pa.array(ids), pa.array(starts), pa.array(stops)], schema=schema)

    parts, size = [], 0
    for batch in arrays.batches(source):
        grams = batch.column("gram").to_numpy()
        if size >= BLOCK_BYTES and (parts[-1].column("gram")[-1].as_py() != grams[0] or grams[0] != grams[-1]):
            cut = int(np.argmax(grams != parts[-1].column("gram")[-1].as_py()))
            yield block([*parts, batch.slice(0, cut)])
            parts, size, batch = [], 0, batch.slice(cut)
        parts.append(batch)
        size += batch.nbytes
    if parts:
        yield block(parts)


def _cut(source):
    schema = pa.schema([("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())])
    for batch in arrays.batches(source):
        for rows, data, offsets in arrays.text_pieces(batch):
            ranges = rows.column("ranges")
            row = np.repeat(np.arange(rows.num_rows), ranges.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            starts, stops = ((ranges.flatten().field(i).to_numpy() & OFFSET) + offsets[row] for i in (0, 1))
            stops = np.minimum(stops, offsets[row + 1])
            change = np.bincount(starts, minlength=len(data) + 1) - np.bincount(stops, minlength=len(data) + 1)
            gone = np.cumsum(change)[:-1] > 0
            begins = gone & ~np.append(False, gone[:-1])[: len(gone)]
            inner = offsets[:-1][offsets[:-1] < len(data)]
            begins[inner] = gone[inner]
            removed, spans = (np.diff(np.append(0, np.cumsum(mask))[offsets]) for mask in (gone, begins))
            sizes = np.diff(offsets)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(sizes), pa.array(removed), pa.array(spans), arrays.binary_array(data[~gone], np.cumsum(sizes - removed))], schema=schema)


def _later_strings(texts: DataFrame, grams: list[int]) -> DataFrame:
    """Ranges of the strings anchored at ``grams`` that have an earlier place."""
    own = np.sort(np.array(grams, np.int64))
    strings = texts.select("doc_id", "text", "tag").mapInArrow(lambda source: _strings(source, own), "gram long, string long, doc_id long, start long")
    place = F.struct("doc_id", "start")
    first = strings.groupBy("gram", "string").agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last").drop("last")
    return strings.join(first, ["gram", "string"]).where(place != F.col("first")).select("doc_id", "start", (F.col("start") + LENGTH).alias("stop"))


def _with_ranges(texts: DataFrame, most: int = MOST_COMPARED) -> DataFrame:
    """Add ``tag`` and the covered ``ranges`` to rows with ``doc_id`` and ``text``, neither of them null."""
    ensure_checkpoint_dir(texts.sparkSession)
    arrays.bound_batches(texts.sparkSession)
    texts = texts.withColumn("tag", F.xxhash64("text").bitwiseAND(0x3FFFFFF))
    marks = (
        texts.select("doc_id", "text", "tag").mapInArrow(_anchor_rows, "doc_id long, place long, gram long, around long")
        .repartition("gram")
        .sortWithinPartitions("gram", "around", "doc_id", "place")
        .mapInArrow(lambda source: _sort_out(source, most), "doc_id long, place long, gram long, repeated boolean")
        .checkpoint()
    )
    tag = F.shiftright("place", TAG_SHIFT).alias("tag")
    dealt = texts.repartition("doc_id", "tag")
    crowded = marks.where("repeated is null").select("gram")
    grams = [r.gram for r in crowded.collect()]
    few = marks.where("not repeated")
    if grams:
        few = few.join(F.broadcast(crowded), "gram", "left_anti")
    spots = few.groupBy("doc_id", tag).agg(F.collect_list(F.struct("place", "gram")).alias("spots"))
    compared = (
        dealt.join(spots, ["doc_id", "tag"])
        .select("doc_id", "text", "spots")
        .mapInArrow(_surroundings, "gram long, doc_id long, place long, text binary")
        .repartition("gram")
        .sortWithinPartitions("gram")
        .mapInArrow(_compare, "doc_id long, start long, stop long")
    )
    if grams:
        compared = compared.union(_later_strings(texts, grams))
    offset = F.col("place").bitwiseAND(OFFSET)
    whole = marks.where("repeated").select("doc_id", (F.col("place") - F.least(offset, F.lit(REACH))).alias("start"), (F.col("place") + LENGTH).alias("stop"))
    ranges = whole.union(compared).groupBy("doc_id", F.shiftright("start", TAG_SHIFT).alias("tag")).agg(F.collect_list(F.struct("start", "stop")).alias("ranges"))
    return dealt.join(ranges, ["doc_id", "tag"], "left")


LAST = (1 << 63) - 1


def remove_repeats(docs: DataFrame, most: int = MOST_COMPARED) -> DataFrame:
    """Cut out every byte covered by a string of 100 bytes that also starts earlier.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns per
    input row ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs) and
    ``kept`` (the remaining bytes, which may end inside a character). A null text is
    empty. Repeated rows count as one document and get the same result; rows that
    share an id but not the text are ordered by a hash of the text; rows without an
    id come last in the order. A gram with more than ``most`` different surroundings
    is split by string, which changes the work of a task but not the result.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        _with_ranges(texts, most)
        .mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
        .withColumn("doc_id", F.when(F.col("doc_id") != LAST, F.col("doc_id")))
    )


def cut_repeats(docs: DataFrame) -> DataFrame:
    """The documents, with all their columns, without repeated text.

    Follows ``remove_repeats``; a character that a cut went through goes as a whole.
    Documents that lose everything but white space are left out, while those that
    lose nothing stay as they are, null and empty ones included.
    """
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.struct(*docs.columns).alias("row"))

    def cut(source):
        for batch in arrays.batches(source):
            row = batch.column("row")
            own, done = [row.field(i) for i in range(row.type.num_fields)], pa.Table.from_batches(_cut([batch]))
            removed = done.column("n_removed").to_pylist()
            kept = [k.decode("utf-8", "ignore") if n else t for k, n, t in zip(done.column("kept").to_pylist(), removed, own[place].to_pylist(), strict=True)]
            own[place] = pa.array(kept, own[place].type)
            stays = pa.array([not n or bool(k.strip()) for n, k in zip(removed, kept, strict=True)])
            yield pa.RecordBatch.from_arrays(own, names).filter(stays)

    names, place = docs.columns, docs.columns.index("text")
    return _with_ranges(texts).select("doc_id", "text", "ranges", "row").mapInArrow(cut, docs.schema)


def repeated_text_report(spark, root: str) -> DataFrame:
    """What is left of each document once earlier text is cut out, as sizes and a digest."""
    left = remove_repeats(spark.read.parquet(f"{root}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
