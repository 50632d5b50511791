"""How the tokens of two tokenizers cover the same text.

Tokenizer A is byte-level, tokenizer B a SentencePiece model; both cut the same bytes.
Where tokens of both end together, a group ends. Two tokens are linked if their byte
ranges overlap. Most groups are one token of A and one of B with the same bytes, and a
table made from the vocabularies names that B id for each A id. So these links are
counted in one vector as long as the vocabulary, and only the pairs of the other groups
are shuffled to be counted over the corpus.

1. Tasks take texts in slices of a few megabytes. Both tokenizers always cut before a
   single space between words, so the parts between them are aligned once each. A slice
   keeps its texts as numbers of parts, and for each link of a part its A id if it is
   such a regular one, else the number of its pair in the slice.
2. Vectors are summed, and pairs are counted: one row for each pair and slice.
3. The corpus-wide counts return to the slices, which sum them up by document.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from dataclasses import dataclass
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tessera.llm import arrays
from tessera.llm.words import BYTE_LETTERS, TextEncoder, tokenizer_file
from tessera.session import materialize

SLICE_BYTES = 8 << 20
#: Parts that are encoded at once.
TOGETHER = 500
WORD_SPACE, OTHER_SPACE = re.compile(r"(?<=\S) (?=\S)"), re.compile(r"(?<!\S) | (?!\S)")
# Signs that normalizers like to change.
PROBE = " a  b\tﬁ Ａ½ "


class TokenizerPair:
    """Both tokenizers, the bytes of their tokens, and the B id with the same bytes for each A id (or -1)."""

    def __init__(self, a: str, b: str):
        self.encoder, self.pieces = TextEncoder(a), SentencePieceProcessor(model_file=b)
        letters = {letter: byte for byte, letter in BYTE_LETTERS.items()}
        size = max((vocabulary := Tokenizer.from_file(a).get_vocab()).values()) + 1
        a_bytes = [b""] * size
        for token, i in vocabulary.items():
            a_bytes[i] = bytes(letters[c] for c in token)
        self.b_bytes = [self._piece(i) for i in range(self.pieces.get_piece_size())]
        self.a_sizes, self.b_sizes = (np.array([len(x) for x in table]) for table in (a_bytes, self.b_bytes))
        # Of pieces with the same bytes, a written one is used before a bare byte.
        places = {x: i for i, x in enumerate(self.b_bytes) if self.pieces.is_byte(i)} | {x: i for i, x in enumerate(self.b_bytes) if not self.pieces.is_byte(i)}
        self.same = np.array([places.get(x, -1) for x in a_bytes])
        self.cuts = self.pieces.normalize(PROBE) == "▁" + PROBE.replace(" ", "▁") and not any("▁" in self.pieces.id_to_piece(i).lstrip("▁") for i in range(len(self.b_bytes)))
        self.labels = [b"%d%s" % (i, end) for table, ends in ((a_bytes, b",|"), (self.b_bytes, b",;")) for end in (ends[:1], ends[1:]) for i in range(len(table))]

    def _piece(self, i: int) -> bytes:
        piece = self.pieces.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.pieces.is_byte(i) else piece.replace("▁", " ").encode()

    def parts(self, text: str) -> list[str]:
        """Cut a text at single spaces between words, or leave it whole if pieces may reach across them."""
        if not self.cuts:
            return [text]
        return WORD_SPACE.split(text) if OTHER_SPACE.search(text) else text.split(" ")

    def encode(self, part: str) -> tuple[np.ndarray, np.ndarray, int]:
        """Ids of both tokenizers for a space and the part, and their bytes; none if one of them changes the bytes."""
        a, b = np.frombuffer(self.encoder.encode_plain(" " + part), "<u4"), self.pieces.encode_as_numpy(part)
        data = b" " + part.encode()
        if int(self.a_sizes[a].sum()) != len(data) or b"".join(map(self.b_bytes.__getitem__, b.tolist())) != data:
            return a[:0], b[:0], 0
        return a, b, len(data)

    def encode_parts(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of both tokenizers for parts end to end, and the bytes that each part has tokens for."""
        found, first = [], 0
        outer = [k for k, part in enumerate(parts) if part != part.strip()] if self.cuts else range(len(parts))
        for stop in [*outer, len(parts)]:
            for k in range(first, stop, TOGETHER):
                some = parts[k : min(k + TOGETHER, stop)]
                a, b, size = self.encode(" ".join(some))
                found += [(a, b, [len(x.encode()) + 1 for x in some])] if size else [(x, y, [n]) for x, y, n in map(self.encode, some)]
            if stop < len(parts):
                a, b, size = self.encode(parts[stop])
                found.append((a, b, [size]))
            first = stop + 1
        return tuple(np.concatenate([np.zeros(0, np.int64), *x]) for x in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


@lru_cache(maxsize=1)
def tokenizer_pair(a: str, b: str) -> TokenizerPair:
    """The worker's pair of tokenizers."""
    return TokenizerPair(a, b)


@dataclass
class Links:
    """The groups and links of some parts of texts, end to end. Per part: how many tokens, groups and links it has."""

    n_a: np.ndarray
    n_b: np.ndarray
    n_groups: np.ndarray
    n_links: np.ndarray
    a: np.ndarray
    b: np.ndarray
    regular: np.ndarray
    written: list[bytes]


def link_tokens(pair: TokenizerPair, parts: list[str]) -> Links:
    """Cut the tokens of parts into groups and link those that overlap.

    ``written`` has each part's groups as ``a1,a2|b1;a3|b2``: ids in order.
    """
    a, b, sizes = pair.encode_parts(parts)
    a_ends, b_ends, last = np.cumsum(pair.a_sizes[a]), np.cumsum(pair.b_sizes[b]), np.cumsum(sizes)
    n_a, n_b = (np.diff(np.searchsorted(ends, last, "right"), prepend=0) for ends in (a_ends, b_ends))
    flags = np.zeros(int(a_ends[-1]) + 1 if len(a) else 1, np.int8)
    flags[a_ends] |= 1
    flags[b_ends] |= 2
    # Between two neighbouring ends lies one link: the tokens of A and B that cover this stretch.
    ends = np.flatnonzero(flags)
    kinds = flags[ends]
    a_end, b_end, both = (kinds & 1) > 0, (kinds & 2) > 0, kinds == 3
    link_a, link_b, group = a[np.cumsum(a_end) - a_end], b[np.cumsum(b_end) - b_end], np.cumsum(both) - both
    single = both & np.concatenate([[True], both[:-1]])[: len(both)]
    # Tokens in the order in which groups are written. The last one of a group's side has its own label.
    a_group, b_group, n_groups = group[a_end], group[b_end], int(both.sum())
    a_before, b_before = (np.concatenate([[0], np.cumsum(np.bincount(g, minlength=n_groups))]) for g in (a_group, b_group))
    a_place, b_place = np.arange(len(a)), np.arange(len(b))
    order = np.zeros(len(a) + len(b), np.int64)
    order[a_place + b_before[a_group]] = a + len(pair.a_sizes) * (a_place + 1 == a_before[a_group + 1])
    order[b_place + a_before[b_group + 1]] = b + 2 * len(pair.a_sizes) + len(pair.b_sizes) * (b_place + 1 == b_before[b_group + 1])
    stops = np.cumsum(n_a + n_b)
    written = [b"".join(map(pair.labels.__getitem__, order[stop - n : stop].tolist()))[:-1] for n, stop in zip((n_a + n_b).tolist(), stops.tolist(), strict=True)]
    # The last token of each part closes its links and groups.
    links = np.searchsorted(ends, last, "right")
    groups = np.concatenate([[0], np.cumsum(both)])[links]
    return Links(n_a, n_b, np.diff(groups, prepend=0), np.diff(links, prepend=0), link_a, link_b, single & (pair.same[link_a] == link_b), written)


class Texts:
    """Some texts as numbers of their distinct parts, which are aligned once each."""

    def __init__(self, pair: TokenizerPair, texts: list[str | None]):
        numbers: defaultdict[str, int] = defaultdict(count().__next__)
        own = [np.fromiter(map(numbers.__getitem__, pair.parts(text) if text else []), np.int64) for text in texts]
        self.links = link_tokens(pair, list(numbers))
        # A text with a part that has no tokens has none either.
        own = [x if self.links.n_a[x].all() else x[:0] for x in own]
        self.written = [b";".join(map(self.links.written.__getitem__, x.tolist())) for x in own]
        self.sizes, self.parts = np.array([len(x) for x in own], np.int64), np.concatenate([np.zeros(0, np.int64), *own])

    def sums(self, figures: np.ndarray) -> np.ndarray:
        """Sum a figure of the parts over each text."""
        return sum_rows(figures[self.parts], self.sizes)


def sum_rows(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sums of consecutive rows of the given sizes."""
    return np.diff(np.concatenate([[0], np.cumsum(values)])[np.cumsum(sizes)], prepend=0)


NUMBERS = ("n_a", "n_b", "n_groups", "n_links")
PACKED = ("parts", "codes", "part_links", "regular", "pairs")
SLICE = pa.schema(
    [("slice", pa.int64()), ("doc_ids", pa.list_(pa.int64())), *((name, pa.list_(pa.int64())) for name in (*NUMBERS, "n_parts")), ("digests", pa.list_(pa.string()))]
    + [(name, pa.binary()) for name in PACKED]
)
SLICE_ROW = ", ".join(["slice long, doc_ids array<long>", *(f"{name} array<long>" for name in (*NUMBERS, "n_parts")), "digests array<string>", *(f"{name} binary" for name in PACKED)])


def _pack(values: np.ndarray) -> bytes:
    """Integers as bytes, those of equal weight next to each other, compressed."""
    planes = np.ascontiguousarray(values.reshape(-1, 1).view(np.uint8).T).tobytes()
    return len(planes).to_bytes(8, "little") + pa.compress(planes, "zstd", asbytes=True)


def _unpack(packed: pa.Scalar, kind: str) -> np.ndarray:
    data = packed.as_buffer()
    planes = np.frombuffer(pa.decompress(data[8:], int.from_bytes(data[:8].to_pybytes(), "little"), "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _slices(a: str, b: str, slice_bytes: int):
    def run(source):
        pair, number, docs, texts, held = tokenizer_pair(a, b), TaskContext.get().partitionId() << 32, [], [], 0

        def row():
            own = Texts(pair, texts)
            links, size = own.links, len(pair.same)
            times = np.repeat(np.bincount(own.parts, minlength=len(links.n_links)), links.n_links)
            odd = ~links.regular & (times > 0)
            names, numbers = np.unique(links.a[odd] * len(pair.b_sizes) + links.b[odd], return_inverse=True)
            codes = links.a.astype(np.uint32)
            codes[odd] = size + numbers
            regular = np.bincount(links.a[links.regular], times[links.regular], minlength=size)
            counts = np.bincount(numbers, times[odd], minlength=len(names))
            digests = [hashlib.sha256(x).hexdigest() if x else "" for x in own.written]
            packed = [own.parts.astype(np.uint32), codes, links.n_links.astype(np.uint32), regular.astype(np.uint32), np.concatenate([names, counts.astype(np.int64)])]
            columns = [number, docs, *(own.sums(getattr(links, name)) for name in NUMBERS), own.sizes, digests, *map(_pack, packed)]
            return pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(columns, SLICE, strict=True)], schema=SLICE)

        for batch in arrays.batches(source):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                docs.append(doc_id)
                texts.append(text.as_py())
                held += len(texts[-1] or "") + 50
                if held >= slice_bytes:
                    yield row()
                    number, docs, texts, held = number + 1, [], [], 0
        if docs:
            yield row()

    return run


def _regular_pairs(a: str, b: str):
    """Sum the vectors of a task's slices: a row for each A id that occurs in a regular link."""

    def run(source):
        total, pair = 0, None
        for batch in arrays.batches(source):
            pair = pair or tokenizer_pair(a, b)
            total = total + sum(_unpack(x, "<u4").astype(np.int64) for x in batch.column("regular"))
        if pair:
            used = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (used, pair.same[used], total[used])], ["a_id", "b_id", "n"])

    return run


def _other_pairs(n_b_ids: int):
    def run(source):
        for batch in arrays.batches(source):
            for number, packed in zip(batch.column("slice").to_pylist(), batch.column("pairs"), strict=True):
                names, counts = _unpack(packed, "<i8").reshape(2, -1)
                for k in range(0, len(names), 100_000):
                    own = names[k : k + 100_000]
                    places = np.arange(k, k + len(own), dtype=np.int32)
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in (np.full(len(own), number), places, own // n_b_ids, own % n_b_ids, counts[k : k + len(own)])], ["slice", "number", "a_id", "b_id", "n"])

    return run


def _sum_up(n_ids: int, regular: tuple[np.ndarray, np.ndarray]):
    """Add the corpus-wide counts of each document's links."""
    schema = pa.schema([(name, pa.int64()) for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")] + [("groups_sha256", pa.string())])

    def run(slices: pa.Table, pairs: pa.Table) -> pa.Table:
        found = []
        for row in slices.to_batches():
            size = n_ids + pairs.num_rows
            counts, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
            counts[:n_ids], best[:n_ids] = regular
            places = n_ids + pairs.column("number").to_numpy()
            counts[places], best[places] = pairs.column("total").to_numpy(), pairs.column("best").to_numpy()
            for k in range(row.num_rows):
                parts, codes, part_links = (_unpack(row.column(name)[k], "<u4") for name in ("parts", "codes", "part_links"))
                docs, digests, n_parts, *numbers = (row.column(name)[k].values for name in ("doc_ids", "digests", "n_parts", *NUMBERS))
                sums = [pa.array(sum_rows(sum_rows(table[codes], part_links)[parts], n_parts.to_numpy())) for table in (best, counts)]
                found.append(pa.RecordBatch.from_arrays([docs, *numbers, *sums, digests], schema=schema))
        return pa.Table.from_batches(found, schema)

    return run


class TokenAlignment:
    """The links between the tokens of two tokenizers over a table of texts.

    ``a`` is the file of a byte-level tokenizer, ``b`` a SentencePiece model. Special
    tokens are not added, and their strings in texts are ordinary text. A text that is
    null or empty, or that one of the tokenizers does not keep byte for byte, has no
    tokens. Repeated rows count as often as they occur; rows without an id do as well.
    """

    def __init__(self, docs: DataFrame, a: str, b: str, slice_bytes: int = SLICE_BYTES):
        self.pair, spark = tokenizer_pair(a, b), docs.sparkSession
        texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        self.slices = materialize(texts.mapInArrow(_slices(a, b, slice_bytes), SLICE_ROW))
        self.others = self.slices.select("slice", "pairs").mapInArrow(_other_pairs(len(self.pair.b_sizes)), "slice long, number int, a_id long, b_id long, n long")
        regular = self.slices.select("regular").mapInArrow(_regular_pairs(a, b), "a_id long, b_id long, n long")
        counts = self.others.select("a_id", "b_id", "n").union(regular).groupBy("a_id", "b_id").agg(F.sum("n").alias("total"))
        counts = materialize(counts)
        # One row for each id of B at most.
        highest = counts.groupBy("b_id").agg(F.max("total").alias("highest"))
        #: Every pair of linked ids: ``a_id``, ``b_id``, ``total`` links, and whether no A id is linked to the B id more often.
        self.pairs = counts.join(F.broadcast(highest), "b_id").select("a_id", "b_id", "total", (F.col("total") == F.col("highest")).alias("best"))
        self.spark = spark

    def documents(self) -> DataFrame:
        """Per input row: numbers of tokens, groups and links, the links whose pair is the best of its B id, and the sum of all links' counts."""
        size = len(self.pair.same)
        same = self.spark.createDataFrame(pa.table({"a_id": np.arange(size), "b_id": self.pair.same}))
        # As long as the vocabulary of A, whatever the size of the corpus.
        known = self.pairs.join(F.broadcast(same), ["a_id", "b_id"]).select("a_id", "total", F.col("best").cast("long").alias("best")).toArrow()
        regular = np.zeros((2, size), np.int64)
        regular[:, known.column("a_id").to_numpy()] = known.column("total").to_numpy(), known.column("best").to_numpy()
        counted = self.others.select("slice", "number", "a_id", "b_id").join(self.pairs, ["a_id", "b_id"]).select("slice", "number", "total", F.col("best").cast("long").alias("best"))
        slices = self.slices.drop("regular", "pairs")
        return slices.groupBy("slice").cogroup(counted.groupBy("slice")).applyInArrow(
            _sum_up(size, tuple(regular)), "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"
        )


def token_groups(docs: DataFrame, a: str, b: str) -> DataFrame:
    """The groups of each text, written as ``a1,a2|b1;a3|b2``: ``doc_id`` and ``groups``, empty for a text without tokens."""

    def run(source):
        for batch in arrays.batches(source):
            for k in range(0, batch.num_rows, 100):
                part = batch.slice(k, 100)
                written = Texts(tokenizer_pair(a, b), part.column(1).to_pylist()).written
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([x.decode() for x in written], pa.string())], ["doc_id", "groups"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, "doc_id long, groups string")


def token_alignment_report(spark, root: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer meet in every document."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    return TokenAlignment(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")).documents()
