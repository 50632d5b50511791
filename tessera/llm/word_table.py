"""BPE encoding and decoding through a table of distinct words.

1. Each task cuts its texts into slices, splits them into words, and writes a text
   as a sequence of numbers into the slice's own word list.
2. The words of all slices are dealt out and sorted by word. Each distinct word is
   encoded once, and its ids and their vocabulary pieces go back to every slice that
   has it, filed by its number there.
3. A slice meets its words again and puts ids and pieces in the order of the text.

The texts themselves never move; what moves is a number for each word of a text, and
each distinct word of a slice. The input is read twice and must come in the same
order, as files do; checkpoint anything else first.
"""

from __future__ import annotations

import hashlib
import re
import unicodedata
import zlib
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tessera.llm import arrays
from tessera.llm.words import byte_letters, require_rules, tokenizer_file

SLICE_BYTES = 16 << 20
#: Encoded words a task gathers before it hands them to their slices.
GATHERED = 1 << 20
# The split rule of the vocabulary: contractions, letters, single digits, other signs.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
SEPARATORS = re.compile("[\x1c-\x1f]")
# What this module does to texts, as tokenizer files state it.
RULES = {
    "normalizer": {"type": "Sequence", "normalizers": [{"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]},
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {"type": "Split", "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}, "behavior": "Removed", "invert": True},
            {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False},
        ],
    },
    "decoder": None,
}


@lru_cache(maxsize=2)
def special_tokens(tokenizer: str) -> re.Pattern | None:
    """Matches the strings that the tokenizer file keeps whole."""
    names = sorted((t.content for t in Tokenizer.from_file(tokenizer).get_added_tokens_decoder().values()), key=len, reverse=True)
    return re.compile("(" + "|".join(map(re.escape, names)) + ")") if names else None


class SliceWords(dict):
    """From a run of text without white space to the numbers of its words, as 32-bit integers."""

    def __init__(self):
        super().__init__()
        self.numbers: dict[str, int] = {}

    def number(self, word: str) -> bytes:
        return self.numbers.setdefault(word, len(self.numbers)).to_bytes(4, "little")

    def __missing__(self, run: str) -> bytes:
        self[run] = found = self.number(run) if run.isalpha() else b"".join(map(self.number, WORDS.findall(run)))
        return found

    def sequence(self, text: str, special: re.Pattern | None) -> bytes:
        if special and special.search(text):
            parts = special.split(text)
            return b"".join(self.number(p) if i % 2 else self.sequence(p, None) for i, p in enumerate(parts))
        text = unicodedata.normalize("NFC", text)
        # The tokenizer lower-cases letter by letter; Python looks at the end of the word for this one.
        text = text.replace("Σ", "σ").lower() if "Σ" in text else text.lower()
        # These count as white space for Python, but are signs to the tokenizer.
        return b"".join(map(self.__getitem__, WORDS.findall(text) if SEPARATORS.search(text) else text.split()))


def _slices(tokenizer: str, with_texts: bool):
    """Yield the slices: their texts as numbers, or their word lists."""
    texts = pa.schema([("slice", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int32())), ("n_words", pa.int32()), ("numbers", pa.binary())])
    lists = pa.schema([("slice", pa.int64()), ("number", pa.int32()), ("word", pa.string())])

    def run(source):
        special = special_tokens(tokenizer)

        def done():
            # A slice is known by its place; the checksums tell if the rows came in another order.
            texts_sum = reduce(lambda total, own: zlib.crc32(own, total), sequences, 0)
            words_sum = reduce(lambda total, word: zlib.crc32(word.encode() + b"\n", total), words.numbers, 0)
            place = [partition, number, len(docs), texts_sum, words_sum]
            key = int.from_bytes(hashlib.blake2b(repr(place).encode(), digest_size=8).digest(), "little", signed=True)
            if with_texts:
                flat = np.frombuffer(b"".join(sequences), np.uint8).reshape(-1, 4)
                numbers = pa.compress(np.ascontiguousarray(flat.T), "zstd", asbytes=True)
                columns = [[key], [docs], [[len(s) // 4 for s in sequences]], [len(words.numbers)], [numbers]]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, texts, strict=True)], schema=texts)
            else:
                names = list(words.numbers)
                for k in range(0, len(names), 50_000):
                    part = names[k : k + 50_000]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(part), key)), pa.array(np.arange(k, k + len(part), dtype=np.int32)), pa.array(part)], schema=lists)

        partition, number = TaskContext.get().partitionId(), 0
        docs, sequences, words, size = [], [], SliceWords(), 0
        for batch in arrays.batches(source):
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                text = text.as_py() or ""
                docs.append(doc_id)
                sequences.append(words.sequence(text, special))
                size += len(text)
                if size >= SLICE_BYTES:
                    yield from done()
                    docs, sequences, words, size, number = [], [], SliceWords(), 0, number + 1
        if docs:
            yield from done()

    return run


def _encode(tokenizer: str):
    """Encode each distinct word once; rows come sorted by word."""
    schema = pa.schema([("slice", pa.int64()), ("numbers", pa.binary()), ("ids", pa.binary()), ("sizes", pa.binary())])

    def run(source):
        model, special = Tokenizer.from_file(tokenizer), special_tokens(tokenizer)
        last, last_ids = None, []
        held, count = [], 0

        def hand_back():
            slices, numbers, sizes, ids = (np.concatenate(x) for x in zip(*held, strict=True))
            order = np.argsort(slices, kind="stable")
            starts = np.cumsum(sizes) - sizes
            for own in np.split(order, np.flatnonzero(np.diff(slices[order])) + 1):
                n = sizes[own]
                spots = np.arange(int(n.sum())) + np.repeat(starts[own] - np.cumsum(n) + n, n)
                packed = [pa.compress(x, "zstd", asbytes=True) for x in (numbers[own], ids[spots], n.astype(np.uint32))]
                yield pa.RecordBatch.from_arrays([pa.array([slices[own[0]]]), *(pa.array([len(y).to_bytes(4, "little") + x], pa.binary()) for x, y in zip(packed, (numbers[own].tobytes(), ids[spots].tobytes(), n.astype(np.uint32).tobytes()), strict=True))], schema=schema)

        for batch in arrays.batches(source):
            words = batch.column("word").dictionary_encode()
            table = []
            for word in words.dictionary.to_pylist():
                if word != last:
                    last = word
                    whole = special and special.fullmatch(word)
                    last_ids = [model.token_to_id(word)] if whole else [t.id for t in model.model.tokenize(byte_letters(word))]
                table.append(last_ids)
            spot = words.indices.to_numpy()
            sizes = np.array([len(x) for x in table])[spot]
            flat = np.array([i for k in spot.tolist() for i in table[k]], np.uint32)
            held.append((batch.column("slice").to_numpy(), batch.column("number").to_numpy(), sizes, flat))
            count += batch.num_rows
            if count >= GATHERED:
                yield from hand_back()
                held, count = [], 0
        if held:
            yield from hand_back()

    return run


def _unpacked(value: pa.Scalar, kind: str) -> np.ndarray:
    data = value.as_buffer()
    return np.frombuffer(pa.decompress(data[4:], int.from_bytes(data[:4].to_pybytes(), "little"), "zstd"), kind)


def _pieces(tokenizer: str) -> list[str]:
    """The vocabulary by id; the tokenizer itself is not kept."""
    model = Tokenizer.from_file(tokenizer)
    return [model.id_to_token(i) or "" for i in range(model.get_vocab_size())]


def _assemble(tokenizer: str):
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.binary()), ("decoded", pa.string())])

    def run(texts: pa.Table, words: pa.Table) -> pa.Table:
        if texts.num_rows == 0 or (words.num_rows == 0 and texts.column("n_words")[0].as_py()):
            raise RuntimeError("the input came in another order when it was read again; checkpoint it first")
        arrays.release_unused()
        pieces = _pieces(tokenizer)
        n_words = texts.column("n_words")[0].as_py()
        ids_of, text_of = [b""] * n_words, [""] * n_words
        for k in range(words.num_rows):
            numbers, ids, sizes = (_unpacked(words.column(c)[k], kind) for c, kind in (("numbers", "<i4"), ("ids", "<u4"), ("sizes", "<u4")))
            names, raw = [pieces[i] for i in ids.tolist()], ids.tobytes()
            ends = np.cumsum(sizes.astype(np.int64)).tolist()
            start = 0
            for number, end in zip(numbers.tolist(), ends, strict=True):
                ids_of[number], text_of[number] = raw[4 * start : 4 * end], " ".join(names[start:end])
                start = end
        result = []
        for k in range(texts.num_rows):
            sizes = texts.column("sizes")[k].values.to_numpy().astype(np.int64)
            total = int(sizes.sum())
            planes = np.frombuffer(pa.decompress(texts.column("numbers")[k].as_buffer(), 4 * total, "zstd"), np.uint8).reshape(4, total) if total else np.zeros((4, 0), np.uint8)
            numbers = np.ascontiguousarray(planes.T).view("<u4").ravel()
            docs, ends = texts.column("doc_ids")[k].values, np.cumsum(sizes)
            for first in range(0, len(sizes), 500):
                own = [numbers[e - n : e].tolist() for n, e in zip(sizes[first : first + 500], ends[first : first + 500], strict=True)]
                ids = [b"".join(map(ids_of.__getitem__, x)) for x in own]
                decoded = [" ".join(filter(None, map(text_of.__getitem__, x))) for x in own]
                result.append(pa.RecordBatch.from_arrays([docs.slice(first, len(own)), pa.array(ids, pa.binary()), pa.array(decoded, pa.string())], schema=schema))
        return pa.Table.from_batches(result, schema)

    return run


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """The ids of whole texts, and the text that these ids decode to.

    Returns per input row ``doc_id``, ``ids`` (little-endian 32-bit integers, without
    added special tokens) and ``decoded`` (special tokens included). A null or empty
    text has no ids. Repeated rows, rows that share an id and rows without one are encoded
    like any other. A tokenizer file with other rules for splitting texts is refused.
    """
    require_rules(tokenizer, **RULES)
    arrays.bound_batches(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    lists = texts.mapInArrow(_slices(tokenizer, False), "slice long, number int, word string")
    encoded = lists.repartition("word").sortWithinPartitions("word").mapInArrow(_encode(tokenizer), "slice long, numbers binary, ids binary, sizes binary")
    slices = texts.mapInArrow(_slices(tokenizer, True), "slice long, doc_ids array<long>, sizes array<int>, n_words int, numbers binary")
    return slices.groupBy("slice").cogroup(encoded.groupBy("slice")).applyInArrow(_assemble(tokenizer), "doc_id long, ids binary, decoded string")


def word_table_report(spark, root: str) -> DataFrame:
    """Encode and decode every document; sizes and digests of ids and decoded text."""
    coded = encode_and_decode(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"), F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
