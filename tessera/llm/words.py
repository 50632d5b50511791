"""Encoding texts with a public tokenizer, each distinct word once per worker.

Loading a tokenizer file gives the vocabulary, the merges and the special tokens;
the ids of a text are those of its words in a row, so a table of words seen so far
replaces most of the work. The table is emptied when it is full. Whole columns of
texts are cut into words by array operations, and new words are tokenized together.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tessera.llm import arrays

#: Bytes of words and their ids that a worker remembers, about.
REMEMBERED = 128 << 20
#: What an entry takes besides its letters and ids.
ENTRY = 170
# The split rule of byte-level vocabularies: contractions, letters, digits, other signs, white space.
BYTE_LEVEL = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LOOSE_SPACE = re.compile(r" (?!\S)")
#: Bytes of texts whose words are looked up at a time.
COLUMN_BYTES = 4 << 20
#: Words that are tokenized together.
TOGETHER = 1 << 14

# What a byte tells of its letter, for finding where tokens start. Nothing is said of control signs, of
# the later bytes of a letter, and of first bytes that some white space has too.
SPACE, WHITE, LETTER, DIGIT, SIGN, APOSTROPHE, WIDE = range(1, 8)


def _byte_kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[33:127] = SIGN
    kinds[[*range(65, 91), *range(97, 123)]] = LETTER
    kinds[48:58] = DIGIT
    kinds[39], kinds[32], kinds[9:14] = APOSTROPHE, SPACE, WHITE
    kinds[0xC3:0xF5] = WIDE
    kinds[0xE1:0xE4] = 0
    return kinds


def _borders() -> np.ndarray:
    """Whether a token always starts between two kinds, at ``8 * first + second``."""
    starts = np.zeros((8, 8), bool)
    starts[LETTER : APOSTROPHE + 1, [SPACE, WHITE]] = True
    starts[LETTER, [DIGIT, SIGN, APOSTROPHE]] = True
    starts[DIGIT, [LETTER, SIGN, APOSTROPHE]] = True
    starts[SIGN, [LETTER, DIGIT]] = True
    return starts.ravel()


BYTE_KINDS, BORDERS = _byte_kinds(), _borders()


def run_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut texts so that each run has the tokens it has within its text; the end of ``data`` comes last.

    Most runs are single words with the space before them.
    """
    kinds = BYTE_KINDS[data]
    after = np.append(kinds[1:], np.uint8(0))
    after[offsets[1:] - 1] = 0  # the next text says nothing about the end of this one
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = BORDERS[8 * kinds[:-1] + kinds[1:]]
    # A space belongs to what follows it, other white space does not; several in a row are split before the last.
    cut[:-1] |= (kinds == SPACE) & (after >= LETTER)
    cut[2:-1] |= (kinds[:-2] >= LETTER) & (kinds[:-2] <= APOSTROPHE) & (kinds[1:-1] == WHITE) & (kinds[2:] >= LETTER)
    cut[offsets] = True
    return np.flatnonzero(cut)


def require_rules(path: str, **rules) -> None:
    """Refuse a tokenizer file whose normalizer or pre-tokenizer is another than a module splits text by."""
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    for name, rule in rules.items():
        if found[name] != rule:
            raise ValueError(f"{path} has another {name} than this operator follows: {found[name]}")


def _byte_letters() -> dict[int, str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(others)}


BYTE_LETTERS = _byte_letters()
#: The same as 16-bit codes; the byte 255, which no text has, stands for a space.
LETTER_CODES = np.array([*(ord(BYTE_LETTERS[b]) for b in range(255)), 32], "<u2")


def byte_letters(word: str) -> str:
    """A word as byte-level vocabularies spell it."""
    return word.encode("utf-8").decode("latin-1").translate(BYTE_LETTERS)


def is_word(run: str) -> bool:
    """Whether the split rule surely leaves a run whole."""
    return run[1:].isalpha() and (run[0] == " " or run[0].isalpha())


class WordIds(dict):
    """From a run of text between spaces, with its leading space, to its ids as little-endian 32-bit integers."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.tokenize = tokenizer.model.tokenize
        # Byte-level spelling has no spaces, so they can divide words.
        self.many = Tokenizer(tokenizer.model)
        self.many.pre_tokenizer = CharDelimiterSplit(" ")
        self.held = 0

    def __missing__(self, run: str) -> bytes:
        words = [run] if is_word(run) else BYTE_LEVEL.findall(run)
        if len(words) == 1:
            found = array("I", [t.id for t in self.tokenize(byte_letters(run))]).tobytes()
        else:
            found = b"".join(map(self.__getitem__, words))
        self.hold(ENTRY + 2 * len(run) + len(found))
        self[run] = found
        return found

    def hold(self, size: int) -> None:
        """Make room for entries of so many bytes."""
        self.held += size
        if self.held > REMEMBERED:
            self.clear()
            self.held = size

    def learn(self, runs: list[str]) -> None:
        """Tokenize the words of new runs together, which is faster than one by one."""
        new = [run for run in runs if run not in self]
        if self.held + 2 * ENTRY * len(new) > REMEMBERED:
            # Emptied now, the table still has all these runs when they are looked up.
            self.clear()
            self.held, new = 0, runs
        words = [run for run in new if is_word(run)]
        if len(words) < len(new):
            parts = {word for run in new if not is_word(run) for word in BYTE_LEVEL.findall(run)}
            words += [word for word in parts.difference(words) if word not in self]
        for first in range(0, len(words), TOGETHER):
            part = words[first : first + TOGETHER]
            letters = LETTER_CODES[np.frombuffer(b"\xff".join(map(str.encode, part)), np.uint8)].tobytes().decode("utf-16-le")
            coded = self.many.encode(letters, add_special_tokens=False)
            ids = np.array(coded.ids, "<u4").tobytes()
            ends = (4 * np.searchsorted(np.array(coded.word_ids), np.arange(len(part)), "right")).tolist()
            self.hold(ENTRY * len(part) + 2 * sum(map(len, part)) + len(ids))
            self.update(zip(part, map(ids.__getitem__, map(slice, [0, *ends], ends)), strict=True))


class TextEncoder:
    """Ids of whole texts as ``encode(text, add_special_tokens=False)`` of a byte-level tokenizer gives them."""

    def __init__(self, path: str):
        require_rules(path, normalizer=None, pre_tokenizer={"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": True})
        tokenizer = Tokenizer.from_file(path)
        self.ids = WordIds(tokenizer)
        self.special = {t.content: np.array([i], "<u4").tobytes() for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.split = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None

    def encode(self, text: str) -> bytes:
        if self.split and any(s in text for s in self.special):
            return b"".join(self.special.get(part) or self.encode_plain(part) for part in self.split.split(text))
        return self.encode_plain(text)

    def encode_column(self, batch: pa.RecordBatch, column: str = "text") -> Iterator[bytes]:
        """What ``encode`` gives for each text of a column; a null text is empty."""
        for _, data, offsets in arrays.text_pieces(batch, column, COLUMN_BYTES):
            whole = data.tobytes()
            if any(s.encode() in whole for s in self.special):
                yield from (self.encode(whole[a:b].decode()) for a, b in zip(offsets[:-1], offsets[1:], strict=True))
                continue
            starts = run_starts(data, offsets)
            runs = pa.Array.from_buffers(pa.string(), len(starts) - 1, [None, pa.py_buffer(starts.astype(np.int32)), pa.py_buffer(whole)]).dictionary_encode()
            distinct = runs.dictionary.to_numpy(zero_copy_only=False).tolist()
            self.ids.learn(distinct)
            found = list(map(self.ids.__getitem__, distinct))
            ids, sizes = np.frombuffer(b"".join(found), "<u4"), np.fromiter(map(len, found), np.int64, len(found)) // 4
            places, run = np.cumsum(sizes) - sizes, runs.indices.to_numpy()
            ends = np.concatenate([[0], np.cumsum(sizes[run])])
            coded = ids[np.arange(ends[-1]) + np.repeat(places[run] - ends[:-1], sizes[run])].tobytes()
            borders = 4 * ends[np.searchsorted(starts, offsets)]
            yield from (coded[a:b] for a, b in zip(borders[:-1], borders[1:], strict=True))

    def encode_plain(self, text: str) -> bytes:
        """The ids when the strings of special tokens are ordinary text."""
        if not text:
            return b""
        # A single space before a word always starts a token, so runs between spaces can be looked up.
        if LOOSE_SPACE.search(text):
            return b"".join(map(self.ids.__getitem__, BYTE_LEVEL.findall(text)))
        first, *rest = text.split(" ")
        return (self.ids[first] if first else b"") + b"".join(map(self.ids.__getitem__, [" " + run for run in rest]))


@lru_cache(maxsize=2)
def text_encoder(path: str) -> TextEncoder:
    """The worker's encoder for a tokenizer file."""
    return TextEncoder(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
