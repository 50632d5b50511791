"""Language identification with interpolated Kneser-Ney character models.

Every language has a model of letters given the three before them. All models live
in one sorted array of hashed four-letter strings with a column per language, so one
binary search scores a letter for all languages. A text gets the language with the
lowest cross-entropy per letter. It is rejected as none of them if that is further
above the language's usual cross-entropy than chance explains at its length.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import arrays

ORDER = 4
DISCOUNT = 0.75
#: Letters that may count as evidence in the score, and deviations from the usual cross-entropy that are accepted.
EVIDENCE, DEVIATIONS = 20.0, 4.0
SPACE = 32
#: Waiting distinct strings at which a counting task passes on what it has.
FLUSH = 4_000_000

#: No letter has this code or a greater one.
TOP = 0x3FFFF
_CODES = [chr(c) if not 0xD800 <= c < 0xE000 else " " for c in range(TOP + 1)]
LETTER = np.array([c.isalpha() for c in _CODES])


def _lower_codes() -> np.ndarray:
    """The lower-case letter of each code in 16 bits.

    Letters beyond 16 bits take the codes that no lower-case letter has, in turns:
    alphabets get codes of their own, while rare ideographs share them.
    """
    lower = np.array([ord(c.lower()) if len(c.lower()) == 1 else ord(c) for c in _CODES])
    used = np.unique(lower[LETTER])
    wide = used[used > 0xFFFF]
    free = np.setdiff1d(np.arange(SPACE + 1, 1 << 16), used)
    codes = np.arange(TOP + 1)
    codes[wide] = free[np.arange(len(wide)) % len(free)]
    return codes[lower].astype(np.uint64)


#: The lower-case code of each letter, and a space for all else.
FOLDED = np.where(LETTER, _lower_codes(), SPACE).astype(np.uint16)


def letter_strings(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each letter of each row with the three before it, packed in 64 bits; their ends by row; letters by row.

    Letters are lower-cased; anything else between two letters is one space, and
    each row starts and ends with spaces.
    """
    codes = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    borders = np.searchsorted(np.flatnonzero((data & 0xC0) != 0x80), offsets)
    codes = FOLDED[np.minimum(codes, TOP)]
    letter = codes != SPACE
    kept = letter | np.append(True, letter[:-1])[: len(letter)]
    sizes = np.diff(np.searchsorted(np.flatnonzero(kept), borders))
    ends = np.cumsum(sizes + ORDER)
    # Each row's letters stand between spaces: three before the first row, four after every row.
    own = np.ones(int(np.sum(sizes + ORDER)) + ORDER - 1, bool)
    own[: ORDER - 1] = False
    for after in range(ORDER):
        own[ends - 1 + after] = False
    padded = np.full(len(own), SPACE, np.uint64)
    padded[own] = codes[kept]
    packed = padded[ORDER - 1 :].copy()
    for back in range(1, ORDER):
        packed |= padded[ORDER - 1 - back : len(padded) - back] << np.uint64(16 * back)
    own[ends - 1] = True  # the space that ends a row counts too
    return packed[own[ORDER - 1 :]], np.cumsum(sizes + 1), np.diff(np.searchsorted(np.flatnonzero(letter), borders))


def _count(source):
    schema = pa.schema([("lang", pa.string()), ("string", pa.int64()), ("n", pa.int64())])
    held: dict[str, list] = {}

    def merged(parts):
        strings, spot = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return strings, np.bincount(spot, np.concatenate([p[1] for p in parts])).astype(np.int64)

    def flush():
        for lang, parts in held.items():
            strings, n = merged(parts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(n)), pa.array(strings.view(np.int64)), pa.array(n)], schema=schema)
        held.clear()

    for batch in arrays.batches(source):
        for rows, data, offsets in arrays.text_pieces(batch):
            strings, ends, _ = letter_strings(data, offsets)
            langs = rows.column("lang").dictionary_encode()
            lang_of = np.repeat(langs.indices.to_numpy(), np.diff(ends, prepend=0))
            for number, lang in enumerate(langs.dictionary.to_pylist()):
                parts = held.setdefault(lang, [])
                parts.append(np.unique(strings[lang_of == number], return_counts=True))
                if len(parts) > 16:
                    held[lang] = [merged(parts)]
        if sum(len(p[0]) for parts in held.values() for p in parts) > FLUSH:
            yield from flush()
    yield from flush()


@dataclass(frozen=True)
class LanguageModels:
    """Log-probabilities of hashed strings, one table per length, and of falling back from a context."""

    langs: list[str]
    tables: list[tuple[np.ndarray, np.ndarray]]
    fallbacks: list[tuple[np.ndarray, np.ndarray]]
    floor: float
    usual: np.ndarray | None = None
    spread: np.ndarray | None = None

    def log_probability(self, strings: np.ndarray) -> np.ndarray:
        """A row per string, a column per language.

        Texts repeat few strings many times, so each different one is looked up once.
        """
        encoded = pa.array(strings).dictionary_encode()
        return self._look_up(encoded.dictionary.to_numpy()).take(encoded.indices.to_numpy(), axis=0)

    def _look_up(self, strings: np.ndarray) -> np.ndarray:
        result = np.zeros((len(strings), len(self.langs)), np.float32)
        open_ = np.arange(len(strings))
        for length in range(ORDER, 0, -1):
            own = strings[open_] & np.uint64((1 << 16 * length) - 1)
            keys, values = self.tables[length - 1]
            spot, hit = find(keys, own)
            result[open_[hit]] += values[spot[hit]]
            open_, own = open_[~hit], own[~hit]
            if not len(open_):
                return result
            if length > 1:
                keys, values = self.fallbacks[length - 1]
                spot, hit = find(keys, own >> np.uint64(16))
                result[open_[hit]] += values[spot[hit]]
        result[open_] += self.floor
        return result


def find(keys: np.ndarray, strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    hashes = arrays.mix(strings * arrays.MIX_A)
    spot = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
    return spot, keys[spot] == hashes


def hashed(strings: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = arrays.mix(strings * arrays.MIX_A)
    order = np.argsort(keys)
    return keys[order], np.log(np.maximum(values[order], 1e-12)).astype(np.float32)


def kneser_ney(langs: list[str], counts: dict[str, tuple[np.ndarray, np.ndarray]]) -> LanguageModels:
    """Interpolated models from the strings of full length and their counts."""
    by_length = {ORDER: counts}
    for length in range(ORDER - 1, 0, -1):
        # A shorter string counts the different letters that come before it.
        mask = np.uint64((1 << 16 * length) - 1)
        by_length[length] = {lang: np.unique(strings & mask, return_counts=True) for lang, (strings, _) in by_length[length + 1].items()}
    tables, fallbacks, lower = [], [], None
    for length in range(1, ORDER + 1):
        union = np.unique(np.concatenate([by_length[length][lang][0] for lang in langs]))
        contexts = np.unique(union >> np.uint64(16))
        values, rest = np.zeros((len(union), len(langs))), np.ones((len(contexts), len(langs)))
        for j, lang in enumerate(langs):
            strings, n = by_length[length][lang]
            spot = np.searchsorted(contexts, strings >> np.uint64(16))
            total = np.bincount(spot, n, len(contexts))
            kinds = np.bincount(spot, minlength=len(contexts))
            rest[:, j] = np.where(total > 0, DISCOUNT * kinds / np.maximum(total, 1), 1)
            values[np.searchsorted(union, strings), j] = np.maximum(n - DISCOUNT, 0) / total[spot]
        below = 1 / (len(union) + 1) if length == 1 else lower[1][np.searchsorted(lower[0], union & np.uint64((1 << 16 * (length - 1)) - 1))]
        values += rest[np.searchsorted(contexts, union >> np.uint64(16))] * below
        tables.append(hashed(union, values))
        fallbacks.append(hashed(contexts, rest))
        lower = (union, values)
    return LanguageModels(langs, tables, fallbacks, float(np.log(1 / (len(tables[0][0]) + 1))))


def fit_languages(docs: DataFrame) -> LanguageModels | None:
    """Learn from all rows with a text and a language; without any, there is no model."""
    known = docs.where("text is not null and lang is not null")
    counted = known.select("text", "lang").mapInArrow(_count, "lang string, string long, n long").groupBy("lang", "string").agg(F.sum("n").alias("n"))
    table = counted.toArrow()
    lang, strings, n = table.column("lang").to_numpy(), table.column("string").to_numpy().view(np.uint64), table.column("n").to_numpy()
    langs = sorted(set(lang))
    if not langs:
        return None
    counts = {}
    for name in langs:
        own = lang == name
        order = np.argsort(strings[own])
        counts[name] = strings[own][order], n[own][order]
    models = kneser_ney(langs, counts)
    seen = known.select("doc_id", "text").mapInArrow(_identify(models), IDENTIFIED).where("letters > 0").groupBy("best").agg(F.sum(F.col("entropy") * F.col("letters")), F.sum("letters"), F.sum(F.col("entropy") ** 2 * F.col("letters")), F.count("*")).collect()
    usual, spread = np.full(len(langs), np.inf), np.ones(len(langs))
    for r in seen:
        mean = r[1] / r[2]
        usual[r[0]], spread[r[0]] = mean, max(r[3] - r[2] * mean**2, 0.01) ** 0.5 / r[4] ** 0.5
    return LanguageModels(langs, models.tables, models.fallbacks, models.floor, usual, spread)


IDENTIFIED = "doc_id long, letters long, best int, entropy double, score double"


def _identify(models: LanguageModels):
    schema = pa.schema([("doc_id", pa.int64()), ("letters", pa.int64()), ("best", pa.int32()), ("entropy", pa.float64()), ("score", pa.float64())])

    def run(source):
        for batch in arrays.batches(source):
            for rows, data, offsets in arrays.text_pieces(batch):
                strings, ends, letters = letter_strings(data, offsets)
                sizes = np.diff(ends, prepend=0)
                entropy = -np.add.reduceat(models.log_probability(strings).astype(np.float64), ends - sizes, axis=0) / sizes[:, None]
                best = entropy.argmin(axis=1)
                lowest = entropy.min(axis=1)
                score = 1 / np.exp(-(entropy - lowest[:, None]) * np.minimum(sizes, EVIDENCE)[:, None]).sum(axis=1)
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(letters), pa.array(best, pa.int32()), pa.array(lowest), pa.array(score)], schema=schema)

    return run


def identify_languages(docs: DataFrame, models: LanguageModels | None) -> DataFrame:
    """The language of each whole text: ``doc_id``, ``lang_pred``, ``score`` and ``accepted``.

    ``lang_pred`` is ``und`` with score 0 where a text is null or has no letters, or
    where nothing was learned. ``accepted`` is false for those and for texts that
    no known language explains. One row per input row.
    """
    if models is None:
        return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(False).alias("accepted"))
    usual, spread = (F.array(*[F.lit(float(x)) for x in values])[F.col("best")] for values in (models.usual, models.spread))
    some = F.col("letters") > 0
    return docs.select("doc_id", "text").mapInArrow(_identify(models), IDENTIFIED).select(
        "doc_id",
        F.when(some, F.array(*map(F.lit, models.langs))[F.col("best")]).otherwise("und").alias("lang_pred"),
        F.when(some, F.col("score")).otherwise(0.0).alias("score"),
        (some & ((F.col("entropy") - usual) * F.sqrt("letters") <= DEVIATIONS * spread)).alias("accepted"),
    )


def language_report(spark, root: str) -> DataFrame:
    """The language of every document; a quarter of the ids, by checksum, is held out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(docs, fit_languages(docs.where(~held_out))).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
