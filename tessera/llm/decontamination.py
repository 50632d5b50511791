"""Finding benchmark passages in training texts by spaced seeds.

A seed hashes the words at the fixed places of a mask and ignores those between, so
a passage still gives equal seeds where single words were replaced. Of any ``WINDOW``
aligned words, two may differ and each mask still has a placement that misses both.
Seeds that training and benchmark texts share propose an alignment, and the words
around it are compared: a leak is a window with at least ``LEAST_EQUAL`` equal words.
Items too short for a window are looked for whole and word for word. All steps are DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MASKS = ((0, 1, 3, 6, 7), (0, 1, 4, 6, 7))
WINDOW, LEAST_EQUAL = 13, 11
#: Items with fewer words are everyday phrases: only a text that says nothing else repeats them.
LEAST_WORDS = 5
#: Benchmark seeds up to this number go to all tasks (16 bytes each and their items); more are joined by shuffle.
BROADCAST_SEEDS = 1_000_000


def word_keys(text: Column) -> Column:
    """Hashes of the lower-cased words, that is, runs of letters and digits."""
    return F.transform(F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)), lambda w: F.xxhash64(w))


def seeds(keys: Column) -> Column:
    """The seeds of all masks at each place where they fit, in turns."""
    places = F.size(keys) - max(m[-1] for m in MASKS)
    at = F.when(places > 0, F.sequence(F.lit(0), places - 1)).otherwise(F.array().cast("array<int>"))
    return F.flatten(F.transform(at, lambda i: F.array(*[F.xxhash64(F.lit(n), *[F.get(keys, i + o) for o in mask]) for n, mask in enumerate(MASKS)])))


def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Pairs of documents and benchmark items that share a passage.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``.
    Returns one row per pair: ``doc_id``, ``item_id``, ``equal_words`` (in the best
    window of 13) and ``at_word`` (where that window starts in the document). An item
    under 13 words matches where all its words stand in a row, one under 5 only a text
    of just these words; ``equal_words`` is then their number. Null and empty texts and
    items match nothing. Rows that share an id, or have none, are reported together
    under it.
    """
    all_items = benchmark.select("item_id", word_keys(F.col("text")).alias("item_keys")).where(F.size("item_keys") > 0).distinct()
    items = all_items.where(F.size("item_keys") >= WINDOW)
    planted = items.select("item_id", "item_keys", F.posexplode(seeds(F.col("item_keys"))).alias("item_at", "seed"))
    wanted = planted.select("seed", "item_id", F.size("item_keys").alias("n"), F.expr(f"item_at div {len(MASKS)}").alias("item_at"))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), word_keys(F.col("text")).alias("keys"))
    small = wanted.count() <= BROADCAST_SEEDS
    found = texts.select("doc_id", F.posexplode(seeds(F.col("keys"))).alias("at", "seed")).join(F.broadcast(wanted) if small else wanted, "seed")
    shift = (F.expr(f"at div {len(MASKS)}") - F.col("item_at")).cast("int").alias("shift")
    hits = found.select("doc_id", F.struct("item_id", "n", shift).alias("hit")).groupBy("doc_id").agg(F.collect_set("hit").alias("hits"))
    aligned = F.transform("hits", lambda h: F.struct(h.item_id.alias("item_id"), h.shift.alias("shift"), F.transform(F.sequence(F.lit(0), h.n - 1), lambda j: F.get(F.col("keys"), j + h.shift)).alias("own")))
    pairs = texts.join(hits.withColumnRenamed("doc_id", "hit_id"), F.col("doc_id").eqNullSafe(F.col("hit_id"))).select("doc_id", F.explode(aligned).alias("a")).select("doc_id", "a.*")
    same = F.transform(F.arrays_zip("own", "item_keys"), lambda p: F.coalesce(p.own == p.item_keys, F.lit(False)).cast("int"))
    windows = F.transform(
        F.sequence(F.lit(1), F.size("same") - WINDOW + 1),
        lambda j: F.struct(F.aggregate(F.slice("same", j, WINDOW), F.lit(0), lambda n, x: n + x).alias("equal"), (-(j - 1 + F.col("shift"))).alias("before")),
    )
    leaks = (
        pairs.join(F.broadcast(items) if small else items, "item_id")
        .withColumn("same", same)
        .select("doc_id", "item_id", F.array_max(windows).alias("best"))
        .where(F.col("best.equal") >= LEAST_EQUAL)
        .groupBy("doc_id", "item_id").agg(F.max("best").alias("best"))
        .select("doc_id", "item_id", F.col("best.equal").alias("equal_words"), F.greatest(-F.col("best.before"), F.lit(0)).alias("at_word"))
    )
    short = all_items.where(F.size("item_keys") < WINDOW)
    # At most one length for each number of words below the window.
    lengths = sorted(r[0] for r in short.select(F.size("item_keys")).distinct().collect())
    return leaks.union(whole_items(texts, short, lengths)) if lengths else leaks


def word_runs(keys: Column, n: int) -> Column:
    """All runs of ``n`` words with their places; of fewer than ``LEAST_WORDS``, only the whole text."""
    places = F.size(keys) - n if n >= LEAST_WORDS else F.when(F.size(keys) == n, 0)
    starts = F.when(places >= 0, F.sequence(F.lit(0), places)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.struct(F.slice(keys, i + 1, n).alias("item_keys"), i.alias("at")))


def whole_items(texts: DataFrame, short: DataFrame, lengths: list[int]) -> DataFrame:
    """Documents that hold all words of a short item in a row, with the first place."""
    runs = F.flatten(F.array(*[word_runs(F.col("keys"), n) for n in lengths]))
    found = texts.select("doc_id", F.explode(runs).alias("run")).select("doc_id", "run.*").join(short, "item_keys")
    return found.groupBy("doc_id", "item_id").agg(F.max(F.size("item_keys")).alias("equal_words"), F.min("at").alias("at_word"))


def contamination_report(spark, root: str) -> DataFrame:
    """Every document that holds a passage of a benchmark item."""
    return contamination(spark.read.parquet(f"{root}/documents.parquet"), spark.read.parquet(f"{root}/benchmark.parquet"))
