"""Toxic passages as maximum-scoring segments of token log-odds.

Tokens are words and their beginnings, so that one stem is known in all its forms.
Training compares how many documents labelled toxic, and how many others, have each
token. A Dirichlet prior with the tokens' overall shares keeps rare tokens near zero,
and only tokens that are clearly over-represented enter the lexicon. A word scores
as its best token; a word without one counts against a passage by a small constant.
So one scan over the lexicon hits of a text finds all its maximal segments.

The best segment is weighed by extreme-value statistics. In clean text of ``n``
tokens, segments that score ``s`` or more turn up ``k * n * exp(-rate * s)`` times,
where ``rate`` and ``k`` follow from the token shares in clean text. A document's
surprise is minus the logarithm of that count for its best segment, and a logistic
curve fitted to the labelled documents turns it into the probability of the label.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm import arrays
from tessera.session import ensure_checkpoint_dir

#: Weight of the prior against the counts, and the least z-score and log-odds of a lexicon token.
PRIOR, LEAST_Z, LEAST_ODDS = 0.1, 3.0, 1.5
#: Lengths in bytes of the beginnings that count as tokens.
STEMS = (5, 6, 7, 8)
#: Labelled documents that are learned from, at most: a sample by a hash of the id.
TRAINING_ROWS = 50_000
#: What passages with smaller expected counts in clean text are reported.
SIGNIFICANT = 0.01
MARKS = ~np.array([chr(b).isalnum() or b >= 128 for b in range(256)])
FOLD = arrays.ascii_lower()
LABELS = "crc32(cast(doc_id as string)) % 5 != 0"


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted token hashes with their log-odds, and the constants of the null distribution."""

    tokens: np.ndarray
    weights: np.ndarray
    step: float
    rate: float
    k: float
    intercept: float = -4.0
    slope: float = 0.0


def word_tokens(data: np.ndarray, offsets: np.ndarray):
    """A row per word with the hashes of its tokens (0 where it is too short), and the words' borders."""
    words, starts, ends, first = arrays.word_hashes(data, offsets, MARKS, FOLD)
    tokens = np.zeros((len(words), 1 + len(STEMS)), np.uint64)
    tokens[:, 0] = words
    padded = np.concatenate([FOLD[data], np.zeros(8, np.uint8)])
    begins = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))[starts]
    for i, n in enumerate(STEMS, 1):
        stem = arrays.mix((begins << np.uint64(64 - 8 * n)) * arrays.MIX_A + np.uint64(n))
        tokens[:, i] = np.where(ends - starts >= n, stem, 0)
    return tokens, starts, ends, first


def _count_tokens(source):
    """Tokens of each piece with their documents in either class."""
    schema = pa.schema([("token", pa.int64()), ("toxic", pa.int64()), ("clean", pa.int64())])
    for batch in arrays.batches(source):
        for rows, data, offsets in arrays.text_pieces(batch):
            tokens, _, _, first = word_tokens(data, offsets)
            row = np.repeat(np.arange(rows.num_rows), np.diff(first) * tokens.shape[1])
            tokens = tokens.ravel()
            row, tokens = row[tokens != 0], tokens[tokens != 0]
            _, once = np.unique(tokens ^ arrays.mix(row.astype(np.uint64)), return_index=True)
            row, tokens = row[once], tokens[once]
            toxic = rows.column("toxic").to_numpy()[row] > 0
            seen, spot = np.unique(tokens, return_inverse=True)
            counts = [np.bincount(spot[mask], minlength=len(seen)) for mask in (toxic, ~toxic)]
            yield pa.RecordBatch.from_arrays([pa.array(seen.view(np.int64)), *map(pa.array, counts)], schema=schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn a lexicon from the documents whose label is 0 or 1.

    Equal texts count once, as toxic if any copy is; labels of repeated or null ids
    and null labels are ignored. Without toxic examples, nothing is toxic.
    """
    marked = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    marked = marked.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    texts = docs.where("text is not null").select("doc_id", "text")
    text_key = [F.xxhash64("text").alias("a"), F.hash("text").alias("b"), F.length("text").alias("c")]
    ensure_checkpoint_dir(docs.sparkSession)
    arrays.bound_batches(docs.sparkSession)
    single = (
        texts.join(F.broadcast(marked), "doc_id")
        .groupBy(*text_key).agg(F.min("doc_id").alias("doc_id"), F.max("toxic").alias("toxic"))
        .groupBy("doc_id").agg(F.max("toxic").cast("long").alias("toxic"))
        .checkpoint()
    )
    examples = texts.join(F.broadcast(single), "doc_id")
    counts = (
        examples.select("text", "toxic")
        .mapInArrow(_count_tokens, "token long, toxic long, clean long")
        .groupBy("token").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .checkpoint()
    )
    n = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    toxic, clean = float(n.toxic or 0), float(n.clean or 0)
    if not toxic or not clean:
        return ToxicityModel(np.zeros(0, np.uint64), np.zeros(0), 1.0, 1.0, 1.0)
    prior = (F.col("toxic") + F.col("clean")) * PRIOR

    def odds(count: str, total: float):
        return F.log((F.col(count) + prior) / (total + PRIOR * (toxic + clean) - F.col(count) - prior))

    scored = counts.select(
        "token", "clean",
        (odds("toxic", toxic) - odds("clean", clean)).alias("weight"),
        F.sqrt(1 / (F.col("toxic") + prior) + 1 / (F.col("clean") + prior)).alias("spread"),
    )
    lexicon = scored.where((F.col("weight") > LEAST_Z * F.col("spread")) & (F.col("weight") > LEAST_ODDS)).select("token", "weight", "clean").collect()
    tokens = np.array([r.token for r in lexicon], np.int64).view(np.uint64)
    order = np.argsort(tokens)
    weights, shares = np.array([r.weight for r in lexicon]), np.array([(r.clean + 0.5) / (clean + 1) for r in lexicon])
    # One passage may hold many ordinary tokens between two hits, yet not go on for ever.
    step = 0.02
    low, high = 0.0, 50.0
    for _ in range(100):
        rate = (low + high) / 2
        over = float((shares * np.exp(np.minimum(rate * weights, 700))).sum() + (1 - min(shares.sum(), 1)) * math.exp(-rate * step)) > 1
        low, high = (low, rate) if over else (rate, high)
    model = ToxicityModel(tokens[order], weights[order], step, max(low, 0.1), max(float(shares.sum()), 1e-9))
    seen = _scored(examples.select("doc_id", "text"), model).join(F.broadcast(single), "doc_id")
    bins = seen.groupBy((F.round(F.col("surprise") * 4) / 4).alias("x"), "toxic").count().collect()
    return replace(model, **dict(zip(("intercept", "slope"), logistic_curve(*np.array([[r.x, r.toxic, r["count"]] for r in bins], float).T), strict=True)))


def logistic_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Intercept and slope by Newton's method, with a slight pull to zero that keeps separable data finite."""
    design, beta = np.stack([np.ones_like(x), x], axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 0.01 * beta
        curve = (design * (weight * p * (1 - p))[:, None]).T @ design + 0.01 * np.eye(2)
        beta = beta + np.clip(np.linalg.solve(curve, slope), -2, 2)
    # Text without any sign of the label stays below one half, whatever the share of toxic examples.
    return min(float(beta[0]), -0.1), float(beta[1])


def segments(at: np.ndarray, weights: np.ndarray, step: float) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments of a text as first and last token and score.

    Tokens in ``at`` add their weight, every other one takes ``step`` off. This is
    the linear scan with a stack of candidates: a new hit starts a candidate, which
    swallows earlier ones as long as the joint segment scores more than they do. Each
    candidate knows the nearest earlier one that begins lower, the only one it can
    join; where there is none, all earlier ones are final.
    """
    found: list[tuple[int, int, float, float, int]] = []
    stack: list[tuple[int, int, float, float, int]] = []  # first, last, total before, total after, lower neighbour
    total, previous = 0.0, -1
    for i, w in zip(at.tolist(), weights.tolist(), strict=True):
        total -= step * (i - previous - 1)
        first, left, total, previous = i, total, total + w, i
        lower = len(stack) - 1
        while lower >= 0 and stack[lower][2] >= left:
            lower = stack[lower][4]
        while lower >= 0 and stack[lower][3] < total:
            first, _, left, _, further = stack[lower]
            del stack[lower:]
            lower = further
        if lower < 0:
            found += stack
            stack = []
        stack.append((first, i, left, total, lower))
    return [(a, b, right - left) for a, b, left, right, _ in found + stack]


def _score(model: ToxicityModel):
    passage = pa.struct([("start", pa.int32()), ("stop", pa.int32()), ("expected", pa.float64())])
    schema = pa.schema([("doc_id", pa.int64()), ("surprise", pa.float64()), ("passages", pa.list_(passage))])

    def run(source):
        for batch in arrays.batches(source):
            for rows, data, offsets in arrays.text_pieces(batch):
                tokens, starts, ends, first = word_tokens(data, offsets)
                surprise, found = np.zeros(rows.num_rows), [[] for _ in range(rows.num_rows)]
                if len(model.tokens):
                    spot = np.minimum(np.searchsorted(model.tokens, tokens), len(model.tokens) - 1)
                    best = np.where(model.tokens[spot] == tokens, model.weights[spot], 0).max(axis=1)
                    hits = np.flatnonzero(best)
                    row = np.searchsorted(first, hits, "right") - 1
                    for own in np.split(hits, np.flatnonzero(np.diff(row)) + 1) if len(hits) else []:
                        r = int(np.searchsorted(first, own[0], "right")) - 1
                        n = int(first[r + 1] - first[r])
                        for a, b, s in segments(own - first[r], best[own], model.step):
                            expected = model.k * n * math.exp(-model.rate * s)
                            surprise[r] = max(surprise[r], -math.log(expected) if expected else 700.0)
                            if expected <= SIGNIFICANT:
                                found[r].append({"start": int(starts[first[r] + a] - offsets[r]), "stop": int(ends[first[r] + b] - offsets[r]), "expected": expected})
                yield pa.RecordBatch.from_arrays([rows.column("doc_id").cast(pa.int64()), pa.array(surprise), pa.array(found, schema.field(2).type)], schema=schema)

    return run


def _scored(texts: DataFrame, model: ToxicityModel) -> DataFrame:
    arrays.bound_batches(texts.sparkSession)
    return texts.mapInArrow(_score(model), "doc_id long, surprise double, passages array<struct<start: int, stop: int, expected: double>>")


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Score whole texts: ``doc_id``, ``score`` (0 to 1) and the toxic ``passages`` as byte ranges.

    One row per input row. Null and empty texts, like texts without a lexicon
    token, get the lowest score.
    """
    score = 1 / (1 + F.exp(-(F.lit(model.intercept) + model.slope * F.col("surprise"))))
    return _scored(docs.select("doc_id", "text"), model).select("doc_id", score.alias("score"), "passages")


def drop_toxic(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Keep rows, with all their columns, whose text scores under one half."""
    arrays.bound_batches(docs.sparkSession)
    score = _score(model)

    def keep(source):
        for batch in source:
            # Columns may share a name, so the text is found by place.
            texts = pa.RecordBatch.from_arrays([pa.nulls(batch.num_rows, pa.int64()), batch.column(place)], ["doc_id", "text"])
            surprise = np.concatenate([b.column("surprise").to_numpy() for b in score([texts])] or [np.zeros(0)])
            yield batch.filter(pa.array(model.intercept + model.slope * surprise < 0))

    place = docs.columns.index("text")
    return docs.mapInArrow(keep, docs.schema)


def toxicity_report(spark, root: str) -> DataFrame:
    """Score every document; a fifth of the ids, by checksum, is held out of training."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    model = fit_toxicity(docs, spark.read.parquet(f"{root}/labels.parquet").where(LABELS))
    return score_toxicity(docs, model).select(
        "doc_id",
        (F.crc32(F.col("doc_id").cast("string")) % 5 == 0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "passages",
    )
