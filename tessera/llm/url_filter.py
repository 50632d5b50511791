"""Allowing or blocking URLs by rules, and by logistic regression where no rule fits.

The regression sees hashed character n-grams of host and path. It learns from a
small table of labelled URLs by gradient descent, each step a grouped sum over that
table. Everything is DataFrame expressions; the weights are a constant array.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir

BUCKETS, GRAM, STEPS, RATE = 4096, 4, 20, 0.5
#: Labelled URLs that are learned from, at most.
TRAINING_URLS = 2000
#: Rules as host and path, and what they say.
RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block", "net/fr/": "block"}


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule whose host is the URL's or a parent of it, and whose path starts the URL's."""
    cases = []
    for rule in sorted(rules, key=len, reverse=True):
        own, _, rest = rule.partition("/")
        cases.append(F.when(((host == own) | host.endswith("." + own)) & path.startswith("/" + rest), F.lit(rule)))
    return F.coalesce(*cases, F.lit(None).cast("string"))


def buckets(host: Column, path: Column) -> Column:
    """The distinct buckets of the n-grams of host and path, each kind hashed apart."""

    def grams(text: Column, kind: str) -> Column:
        marked = F.concat(F.lit("^"), text, F.lit("$"))
        places = F.sequence(F.lit(1), F.greatest(F.length(marked) - GRAM + 1, F.lit(1)))
        return F.transform(places, lambda i: F.pmod(F.xxhash64(F.lit(kind), F.substring(marked, i, GRAM)), F.lit(BUCKETS)).cast("int"))

    return F.array_distinct(F.concat(grams(host, "host"), grams(path, "path")))


def block_chance(features: Column, weights: list[float]) -> Column:
    """Probability of ``block``; the last weight is the intercept."""
    table = F.from_json(F.lit(json.dumps(weights)), "array<double>")
    total = F.aggregate(features, F.lit(0.0), lambda s, b: s + F.get(table, b))
    return 1 / (1 + F.exp(-(total / F.sqrt(F.size(features)) + weights[-1])))


def fit_urls(labelled: DataFrame) -> list[float]:
    """Weights learned from ``host``, ``path`` and ``verdict``; all zero for an empty table.

    Of more than ``TRAINING_URLS`` different rows, a sample by hash counts.
    """
    ensure_checkpoint_dir(labelled.sparkSession)
    chosen = labelled.where("verdict in ('allow', 'block')").select("host", "path", "verdict").distinct()
    chosen = chosen.orderBy(F.xxhash64("host", "path"), "host", "path", "verdict").limit(TRAINING_URLS)
    table = chosen.select((F.col("verdict") == "block").cast("double").alias("y"), buckets(F.col("host"), F.col("path")).alias("features")).coalesce(1).checkpoint()
    weights, squares = [0.0] * (BUCKETS + 1), [1e-6] * (BUCKETS + 1)
    for _ in range(STEPS):
        error = table.select("features", (F.col("y") - block_chance(F.col("features"), weights)).alias("error"))
        spread = error.select(F.explode(F.array_append("features", F.lit(BUCKETS))).alias("bucket"), "error")
        for bucket, slope in spread.groupBy("bucket").agg(F.sum("error")).collect():
            # Steps shrink with the slopes seen so far, so rare and frequent n-grams learn alike.
            squares[bucket] += slope * slope
            weights[bucket] += RATE * slope / squares[bucket] ** 0.5
    return weights


def filter_urls(pages: DataFrame, weights: list[float], rules: dict[str, str] = RULES) -> DataFrame:
    """A verdict for each URL: the rule's, else ``block`` where that is likelier than not.

    ``pages`` needs ``page_id`` and ``url``; other columns are ignored. A null URL, or
    one without ``://``, has an empty host and path. One row per input row.
    """
    parts = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), rules))
    chance = block_chance(buckets(F.col("host"), F.col("path")), weights)
    verdict = F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()], F.when(chance > 0.5, "block").otherwise("allow"))
    return ruled.select("page_id", "host", "path", "rule", verdict.alias("verdict"))


def url_filter_report(spark, root: str) -> DataFrame:
    """Judge the URL of every page; those that a rule decides are the labelled examples for the others."""
    pages = spark.read.parquet(f"{root}/pages.parquet").select("page_id", "url")
    parts = pages.select(host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    ruled = parts.withColumn("rule", fitting_rule(F.col("host"), F.col("path"), RULES))
    labelled = ruled.withColumn("verdict", F.coalesce(*[F.when(F.col("rule") == r, F.lit(v)) for r, v in RULES.items()]))
    return filter_urls(pages, fit_urls(labelled))
