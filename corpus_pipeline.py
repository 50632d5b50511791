"""Cleaning a document corpus for language-model training, stage by stage.

Each stage takes the documents its predecessor kept and the folder of the tables, and
returns what it keeps. ``run`` stores every result as Parquet and reads it again, so a
failed run loses one stage at most and no plan grows across stages.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import contamination
from tessera.llm.near_duplicates import near_duplicate_classes
from tessera.llm.repeated_text import cut_repeats
from tessera.llm.toxicity import drop_toxic, fit_toxicity
from tessera.llm.word_table import encode_and_decode
from tessera.llm.words import tokenizer_file
from tessera.session import output_path

KEY = "_document"


def toxicity(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that are more likely clean than toxic."""
    return drop_toxic(docs, fit_toxicity(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group, and one of repeated rows.

    Different texts that share an id are documents of their own. Rows without an id stay.
    """
    key = F.col("doc_id").cast("long")
    shared = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id")
    if not shared.isEmpty():
        # Their texts get ids beyond all others.
        own = F.xxhash64("doc_id", "text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
        several = docs.join(shared, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id", "text"])
        alone = docs.join(shared, "doc_id", "left_anti").select(docs.columns)
        rows = alone.withColumn(KEY, key).union(several.withColumn(KEY, own))
    else:
        rows = docs.withColumn(KEY, key)
    classes = near_duplicate_classes(rows.select(F.col(KEY).alias("doc_id"), "text"))
    gone = classes.where("not kept and doc_id is not null").select(F.col("doc_id").alias(KEY)).distinct()
    return rows.join(gone, KEY, "left_anti").select(docs.columns)


def repeated_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut out text that repeats from earlier documents; documents with nothing left but white space go."""
    left = cut_repeats(docs)
    if "n_chars" in left.columns:
        left = left.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return left


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item. Rows without an id stay."""
    leaks = contamination(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of each document, and the text they stand for."""
    coded = encode_and_decode(docs, tokenizer_file("word_bpe_49k.json"))
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids", "decoded")


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_text", repeated_text),
    ("decontamination", decontamination),
    ("tokens", tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take the documents through all stages."""
    docs, folder = spark.read.parquet(f"{sf_dir}/documents.parquet"), output_path(spark, f"corpus_{uuid.uuid4().hex}")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
