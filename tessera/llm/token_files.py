"""Token ids of a corpus as files of Simple-8b words.

The files are a Parquet dataset, so that any storage Spark reaches can hold them. A
row is a segment: the ids of some consecutive documents in one run of 64-bit words,
the first word of each block, and the documents with their numbers of ids. Segments
are ordered by ``part`` and ``segment``; within them, documents ascend by id.
"""

from __future__ import annotations

import uuid

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm import arrays, simple8b
from tessera.llm.words import text_encoder, tokenizer_file
from tessera.session import output_path

SEGMENT_IDS = 1 << 19
SEGMENT = "part int, segment int, n_ids long, doc_ids array<long>, doc_sizes array<int>, blocks array<int>, words binary"


def _encode(tokenizer: str, end_id: int):
    schema = pa.schema([("part", pa.int32()), ("segment", pa.int32()), ("n_ids", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_sizes", pa.list_(pa.int32())), ("blocks", pa.list_(pa.int32())), ("words", pa.binary())])
    end = np.array([end_id], "<u4").tobytes()

    def run(source):
        encoder, part, segment = text_encoder(tokenizer), TaskContext.get().partitionId(), 0
        docs, ids, held = [], [], 0

        def row():
            flat = np.frombuffer(b"".join(ids), "<u4")
            words, blocks = simple8b.pack(flat)
            columns = [[part], [segment], [len(flat)], [docs], [[len(x) // 4 for x in ids]], [blocks], [words.astype("<u8").tobytes()]]
            return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

        for batch in arrays.batches(source):
            for doc_id, found in zip(batch.column(0).to_pylist(), encoder.encode_column(batch), strict=True):
                docs.append(doc_id)
                ids.append(found + end)
                held += len(ids[-1]) // 4
                if held >= SEGMENT_IDS:
                    yield row()
                    docs, ids, held, segment = [], [], 0, segment + 1
        if docs:
            yield row()

    return run


def write_token_files(docs: DataFrame, path: str, tokenizer: str, end_id: int = 0) -> None:
    """Encode whole texts and write their ids, each document ended by ``end_id``, in order of ``doc_id``.

    A null text is empty. Rows without an id come first; rows with equal ids stay
    next to each other in any order. An existing ``path`` is refused.
    """
    arrays.bound_batches(docs.sparkSession)
    (
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id")
        .mapInArrow(_encode(tokenizer, end_id), SEGMENT)
        .write.parquet(path)
    )


def _decode(source):
    schema = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("ids", pa.binary())])
    for batch in arrays.batches(source):
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            words, blocks = np.frombuffer(row["words"].as_buffer(), "<u8"), row["blocks"].values.to_numpy()
            ids = simple8b.unpack(words, blocks, row["n_ids"].as_py())
            sizes = row["doc_sizes"].values.to_numpy().astype(np.int64)
            ends = np.cumsum(sizes)
            data = np.frombuffer(ids.astype("<u4").tobytes(), np.uint8)
            yield pa.RecordBatch.from_arrays([row["doc_ids"].values, pa.array(row["start"].as_py() + ends - sizes), arrays.binary_array(data, 4 * ends)], schema=schema)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the ids back: ``doc_id``, ``start`` (ids before the document) and ``ids`` (little-endian 32-bit integers)."""
    files = spark.read.schema(SEGMENT).parquet(path)
    sizes = files.groupBy("part").agg(F.sum("n_ids").alias("n"))
    parts = sizes.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    own = Window.partitionBy("part").orderBy("segment")
    segments = files.select("part", "segment", "n_ids").withColumn("inside", F.sum("n_ids").over(own) - F.col("n_ids"))
    # One small row for each segment of some hundred thousand ids.
    starts = segments.join(parts, "part").select("part", "segment", (F.col("before") + F.col("inside")).alias("start"))
    return files.join(starts, ["part", "segment"]).mapInArrow(_decode, "doc_id long, start long, ids binary")


def token_file_report(spark, root: str) -> DataFrame:
    """Write the token files of all documents and list what is read back: place, number and checksum of the ids."""
    path = output_path(spark, f"token_files_{uuid.uuid4().hex}")
    write_token_files(spark.read.parquet(f"{root}/documents.parquet"), path, tokenizer_file("byte_bpe_50k.json"))
    return read_token_files(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
