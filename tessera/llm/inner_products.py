"""Exact search for the largest inner products, over buckets of vectors of like length.

A product is the cosine times both lengths. So once a query knows ``k`` products, a
bucket needs a certain cosine at least, given the length of its longest vector:

1. A class holds vectors whose lengths differ by a tenth at most, and is dealt at
   random to buckets of bounded size. Queries come in blocks.
2. The longest vectors of all give each query ``k`` products to begin with. Classes too
   short to beat them are not visited.
3. In a bucket, each query takes the cheaper way to candidates. Length: those long
   enough. Coordinate: those whose value in the query's largest coordinate allows the
   cosine, a range of that sorted coordinate. The higher the cosine, the narrower.
4. Products of candidates are computed in full, and the results of all buckets merged.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET, QUERY_BLOCK, FIRST = 16_384, 16_384, 4_096
#: Lengths in a class differ by this factor at most.
STEP = 1.1
#: Queries multiplied with a bucket at once.
LANES = 256
#: A candidate picked by coordinate costs as much as this many in a row.
PICKED = 20
#: Rounding slack of lengths, cosines and thresholds.
SLACK = 1e-9
NOTHING = np.iinfo(np.int64).min


def exact_products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Inner products of integer rows; raises OverflowError beyond 64 bits."""
    largest = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (queries, vectors)]
    bound = largest[0] * largest[1] * queries.shape[1]
    kind = np.float64 if bound < 2**53 else np.int64 if bound < 2**62 else object
    return (queries.astype(kind) @ vectors.astype(kind).T).astype(np.int64)


class Bucket:
    """Vectors of one length class, in order of their ids."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.rows = ids[order], rows[order]
        self.lengths = np.sqrt((self.rows.astype(np.float64) ** 2).sum(axis=1))
        self.ranges: dict[int, tuple[np.ndarray, np.ndarray]] = {}

    def coordinate(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        """The sorted values of a coordinate, relative to length, and whose they are."""
        if place not in self.ranges:
            values = self.rows[:, place] / np.maximum(self.lengths, 1e-300)
            order = np.argsort(values, kind="stable")
            self.ranges[place] = values[order], order
        return self.ranges[place]

    def candidates(self, query: np.ndarray, length: float, cosine: float) -> np.ndarray | None:
        """The places that the query's largest coordinate leaves, or None if length prunes more cheaply."""
        if cosine <= 0:
            return None
        place = int(np.abs(query).argmax())
        angle, width = math.acos(max(-1.0, min(1.0, query[place] / length))), math.acos(min(1.0, cosine)) + 1e-7
        values, order = self.coordinate(place)
        low, high = np.searchsorted(values, [math.cos(min(math.pi, angle + width)) - SLACK, math.cos(max(0.0, angle - width)) + SLACK])
        return np.sort(order[low:high]) if (high - low) * PICKED < len(order) else None

    def search(self, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, k: int):
        """Yield query ids, vector ids and products: for each query its ``k`` largest that reach ``least``, ties to smaller ids."""
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))
        longest = float(self.lengths.max())
        # A length of zero gives products of zero, whatever the vector.
        needed = np.where(least > 0, least / np.maximum(lengths, 1e-300), 0) * (1 - SLACK)
        together = []
        for lane in np.flatnonzero(needed <= longest).tolist():
            picked = self.candidates(queries[lane], lengths[lane], needed[lane] / longest if longest else 0.0)
            if picked is None:
                together.append(lane)
            else:
                yield from self._best(query_ids[[lane]], queries[[lane]], least[[lane]], k, picked)
        together = np.array(together, np.int64)[np.argsort(-needed[together], kind="stable")] if together else together
        for first in range(0, len(together), LANES):
            lanes = together[first : first + LANES]
            yield from self._best(query_ids[lanes], queries[lanes], least[lanes], k, np.flatnonzero(self.lengths >= needed[lanes].min()))

    def _best(self, query_ids, queries, least, k: int, places: np.ndarray):
        if not len(places):
            return
        ids, products = self.ids[places], exact_products(queries, self.rows[places])
        products[query_ids[:, None] == ids] = NOTHING
        last = np.partition(products, -k, axis=1)[:, [-k]] if k < len(places) else np.full((len(queries), 1), NOTHING)
        above, ties = products > last, products == last
        # Ids ascend, so the first ties are those to keep.
        kept = above | (ties & (np.cumsum(ties, axis=1) <= k - above.sum(axis=1)[:, None]))
        lane, column = np.nonzero(kept & (products >= least[:, None]) & (products != NOTHING))
        yield query_ids[lane], ids[column], products[lane, column]


def _search(k: int):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())])

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        rows = table.column("embedding").combine_chunks()
        return table.column("vec_id").to_numpy(), rows.flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1 if len(rows.flatten()) else 0)

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return schema.empty_table()
        found = list(Bucket(*matrix(vectors)).search(*matrix(queries), queries.column("least").to_numpy(), k))
        return pa.Table.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)], schema=schema) if found else schema.empty_table()

    return run


def _length(vector: Column) -> Column:
    return F.sqrt(F.aggregate(vector, F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double")))


def largest_products(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` vectors with the largest inner product with each query, other than the query's own id.

    Both tables need ``vec_id`` and ``embedding``, an array of integers. Returns
    ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id,
    and a query with fewer candidates gets them all. Rows with a null id or vector, with
    null components, or of another dimension than the query take no part. Of rows that
    share an id, one with the smallest vector counts. Products must fit 64 bits.
    """

    def usable(table: DataFrame) -> DataFrame:
        own = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<long>").alias("embedding"))
        own = own.where(F.col("vec_id").isNotNull() & F.forall("embedding", lambda x: x.isNotNull()))
        return own.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumns({"size": F.size("embedding"), "length": _length(F.col("embedding"))})

    result = "query_id long, vec_id long, score long"
    # A vector of zeros goes with the shortest.
    candidates = usable(vectors).withColumn("class", F.when(F.col("length") > 0, F.ceil(F.log("length") / math.log(STEP))).otherwise(0).cast("int"))
    blocks = -(-max(queries.count(), 1) // QUERY_BLOCK)
    each_block = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    asked = usable(queries).withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))

    first = candidates.orderBy(F.desc("length"), "vec_id").limit(FIRST).withColumn("block", each_block)
    began = first.groupBy("size", "block").cogroup(asked.withColumn("least", F.lit(NOTHING)).groupBy("size", "block")).applyInArrow(_search(k), result)
    least = began.groupBy(F.col("query_id").alias("vec_id")).agg(F.when(F.count("*") == k, F.min("score")).alias("least"))
    asked = asked.join(least, "vec_id", "left").withColumn("least", F.coalesce("least", F.lit(NOTHING)))

    # Lengths of integer vectors span a few hundred classes, whatever the number of rows.
    classes = sorted((row["class"], -(-row["count"] // BUCKET)) for row in candidates.groupBy("class").count().collect())
    known = F.array(*[F.struct(F.lit(c).alias("class"), F.lit(n).alias("buckets")) for c, n in classes]) if classes else F.expr("cast(array() as array<struct<class: int, buckets: int>>)")
    reached = F.filter(known, lambda c: F.col("length") * F.pow(F.lit(STEP), c["class"]) * (1 + SLACK) >= F.col("least"))
    visits = F.flatten(F.transform(reached, lambda c: F.transform(F.sequence(F.lit(0), c["buckets"] - 1), lambda b: F.struct(c["class"].alias("class"), b.cast("int").alias("bucket")))))
    buckets = F.element_at(F.map_from_entries(known), F.col("class")) if classes else F.lit(1)
    left = candidates.withColumn("bucket", F.pmod(F.xxhash64("vec_id"), buckets).cast("int")).withColumn("block", each_block)
    right = asked.withColumn("visit", F.explode(visits)).select("vec_id", "embedding", "least", "size", "block", "visit.class", "visit.bucket")
    keys = ["size", "class", "bucket", "block"]
    found = left.select("vec_id", "embedding", *keys).groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search(k), result)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def quantized(vectors: DataFrame, scale: int = 1024) -> DataFrame:
    """``vec_id`` and ``embedding`` with each component x as floor(scale * x); a vector with a component that isn't finite becomes null."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))).alias("embedding"))


def largest_product_report(spark, root: str) -> DataFrame:
    """The ten largest inner products of every hundredth id with all other vectors."""
    vectors = quantized(spark.read.parquet(f"{root}/embeddings.parquet"))
    return largest_products(vectors, vectors.where("vec_id % 100 = 0"))
