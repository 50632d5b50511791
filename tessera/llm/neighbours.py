"""Nearest vectors by cosine with vantage-point trees.

Vectors are dealt at random to shards of bounded size, and each shard builds a tree:
a node keeps one vector, its vantage point, and splits the others by their distance
to it. On unit vectors, the smaller distance is the larger cosine. A search skips a
branch if the triangle inequality, relaxed by ``factor``, shows nothing nearer in it:
a factor of one gives exact results, a smaller one skips more. Queries go through a
tree together in blocks. Each query merges the nearest ones of all shards.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARD, QUERY_BLOCK, LEAF = 16_384, 16_384, 64
#: Rounding slack of distances.
SLACK = 1e-7


class VantageTree:
    """A tree over unit vectors; equal vectors share a place and are told apart by id afterwards."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        self.order = np.arange(len(vectors))
        self.root = self._build(0, len(vectors))

    def _build(self, start: int, stop: int):
        if stop - start <= LEAF:
            return start, stop
        own = self.order[start:stop]
        distance = np.linalg.norm(self.vectors[own[1:]] - self.vectors[own[0]], axis=1)
        ranked = np.argsort(distance, kind="stable")
        own[1:], distance = own[1:][ranked], distance[ranked]
        half = len(ranked) // 2
        near, far = (distance[0], distance[half - 1]), (distance[half], distance[-1])
        middle = start + 1 + half
        return start, near, self._build(start + 1, middle), far, self._build(middle, stop)

    def search(self, queries: np.ndarray, k: int, factor: float, skip: np.ndarray) -> list[np.ndarray]:
        """For each query, the places that may be among its ``k`` nearest, ties included.

        ``skip`` is the place of a query's own vector, or -1.
        """
        best = np.full((len(queries), k), np.inf)
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

        def offer(lanes: np.ndarray, places: np.ndarray, distance: np.ndarray) -> None:
            distance = np.where(places == skip[lanes, None], np.inf, distance)
            best[lanes] = np.partition(np.concatenate([best[lanes], distance], axis=1), k - 1, axis=1)[:, :k]
            lane, column = np.nonzero(distance <= best[lanes, -1:] + SLACK)
            hit = distance[lane, column]
            found.append((lanes[lane], places[lane, column] if places.shape[0] > 1 else places[0, column], hit))

        def visit(node, lanes: np.ndarray) -> None:
            if not len(lanes):
                return
            if len(node) == 2:
                own = self.order[node[0] : node[1]]
                squares = 2 - 2 * queries[lanes] @ self.vectors[own].T
                offer(lanes, own[None, :], np.sqrt(np.maximum(squares, 0)))
                return
            at, near, inner, far, outer = node
            point = self.order[at]
            distance = np.linalg.norm(queries[lanes] - self.vectors[point], axis=1)
            offer(lanes, np.array([[point]]), distance[:, None])
            inside = distance <= (near[1] + far[0]) / 2
            for first in (True, False):
                for (low, high), child, here in ((near, inner, inside), (far, outer, ~inside)):
                    chosen = here == first
                    bound = np.maximum(low - distance[chosen], distance[chosen] - high)
                    visit(child, lanes[chosen][bound <= factor * best[lanes[chosen], -1] + SLACK])

        visit(self.root, np.arange(len(queries)))
        lanes, places, distance = (np.concatenate(x) for x in zip(*found, strict=True))
        keep = distance <= best[lanes, -1] + SLACK
        lanes, places = lanes[keep], places[keep]
        order = np.argsort(lanes, kind="stable")
        return np.split(places[order], np.searchsorted(lanes[order], np.arange(1, len(queries))))


def _search(k: int, factor: float):
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        column = table.column("embedding").combine_chunks()
        rows = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(table.num_rows, -1)
        return table.column("vec_id").to_numpy(), rows

    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        if not vectors.num_rows or not queries.num_rows:
            return schema.empty_table()
        ids, rows = matrix(vectors)
        order = np.argsort(ids, kind="stable")
        ids, rows = ids[order], rows[order]
        query_ids, asked = matrix(queries)
        # Of equal vectors, only the first ids can be among the nearest: one more than k, as one may be the query.
        _, group = np.unique(rows.view([("", rows.dtype)] * rows.shape[1]).ravel(), return_inverse=True)
        by_group = np.argsort(group, kind="stable")
        rank = np.arange(len(group)) - np.searchsorted(group[by_group], group[by_group])
        few = np.sort(by_group[rank <= k])
        ids, rows = ids[few], rows[few]
        lengths, asked_lengths = np.sqrt((rows * rows).sum(axis=1)), np.sqrt((asked * asked).sum(axis=1))
        spot = np.minimum(np.searchsorted(ids, query_ids), len(ids) - 1)
        own = np.where(ids[spot] == query_ids, spot, -1)
        places = VantageTree(rows / lengths[:, None]).search(asked / asked_lengths[:, None], k, factor, own)
        result = []
        for q, found in enumerate(places):
            found = np.unique(found[ids[found] != query_ids[q]])
            score = (rows[found] * asked[q]).sum(axis=1) / (lengths[found] * asked_lengths[q])
            top = np.lexsort([ids[found], -score])[:k]
            result.append((np.full(len(top), query_ids[q]), ids[found][top], score[top]))
        return pa.Table.from_arrays([pa.array(np.concatenate(x)) for x in zip(*result, strict=True)], schema=schema)

    return run


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, factor: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the largest cosine for each query, other than the query's own id.

    Both tables need ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank`` (from
    1), ``vec_id`` and ``score``; ties go to the smaller id, and a query with fewer
    candidates gets them all. Rows with a null id or vector, with null, infinite or
    NaN components, of length zero, or of another dimension than the query take no
    part. Of rows that share an id, one with the smallest vector counts.
    """

    def usable(table: DataFrame) -> DataFrame:
        own = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
        finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        own = own.where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0))
        return own.groupBy("vec_id").agg(F.min("embedding").alias("embedding")).withColumn("size", F.size("embedding"))

    candidates, asked = usable(vectors), usable(queries)
    shards = -(-max(candidates.count(), 1) // SHARD)
    blocks = -(-max(asked.count(), 1) // QUERY_BLOCK)
    each_block, each_shard = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (blocks, shards))
    left = candidates.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")).withColumn("block", each_block)
    right = asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).withColumn("shard", each_shard)
    keys = ["size", "shard", "block"]
    near = left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(_search(k, factor), "query_id long, vec_id long, score double")
    best = F.slice(F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("order"), "vec_id", "score"))), 1, k)
    return near.groupBy("query_id").agg(best.alias("best")).select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", "hit.score"
    )


def nearest_vector_report(spark, root: str) -> DataFrame:
    """The five nearest vectors for every fiftieth id."""
    vectors = spark.read.parquet(f"{root}/embeddings.parquet")
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
