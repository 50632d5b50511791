"""Connected components of an edge table, without gathering the graph anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Label every node that has an edge with the smallest node of its component.

    Alternates large-star and small-star steps: each node hands its neighbours
    to the smallest of them until every component is one star. A round is a
    grouped minimum joined back, so a node with very many neighbours is never
    gathered into one row. Rounds are checkpointed and grow with the logarithm
    of the longest path. Edges with a null end and self-loops are ignored.
    Returns ``node`` and ``component``; an empty table gives an empty one.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    u, v = F.least(a, b), F.greatest(a, b)
    stars = (
        edges.where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .select(v.alias("node"), u.alias("to"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        # Large star: every node sends its larger neighbours to its smallest one.
        both = stars.union(stars.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        # Small star: every node sends its smaller neighbours, and itself, to the smallest.
        large = large.distinct()
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(F.struct("node", F.col("least").alias("to")), F.struct(F.col("to").alias("node"), F.col("least").alias("to")))).alias("e"))
        stars = small.select("e.node", "e.to").where("node != to").distinct().checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before:
            return stars.select("node", F.col("to").alias("component")).union(
                stars.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
            )
        before = now
