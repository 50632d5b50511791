"""Skew-safe building blocks shared by the operators.

Per-key aggregates are computed with ``groupBy`` (partial aggregation runs
before the shuffle, so a hot key costs one small row per map task) and joined
back, instead of a window over the key, which would put every row of a hot key
into one task.  Adaptive execution can split a skewed join; it cannot split a
window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import ensure_checkpoint_dir


def _keys(keys) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def null_safe_join(left: DataFrame, right: DataFrame, keys, how: str = "left") -> DataFrame:
    """Join on ``keys`` treating NULL as equal to NULL; one copy of the keys is kept."""
    keys = _keys(keys)
    r = right.select(*[F.col(k).alias(f"__k_{k}") for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"__k_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, how).drop(*[f"__k_{k}" for k in keys])


def attach_aggs(df: DataFrame, keys, *aggs: Column, null_keys: bool = False) -> DataFrame:
    """Add group aggregates to every row (a window aggregate, as aggregate-and-join)."""
    keys = _keys(keys)
    grouped = df.groupBy(*keys).agg(*aggs)
    if null_keys:
        return null_safe_join(df, grouped, keys, "left")
    return df.join(grouped, on=keys, how="left")


def first_per_group(df: DataFrame, keys, order: Sequence[Column], last: bool = False) -> DataFrame:
    """One row per key: the row that is smallest (or largest) by ``order``.

    ``order`` must end with a unique key so the pick is deterministic.  Runs
    as an aggregate of ``min(struct(order..., row))`` so it is skew-safe.
    """
    keys = _keys(keys)
    payload = [c for c in df.columns if c not in keys]
    packed = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order)],
                      F.struct(*payload).alias("__row"))
    agg = F.max(packed) if last else F.min(packed)
    return df.groupBy(*keys).agg(agg.alias("__pick")).select(*keys, "__pick.__row.*")


def group_sequence(df: DataFrame, group_cols, order_cols: Sequence[str], out: str = "seq",
                   previous: dict[str, str] | None = None, sums: dict[str, Column] | None = None) -> DataFrame:
    """0-based position of each row within its group by ``order_cols`` (unique per group).

    A plain ``row_number`` window sends a whole group to one task.  Here the
    rows are range-partitioned on (group, order) so a large group is spread
    over many tasks; each task numbers its own slice, and a group that crosses
    slice boundaries adds the row counts of its earlier slices.  Only groups at
    a slice edge can cross, so that offset table has at most two rows per
    slice and is broadcast. ``previous`` maps new columns to those whose value in the
    row before they take; a slice's last row is carried into the next one. ``sums`` maps
    new columns to whole numbers to be summed over all rows before.
    """
    previous, sums = previous or {}, sums or {}
    group_cols = _keys(group_cols)
    spark = df.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n_parts, *group_cols, *order_cols)
              .withColumn("__slice", F.spark_partition_id()))
    local_w = Window.partitionBy("__slice", *group_cols).orderBy(*order_cols)
    ranged = ranged.withColumn("__local", F.row_number().over(local_w) - 1)
    ranged = ranged.withColumns({new: F.lag(F.struct(old)).over(local_w) for new, old in previous.items()})
    before = local_w.rowsBetween(Window.unboundedPreceding, -1)
    ranged = ranged.withColumns({f"__own_{new}": value.cast("long") for new, value in sums.items()})
    ranged = ranged.withColumns({new: F.coalesce(F.sum(f"__own_{new}").over(before), F.lit(0)) for new in sums})
    # The numbered slices feed three branches below; a reliable checkpoint
    # in the session's checkpoint folder computes the input and its range
    # shuffle once and gives each branch a short lineage that survives the
    # loss of an executor.
    ensure_checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    gstruct = F.struct(*[F.col(c) for c in group_cols])
    edges = (ranged.groupBy("__slice").agg(F.min(gstruct).alias("lo"), F.max(gstruct).alias("hi"))
             .select(F.explode(F.array("lo", "hi")).alias("g")).select("g.*").distinct())
    edge_counts = (null_safe_join(ranged, F.broadcast(edges), group_cols, "left_semi")
                   .groupBy("__slice", *group_cols).agg(F.count(F.lit(1)).alias("__n"), *[
                       F.max_by(F.struct(old), "__local").alias(f"__last_{new}") for new, old in previous.items()], *[
                       F.sum(f"__own_{new}").alias(f"__sum_{new}") for new in sums]))
    prior_w = (Window.partitionBy(*group_cols).orderBy("__slice")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = (edge_counts.withColumn("__offset", F.coalesce(F.sum("__n").over(prior_w), F.lit(0)))
               .withColumns({f"__last_{new}": F.last(f"__last_{new}").over(prior_w) for new in previous})
               .withColumns({f"__sum_{new}": F.sum(f"__sum_{new}").over(prior_w) for new in sums})
               .drop("__n"))
    out_df = null_safe_join(ranged, F.broadcast(offsets), ["__slice", *group_cols], "left")
    out_df = out_df.withColumns({new: F.coalesce(new, f"__last_{new}")[old] for new, old in previous.items()})
    out_df = out_df.withColumns({new: F.col(new) + F.coalesce(f"__sum_{new}", F.lit(0)) for new in sums})
    return (out_df.withColumn(out, (F.coalesce(F.col("__offset"), F.lit(0)) + F.col("__local")).cast("long"))
            .drop("__slice", "__local", "__offset", *[f"__last_{new}" for new in previous],
                  *[f"__{kind}_{new}" for new in sums for kind in ("own", "sum")]))
