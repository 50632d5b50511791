"""Price-series analytics: block momentum and position price gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.common import group_sequence, null_safe_join


def bars_from_closes(closes: DataFrame, order=("ts",)) -> DataFrame:
    """Bars of (symbol, close) rows: each opens at the close before it, the first one at its own.

    Adds ``open`` and the bar's ``number`` in its symbol, from 0. One symbol may hold
    most bars and still spreads over many tasks.
    """
    bars = group_sequence(closes, "symbol", list(order), "number", previous={"open": "close"})
    return bars.withColumn("open", F.coalesce("open", "close"))


def block_momentum(bars: DataFrame, n: int = 14, threshold: float = -70.0, order=("ts",)) -> DataFrame:
    """Per symbol and complete block of ``n`` bars: s = sum(close - open), 100 - 100 / (1 + s).

    Bars that have no ``number`` yet are numbered per symbol by ``order``.
    """
    seq = (bars if "number" in bars.columns else group_sequence(bars, "symbol", list(order), "number")).withColumnRenamed("number", "__k")
    blocks = seq.groupBy("symbol", (F.floor(F.col("__k") / n)).cast("int").alias("block")).agg(
        F.sum(F.col("close") - F.col("open")).alias("s"), F.count(F.lit(1)).alias("__n"))
    blocks = blocks.where(F.col("__n") == n).drop("__n")
    last = blocks.groupBy("symbol").agg(F.max("block").alias("__last"))
    indicator = F.when(F.col("s") != -1, F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("s")))
    rows = null_safe_join(blocks, last, "symbol", "inner").withColumn("indicator", indicator)
    return rows.select("symbol", "block", "s", "indicator",
                       F.coalesce(F.col("indicator") < threshold, F.lit(False)).alias("flagged"),
                       (F.col("block") == F.col("__last")).alias("latest"))


def position_price_gap(positions: DataFrame, quotes: DataFrame, tiebreak: str = "quote_id") -> DataFrame:
    """Latest ask (ties by larger ``tiebreak``) minus the average purchase price per held symbol."""
    latest = quotes.groupBy("symbol").agg(F.max(F.struct("ts", tiebreak, "ask")).alias("__q")).select(
        "symbol", F.col("__q.ask").alias("latest_ask"))
    rows = null_safe_join(positions.select("symbol", "average_buy_price"), latest, "symbol")
    return rows.select("symbol", "average_buy_price", "latest_ask",
                       (F.col("latest_ask") - F.col("average_buy_price")).alias("gap"))
