"""Reading the clinic tables from a folder of Parquet files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources import schemas


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def scan_table(spark: SparkSession, root: str, name: str, columns=None, predicate=None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    ``columns`` and ``predicate`` are applied directly on the scan so Spark
    pushes them into the Parquet reader (column pruning, row-group skipping).
    """
    reader = spark.read
    schema = schemas.TABLES.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(table_path(root, name))
    if predicate is not None:
        df = df.where(predicate if not isinstance(predicate, str) else F.expr(predicate))
    if columns is not None:
        df = df.select(*columns)
    return df


class Tables:
    """Lazy accessor: ``Tables(spark, root).person`` reads person.parquet."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return scan_table(self.spark, self.root, name)

    def get(self, name: str) -> DataFrame:
        return scan_table(self.spark, self.root, name)
