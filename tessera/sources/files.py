"""Folders of dated exports."""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

PERIOD_STAMP = r"\d{4}-\d{2}"  # year-month stamp in an export's name


def list_names(spark: SparkSession, root: str) -> list[str]:
    """Names of the entries directly under ``root`` (a metadata listing on the driver)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [s.getPath().getName() for s in fs.listStatus(path)]


def path_exists(spark: SparkSession, path: str) -> bool:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)


def latest_dated_name(names, stamp: str = PERIOD_STAMP) -> str | None:
    dated = [n for n in names if re.search(stamp, n) and not n.startswith(("_", "."))]
    return max(dated) if dated else None


def scan_dated_files(spark: SparkSession, root: str, schema: StructType, stamp: str = PERIOD_STAMP,
                     fmt: str = "csv", **options) -> DataFrame:
    """Read only the export whose name carries a period stamp and is greatest by name."""
    name = latest_dated_name(list_names(spark, root), stamp)
    if name is None:
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema).format(fmt)
    for k, v in {"header": "true", **options}.items():
        reader = reader.option(k, v)
    return reader.load(f"{root.rstrip('/')}/{name}")


def convert_columns(df: DataFrame, types: dict[str, str], drop_errors: bool = True) -> DataFrame:
    """Convert text columns to ``types`` (column -> Spark SQL type name).

    A value that does not convert becomes NULL; with ``drop_errors`` its row is
    dropped instead, as spreadsheet-style imports do with error rows.  Empty
    and missing values stay NULL and keep their row.  Read the export with
    string columns first: a typed CSV read would turn bad values into NULL
    without telling them apart from empty ones.
    """
    converted = {c: F.col(c).try_cast(t) for c, t in types.items()}
    out = df.withColumns(converted)
    if not drop_errors:
        return out
    bad = [F.col(c).isNotNull() & (F.trim(F.col(c).cast("string")) != "") & converted[c].isNull() for c in types]
    if not bad:
        return out
    return df.where(~reduce(lambda a, b: a | b, bad)).withColumns(converted)
