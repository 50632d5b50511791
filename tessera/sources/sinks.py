"""Writing results: published tables, dated snapshots, appended rows and CSV.

A published table is a folder of numbered versions. A run writes its rows as the next
version, which counts once its write is complete; readers take the newest complete
one. So a reader always sees one whole version, also while the table is replaced or
after a run that failed. Older versions stay for readers still at work, until the
table's owner removes what ``older_versions`` lists.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.sources.files import list_names, path_exists

VERSION = "version-"


def _versions(spark: SparkSession, path: str) -> list[str]:
    """Names of all versions, also of broken ones, oldest first."""
    return sorted(n for n in list_names(spark, path) if n.startswith(VERSION)) if path_exists(spark, path) else []


def complete_versions(spark: SparkSession, path: str) -> list[str]:
    """Paths of the versions that were written to the end, oldest first."""
    whole = (f"{path.rstrip('/')}/{name}" for name in _versions(spark, path))
    return [version for version in whole if path_exists(spark, f"{version}/_SUCCESS")]


def older_versions(spark: SparkSession, path: str) -> list[str]:
    """Paths that hold nothing current: the owner of the table may remove them once no reader uses them."""
    current = max(complete_versions(spark, path), default="")
    return [version for name in _versions(spark, path) if (version := f"{path.rstrip('/')}/{name}") < current]


def publish(df: DataFrame, path: str) -> None:
    """Write ``df`` as the newest version of the table at ``path``."""
    names = _versions(df.sparkSession, path)
    number = int(names[-1].split("-")[1]) + 1 if names else 1
    df.write.parquet(f"{path.rstrip('/')}/{VERSION}{number:010d}-{uuid.uuid4().hex}")


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of a published table."""
    versions = complete_versions(spark, path)
    if not versions:
        raise FileNotFoundError(f"no published table at {path}")
    return spark.read.parquet(versions[-1])


def sink_overwrite(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df``; return the table as read back."""
    publish(df, path)
    return read_published(df.sparkSession, path)


def sink_append(df: DataFrame, path: str, load_time=None) -> DataFrame:
    """Append rows (optionally stamped with ``load_time``) to the table at ``path``."""
    if load_time is not None:
        df = df.withColumn("load_time", F.lit(load_time).cast("timestamp_ntz"))
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


CSV_OPTIONS = {
    "header": "true",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def sink_csv(df: DataFrame, path: str) -> DataFrame:
    """Write CSV with a header (microsecond timestamps); return what is read back with the same schema."""
    df.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return df.sparkSession.read.schema(df.schema).options(**CSV_OPTIONS).csv(path)


def update_from_join(target: DataFrame, changes: DataFrame, keys, assignments: dict) -> DataFrame:
    """New snapshot of ``target`` where rows matching ``changes`` on ``keys`` take new values.

    ``changes`` must be unique on ``keys``; ``assignments`` maps a target column
    to a column name of ``changes``.  Unmatched rows keep their values.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    ch = changes.select(*keys, *[F.col(src).alias(f"__new_{dst}") for dst, src in assignments.items()],
                        F.lit(True).alias("__matched"))
    joined = target.join(ch, keys, "left")
    cols = []
    for c in target.columns:
        if c in assignments:
            cols.append(F.when(F.col("__matched"), F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return joined.select(*cols)


def write_snapshot(df: DataFrame, path: str, key_col: str, key_value) -> DataFrame:
    """Write ``df`` as the snapshot ``key_col=key_value`` of a history table and read it back.

    Other snapshots stay untouched, so a job never overwrites the snapshot it
    read, and rerunning with the same key replaces only its own snapshot, also
    when nothing is left in it.
    """
    return sink_overwrite(df, f"{path.rstrip('/')}/{key_col}={key_value}")


def _snapshots(spark: SparkSession, path: str, key_col: str) -> list[str]:
    names = list_names(spark, path) if path_exists(spark, path) else []
    return sorted(n for n in names if n.startswith(f"{key_col}=") and complete_versions(spark, f"{path.rstrip('/')}/{n}"))


def read_snapshots(spark: SparkSession, path: str, key_col: str) -> DataFrame:
    """All snapshots of a history table, each in its newest version, with ``key_col`` as a column."""
    newest = [complete_versions(spark, f"{path.rstrip('/')}/{n}")[-1] for n in _snapshots(spark, path, key_col)]
    if not newest:
        raise FileNotFoundError(f"no snapshots at {path}")
    return spark.read.option("basePath", path).parquet(*newest)


def snapshot_before(spark: SparkSession, path: str, key_col: str, day) -> DataFrame | None:
    """The newest snapshot of a history table dated before ``day``, or None."""
    older = [n for n in _snapshots(spark, path, key_col) if n < f"{key_col}={day}"]
    return read_published(spark, f"{path.rstrip('/')}/{older[-1]}") if older else None
