"""Streaming ingest of landed call-tracking pages.

Pages are read as they land with a declared schema and flattened like the batch
extract. Overlapping pulls deliver the same call again, days or months later, so
each micro-batch writes only ids that the call table lacks. The table is filed by
the day a call started, and copies of a call share that day; a batch therefore looks
at its own days only, and no call is ever too late. Progress lives in the checkpoint.
A batch that is repeated after a crash finds what it had written and adds the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.sources.files import list_names, path_exists
from tessera.sources.pages import CALL_OUTPUT, CALL_PAGE, flatten_call_pages

DAY = "call_day"
# Where calls without a readable start are filed.
NO_DAY = "1970-01-01"


def call_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(CALL_PAGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return flatten_call_pages(reader.json(landing))


def append_new_calls(calls: DataFrame, table: str) -> None:
    """Add the calls whose id ``table`` does not hold yet; rows without an id are left out."""
    spark = calls.sparkSession
    day = F.coalesce(F.to_date("start_time"), F.lit(NO_DAY).cast("date"))
    fresh = calls.where("id is not null").dropDuplicates(["id"]).withColumn(DAY, day).persist()
    try:
        added = fresh
        if path_exists(spark, table) and any(n.startswith(f"{DAY}=") for n in list_names(spark, table)):
            # The days of a batch prune the table's folders.
            days = [r[0] for r in fresh.select(DAY).distinct().collect()]
            stored = spark.read.schema(fresh.schema).parquet(table).where(F.col(DAY).isin(days)).select("id")
            added = fresh.join(stored, "id", "left_anti")
        added.select(*fresh.columns).hint("rebalance", DAY).write.mode("append").partitionBy(DAY).parquet(table)
    finally:
        fresh.unpersist()


def stored_calls(spark: SparkSession, table: str) -> DataFrame:
    """The call table that the stream maintains, one row per call id."""
    return spark.read.parquet(table).select(*CALL_OUTPUT)


def ingest_calls(spark: SparkSession, landing: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None,
                 available_now: bool = True) -> StreamingQuery:
    """Append the calls landing in ``landing`` to the Parquet table ``table``, each id once.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps running until stopped.
    """
    writer = (call_stream(spark, landing, max_files_per_trigger).writeStream
              .foreachBatch(lambda batch, _: append_new_calls(batch, table)).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query
