"""Contact histories maintained from a stream of patient change rows.

Each micro-batch is merged into the previous snapshot and written as the
snapshot ``batch_id=N`` of one combined history table (kind 'email' or
'phone').  A replayed batch rewrites its own snapshot from the same previous
snapshot, so recovery after a restart changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.contact import email_rule
from tessera.operators.common import first_per_group
from tessera.operators.history import diff_phone_rows, is_current_phone
from tessera.operators.identity import phone_directory
from tessera.sources.files import list_names, path_exists
from tessera.sources.schemas import PERSON
from tessera.sources.sinks import read_published, write_snapshot

HISTORY_COLUMNS = ["person_id", "kind", "value", "slot", "status", "changed_at", "modify_date"]
HISTORY_SCHEMA = ("person_id bigint, kind string, value string, slot int, status string, "
                  "changed_at timestamp_ntz, modify_date timestamp_ntz")


def previous_snapshot(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The newest snapshot older than ``batch_id``, or an empty history."""
    # Before the first batch there is no table. Any other fault must stop the batch.
    names = list_names(spark, root) if path_exists(spark, root) else []
    ids = sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))
    older = [i for i in ids if i < batch_id]
    if not older:
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return read_published(spark, f"{root.rstrip('/')}/batch_id={older[-1]}").select(*HISTORY_COLUMNS)


def merge_contact_batch(history: DataFrame, people: DataFrame) -> DataFrame:
    """Apply one batch of person rows (latest change per person wins) to the combined history."""
    stamp = F.coalesce("modify_timestamp", "create_timestamp")
    latest = first_per_group(people.withColumn("__t", stamp), "person_id", [F.col("__t"), F.col("create_timestamp")],
                             last=True)
    seen = history.groupBy("person_id").agg(F.max("changed_at").alias("__seen"))
    latest = latest.join(seen, "person_id", "left").where(F.col("__seen").isNull() | (F.col("__t") >= F.col("__seen")))
    changed = latest.select("person_id", "__t", (F.col("__seen").isNull()).alias("__new_person"))
    # A number that was added or replaced another is as current as a first one.
    current = history.where(is_current_phone())

    # e-mail: a valid, different address replaces the current one
    e = F.lower(F.trim("email_address"))
    emails = latest.where(email_rule("email_address").isNull()).select("person_id", e.alias("value"), "__t")
    cur_email = current.where(F.col("kind") == "email").select("person_id", F.col("value").alias("__cur"))
    emails = emails.join(cur_email, "person_id", "left").where(
        F.col("__cur").isNull() | (F.col("value") != F.col("__cur")))
    email_inserts = emails.select("person_id", F.lit("email").alias("kind"), "value",
                                  F.lit(None).cast("int").alias("slot"), F.lit(None).cast("string").alias("status"),
                                  F.col("__t").alias("changed_at"), F.lit(None).cast("timestamp_ntz").alias("modify_date"))
    email_outdated = emails.where(F.col("__cur").isNotNull()).select(
        "person_id", F.lit("email").alias("kind"), F.col("__cur").alias("value"), F.col("__t").alias("__stamp"),
        F.lit("outdated").alias("__status"), F.lit(None).cast("int").alias("__new_slot"))

    # phones: diff the person's new directory rows with their current phone rows
    new_rows = phone_directory(latest.drop("__t", "__seen"), include_cell=True).select("person_id", "phone", "slot")
    old_rows = (current.where(F.col("kind") == "phone").join(changed.select("person_id"), "person_id", "left_semi")
                .select("person_id", F.col("value").alias("phone"), "slot"))
    diff = diff_phone_rows(old_rows, new_rows).join(changed, "person_id", "inner")
    phone_old = diff.where(F.col("old_phone").isNotNull()).select(
        "person_id", F.lit("phone").alias("kind"), F.col("old_phone").alias("value"), F.col("__t").alias("__stamp"),
        F.when(F.col("change") == "updated_phone", F.lit("outdated"))
        .when(F.col("change") == "scrubbed", F.lit("scrubbed")).alias("__status"),
        F.when(F.col("change") == "reclass", F.col("new_slot")).alias("__new_slot"))
    phone_inserts = diff.where(F.col("change").isin("updated_phone", "new_phone")).select(
        "person_id", F.lit("phone").alias("kind"), F.col("new_phone").alias("value"), F.col("new_slot").alias("slot"),
        F.when(~F.col("__new_person"), F.col("change")).alias("status"), F.col("__t").alias("changed_at"),
        F.lit(None).cast("timestamp_ntz").alias("modify_date"))

    updates = email_outdated.unionByName(phone_old)
    h = history.join(updates, ["person_id", "kind", "value"], "left")
    hit = is_current_phone() & F.col("__stamp").isNotNull()
    h = h.select("person_id", "kind", "value",
                 F.when(hit & F.col("__new_slot").isNotNull(), F.col("__new_slot")).otherwise(F.col("slot")).alias("slot"),
                 F.when(hit, F.coalesce("__status", "status")).otherwise(F.col("status")).alias("status"),
                 F.when(hit, F.col("__stamp")).otherwise(F.col("changed_at")).alias("changed_at"),
                 F.when(hit, F.col("__stamp")).otherwise(F.col("modify_date")).alias("modify_date"))
    return h.unionByName(email_inserts).unionByName(phone_inserts).select(*HISTORY_COLUMNS)


def contact_batch_writer(history_root: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev = previous_snapshot(spark, history_root, batch_id)
        write_snapshot(merge_contact_batch(prev, batch), history_root, "batch_id", int(batch_id))
    return apply


def maintain_contact_history(spark: SparkSession, changes_dir: str, history_root: str, checkpoint: str,
                             max_files_per_trigger: int | None = None, available_now: bool = True) -> StreamingQuery:
    """Run the change stream (Parquet person rows landing in ``changes_dir``) into the history."""
    reader = spark.readStream.schema(PERSON)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(changes_dir)
    writer = stream.writeStream.foreachBatch(contact_batch_writer(history_root)).option("checkpointLocation",
                                                                                          checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def latest_history(spark: SparkSession, history_root: str) -> DataFrame:
    names = list_names(spark, history_root)
    ids = sorted(int(n.split("=", 1)[1]) for n in names if n.startswith("batch_id="))
    return read_published(spark, f"{history_root.rstrip('/')}/batch_id={ids[-1]}")
