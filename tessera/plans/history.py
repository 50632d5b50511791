"""Contact-history jobs: daily changes, e-mail and phone histories, phone clean-up."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.dates import as_date
from tessera.operators import history as T
from tessera.operators.identity import phone_directory
from tessera.operators.quality import normalize_phones, PHONE_COLUMNS
from tessera.session import output_path
from tessera.sources.files import path_exists
from tessera.sources.sinks import sink_append, sink_overwrite, snapshot_before, update_from_join, write_snapshot
from tessera.sources.tables import Tables

DAY = "2024-01-14"
SEED_DAY = "2024-01-01"
AS_OF = "2024-01-15"


def run_changed_rows(spark, root):
    return T.changed_rows(Tables(spark, root).person, DAY)


def run_email_history_seed(spark, root):
    return T.email_history_seed(Tables(spark, root).person, SEED_DAY)


def email_history(person: DataFrame, seed_day=SEED_DAY, as_of=AS_OF) -> DataFrame:
    """History after applying the changes of every day from seed_day - 1 to as_of - 1."""
    seed = T.email_history_seed(person, seed_day)
    changes = T.changes_between(person, as_date(seed_day) - dt.timedelta(days=1),
                                as_date(as_of) - dt.timedelta(days=1))
    return T.email_history_merge(seed, changes)


def publish_email_history(spark: SparkSession, root: str, seed_day=SEED_DAY, as_of=AS_OF,
                          out_dir: str | None = None) -> DataFrame:
    base = out_dir or output_path(spark, "contact_history")
    merged = email_history(Tables(spark, root).person, seed_day, as_of)
    return write_snapshot(merged, f"{base}/email_history", "run_date", as_date(as_of))


def run_email_history_merge(spark, root):
    return publish_email_history(spark, root)


def run_email_verification_queue(spark, root):
    return T.email_verification_queue(email_history(Tables(spark, root).person), DAY)


def default_phone_history(person: DataFrame) -> DataFrame:
    return T.phone_history_from_directory(phone_directory(person, include_cell=True), "2024-01-01")


def run_phone_change_diff(spark, root):
    person = Tables(spark, root).person
    return T.phone_change_diff(default_phone_history(person), person, DAY)


def publish_phone_history(spark: SparkSession, root: str, day=DAY, history: DataFrame | None = None,
                          out_dir: str | None = None) -> DataFrame:
    """Merge a day's changes into ``history`` and store the result as the snapshot of the next day.

    Without ``history``, the run starts from the newest snapshot before its own, so a
    day that is run again gives the same snapshot; the first run starts from the directory.
    """
    person = Tables(spark, root).person
    as_of = as_date(day) + dt.timedelta(days=1)
    path = f"{out_dir or output_path(spark, 'contact_history')}/phone_history"
    if history is None:
        history = snapshot_before(spark, path, "run_date", as_of)
    if history is None:
        history = default_phone_history(person)
    return write_snapshot(T.phone_history_merge(history, person, day, as_of), path, "run_date", as_of)


def run_phone_history_merge(spark, root):
    return publish_phone_history(spark, root)


def snapshot_days(snapshots: DataFrame) -> list[dt.date]:
    """The dates of the daily snapshots, which the calendar bounds, in order."""
    return [r.snapshot_date for r in snapshots.select("snapshot_date").distinct().orderBy("snapshot_date").collect()]


def publish_phone_replay(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Rebuild the phone history from all daily snapshots and check it against daily merges.

    The rebuilt history is stored as a snapshot of the last day. The same days are then
    merged one run at a time, each from the stored result of the last, and rows that
    only one of the two histories has are stored in ``phone_replay_differences``.
    """
    snapshots = Tables(spark, root).contact_snapshots
    base = out_dir or output_path(spark, "contact_history")
    rebuilt, days = T.replay_phone_history(snapshots), snapshot_days(snapshots)
    if not days:
        return rebuilt
    rebuilt = write_snapshot(rebuilt, f"{base}/phone_replay", "run_date", days[-1])
    merged = rebuilt.limit(0)
    for day in days:
        merged = T.merge_phone_snapshot(merged, snapshots.where(F.col("snapshot_date") == F.lit(day)), day)
        merged = write_snapshot(merged, f"{base}/phone_daily_merge", "run_date", day)
    sink_overwrite(T.rows_on_one_side(rebuilt, merged), f"{base}/phone_replay_differences")
    return rebuilt


def run_phone_history_replay(spark, root):
    return publish_phone_replay(spark, root)


def load_email_log(spark: SparkSession, snapshots: DataFrame, path: str) -> DataFrame:
    """Append the new addresses of each snapshot date to the log at ``path``; return the whole log.

    Each date is a load of its own. Loading a date again appends nothing.
    """
    log = spark.createDataFrame([], "person_id bigint, email string, load_time timestamp_ntz")
    if path_exists(spark, path):
        log = spark.read.schema(log.schema).parquet(path)
    for day in snapshot_days(snapshots):
        fresh = T.new_email_addresses(log, snapshots.where(F.col("snapshot_date") == F.lit(day)), day)
        log = sink_append(fresh, path, dt.datetime.combine(day, dt.time()))
    return log.select("person_id", "load_time", "email")


def run_email_verification_log(spark, root):
    """Build a new log from all snapshots."""
    return load_email_log(spark, Tables(spark, root).contact_snapshots, output_path(spark, f"email_log_{uuid.uuid4().hex}"))


def publish_person_phones(spark: SparkSession, root: str, run_date=AS_OF, out_dir: str | None = None) -> DataFrame:
    """New person snapshot whose phone columns hold their normalised form."""
    person = Tables(spark, root).person
    changes = normalize_phones(person)
    updated = update_from_join(person, changes, "person_id", {c: c for c in PHONE_COLUMNS})
    base = out_dir or output_path(spark, "person_snapshots")
    return write_snapshot(updated, base, "run_date", as_date(run_date)).select(*person.columns)


def run_update_person_phones(spark, root):
    return publish_person_phones(spark, root)


# DuckDB statements of what the daily-change pick and the e-mail seed return.
CHANGED_ROWS_SQL = """
SELECT person_id,
  CASE WHEN create_timestamp >= TIMESTAMP '2024-01-14 00:00:00' THEN 'created' ELSE 'modified' END AS change,
  email_address, home_phone, sec_home_phone, day_phone, alt_phone, cell_phone, create_timestamp, modify_timestamp
FROM person
WHERE (create_timestamp >= TIMESTAMP '2024-01-14 00:00:00' AND create_timestamp < TIMESTAMP '2024-01-15 00:00:00')
   OR (modify_timestamp >= TIMESTAMP '2024-01-14 00:00:00' AND modify_timestamp < TIMESTAMP '2024-01-15 00:00:00')
"""


def _email_seed_sql(validate_emails_sql: str) -> str:
    return f"""
WITH v AS ({validate_emails_sql})
SELECT p.person_id, lower(trim(p.email_address)) AS email, true AS email_validity,
  TIMESTAMP '2024-01-01 00:00:00' AS insert_date, coalesce(p.modify_timestamp, p.create_timestamp) AS record_date,
  CAST(NULL AS VARCHAR) AS status, CAST(NULL AS TIMESTAMP) AS modify_date
FROM person p JOIN v ON p.person_id = v.person_id
WHERE p.create_timestamp < TIMESTAMP '2023-12-31 00:00:00' AND v.is_valid
"""


def _seed_sql() -> str:
    from tessera.plans.quality import VALIDATE_EMAILS_SQL
    return _email_seed_sql(VALIDATE_EMAILS_SQL)


EMAIL_HISTORY_SEED_SQL = _seed_sql()
