"""Contact change history: daily changed patients, e-mail and phone histories.

Histories are slowly changing tables: a row with NULL status is a person's
current value; replaced values keep their row with a status and a modify
date.  In the phone history, added numbers are current too and say how they came.  Each run produces a new snapshot from the previous one and a batch of
changes; nothing is updated in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.contact import email_rule
from tessera.functions.dates import as_date
from tessera.operators.identity import phone_directory, usable_phones
from tessera.session import materialize

CONTACT_COLUMNS = ["email_address", "home_phone", "sec_home_phone", "day_phone", "alt_phone", "cell_phone"]
EMAIL_HISTORY_COLUMNS = ["person_id", "email", "email_validity", "insert_date", "record_date", "status",
                         "modify_date"]
PHONE_HISTORY_COLUMNS = ["person_id", "phone", "slot", "create_date", "modify_date", "status"]


def midnight(day) -> F.Column:
    return F.lit(dt.datetime.combine(as_date(day), dt.time())).cast("timestamp_ntz")


def changes_between(person: DataFrame, first_day, last_day) -> DataFrame:
    """One row per person and day in [first_day, last_day] on which they were created or modified.

    Equivalent to running the daily change pick once per day, in one scan.
    """
    lo, hi = as_date(first_day), as_date(last_day)
    start, stop = midnight(lo), midnight(hi + dt.timedelta(days=1))
    person = person.where(((F.col("create_timestamp") >= start) & (F.col("create_timestamp") < stop))
                          | ((F.col("modify_timestamp") >= start) & (F.col("modify_timestamp") < stop)))
    days = F.array_distinct(F.array(F.to_date("create_timestamp"), F.to_date("modify_timestamp")))
    rows = person.select("*", F.explode(days).alias("day")).where(F.col("day").between(lo, hi))
    change = F.when(F.col("create_timestamp") >= F.col("day").cast("timestamp_ntz"), F.lit("created")) \
        .otherwise(F.lit("modified"))
    return rows.withColumn("change", change)


def changed_rows(person: DataFrame, day) -> DataFrame:
    """Patients created or modified on ``day``, tagged created or modified."""
    return changes_between(person, day, day).select(
        "person_id", "change", *CONTACT_COLUMNS, "create_timestamp", "modify_timestamp")


def email_history_seed(person: DataFrame, seed_day="2024-01-01") -> DataFrame:
    """Valid, lower-cased addresses of people created before the day before ``seed_day``."""
    cutoff = midnight(as_date(seed_day) - dt.timedelta(days=1))
    rows = person.where((F.col("create_timestamp") < cutoff) & email_rule("email_address").isNull())
    return rows.select("person_id", F.lower(F.trim("email_address")).alias("email"),
                       F.lit(True).alias("email_validity"), midnight(seed_day).alias("insert_date"),
                       F.coalesce("modify_timestamp", "create_timestamp").alias("record_date"),
                       F.lit(None).cast("string").alias("status"),
                       F.lit(None).cast("timestamp_ntz").alias("modify_date"))


def email_history_merge(history: DataFrame, changes: DataFrame) -> DataFrame:
    """Apply dated changes (``person_id, day, email_address, modify_timestamp, create_timestamp``).

    Changes of a person are applied in day order.  A valid address that
    differs (ignoring case and edge spaces) from the running current value
    outdates the current row and becomes the new current row; invalid or
    blank addresses change nothing.  Applying the same changes again is a no-op.
    """
    current = history.where(F.col("status").isNull()).select("person_id", F.col("email").alias("__cur"))
    ch = (changes.where(email_rule("email_address").isNull())
          .select("person_id", "day", F.lower(F.trim("email_address")).alias("e"),
                  F.coalesce("modify_timestamp", "create_timestamp").alias("record_date"),
                  F.coalesce("modify_timestamp", F.col("day").cast("timestamp_ntz")).alias("__stamp"))
          .join(current, "person_id", "left"))
    by_day = Window.partitionBy("person_id").orderBy("day")
    prev = F.coalesce(F.lag("e").over(by_day), F.col("__cur"))
    kept = ch.withColumn("__prev", prev)
    kept = kept.where(F.col("__prev").isNull() | (F.col("e") != F.col("__prev")))
    kept = kept.withColumn("__next_stamp", F.lead("__stamp").over(by_day))
    inserted = kept.select(
        "person_id", F.col("e").alias("email"), F.lit(True).alias("email_validity"),
        F.col("day").cast("timestamp_ntz").alias("insert_date"), "record_date",
        F.when(F.col("__next_stamp").isNotNull(), F.lit("outdated")).alias("status"),
        F.col("__next_stamp").alias("modify_date"))
    outdating = kept.groupBy("person_id").agg(F.min(F.struct("day", "__stamp")).alias("__f")).select(
        "person_id", F.col("__f.__stamp").alias("__out_stamp"))
    h = history.join(outdating, "person_id", "left")
    is_cur = F.col("status").isNull() & F.col("__out_stamp").isNotNull()
    updated = h.select(
        "person_id", "email", "email_validity", "insert_date", "record_date",
        F.when(is_cur, F.lit("outdated")).otherwise(F.col("status")).alias("status"),
        F.when(is_cur, F.col("__out_stamp")).otherwise(F.col("modify_date")).alias("modify_date"))
    return updated.unionByName(inserted).select(*EMAIL_HISTORY_COLUMNS)


def email_verification_queue(history: DataFrame, day) -> DataFrame:
    """History rows inserted or modified on ``day`` and how many there are."""
    d = as_date(day)
    rows = history.where((F.to_date("insert_date") == F.lit(d)) | (F.to_date("modify_date") == F.lit(d)))
    total = rows.agg(F.count(F.lit(1)).alias("queued"))
    return rows.join(F.broadcast(total), F.lit(True), "inner").select(
        "person_id", "email", "insert_date", "status", "queued")


def is_current_phone() -> F.Column:
    """Seeded, added and replacing numbers are current; outdated and scrubbed ones are not."""
    return F.col("status").isNull() | F.col("status").isin("new_phone", "updated_phone")


def phone_history_from_directory(directory: DataFrame, create_date="2024-01-01") -> DataFrame:
    """A phone history where every directory row is current."""
    return directory.select("person_id", "phone", F.col("slot").cast("int"), midnight(create_date).alias("create_date"),
                            F.lit(None).cast("timestamp_ntz").alias("modify_date"),
                            F.lit(None).cast("string").alias("status"))


def phone_change_diff(history: DataFrame, person: DataFrame, day) -> DataFrame:
    """Classify differences between changed patients' numbers and their current history rows.

    Numbers are paired first on equal phone (same slot: 'same', other slot:
    'reclass'), then the rest on equal slot ('updated_phone'); leftovers are
    'new_phone' or 'scrubbed'.  'same' pairs are dropped.
    """
    changed = changed_rows(person, day).select("person_id").distinct()
    known = history.select("person_id").distinct()
    people = changed.join(known, "person_id", "left_semi")
    new = phone_directory(person.join(people, "person_id", "left_semi"), include_cell=True)
    old = history.where(is_current_phone()).join(people, "person_id", "left_semi")
    return diff_phone_rows(old, new)


def diff_phone_rows(old: DataFrame, new: DataFrame) -> DataFrame:
    """Pair old and new (person_id, phone, slot) rows and label each difference; 'same' is dropped.

    On each side, a person has a phone and a slot once. Rows are gathered by person in
    one shuffle, which both groupings then use.
    """
    no_slot = F.lit(None).cast("int")
    rows = old.select("person_id", "phone", F.col("slot").cast("int").alias("old_slot"), no_slot.alias("new_slot")).union(
        new.select("person_id", "phone", no_slot, F.col("slot").cast("int"))).repartition("person_id")
    slots = [F.max(c).alias(c) for c in ("old_slot", "new_slot")]
    rows = rows.groupBy("person_id", "phone").agg(*slots)
    # A phone on both sides is a pair; the others pair up by slot.
    both = F.col("old_slot").isNotNull() & F.col("new_slot").isNotNull()
    rows = rows.withColumn("__phone", F.when(both, F.col("phone"))).withColumn(
        "__slot", F.when(~both, F.coalesce("old_slot", "new_slot")))
    pairs = rows.groupBy("person_id", "__phone", "__slot").agg(
        *slots, *[F.max(F.when(F.col(f"{side}_slot").isNotNull(), F.col("phone"))).alias(f"{side}_phone")
                  for side in ("old", "new")])
    change = (F.when(F.col("old_phone").isNull(), F.lit("new_phone")).when(F.col("new_phone").isNull(), F.lit("scrubbed"))
              .when(F.col("__phone").isNull(), F.lit("updated_phone"))
              .when(F.col("old_slot") != F.col("new_slot"), F.lit("reclass")))
    return pairs.withColumn("change", change).where(F.col("change").isNotNull()).select(
        "person_id", "old_phone", "old_slot", "new_phone", "new_slot", "change")


def apply_phone_changes(history: DataFrame, diff: DataFrame, newcomers: DataFrame, stamp) -> DataFrame:
    """The history after the differences ``diff``, and the numbers of people who were not in it."""
    diff = materialize(diff)  # it both changes rows and adds some
    old_updates = diff.where(F.col("old_phone").isNotNull()).select(
        "person_id", F.col("old_phone").alias("phone"), F.col("old_slot").alias("slot"),
        F.col("change").alias("__change"), F.col("new_slot").alias("__new_slot"))
    cur = history.where(is_current_phone())
    rest = history.where(~is_current_phone())
    cur = cur.join(old_updates, ["person_id", "phone", "slot"], "left")
    ch = F.col("__change")
    cur = cur.select(
        "person_id", "phone",
        F.when(ch == "reclass", F.col("__new_slot")).otherwise(F.col("slot")).cast("int").alias("slot"),
        "create_date",
        F.when(ch.isNotNull(), stamp).otherwise(F.col("modify_date")).alias("modify_date"),
        F.when(ch == "updated_phone", F.lit("outdated")).when(ch == "scrubbed", F.lit("scrubbed"))
        .otherwise(F.col("status")).alias("status"))

    def added(rows, phone, slot, status):
        return rows.select("person_id", F.col(phone).alias("phone"), F.col(slot).cast("int").alias("slot"),
                           stamp.alias("create_date"), F.lit(None).cast("timestamp_ntz").alias("modify_date"),
                           status.cast("string").alias("status"))

    inserts = added(diff.where(F.col("change").isin("updated_phone", "new_phone")), "new_phone", "new_slot",
                    F.col("change"))
    return (rest.select(*PHONE_HISTORY_COLUMNS).unionByName(cur.select(*PHONE_HISTORY_COLUMNS))
            .unionByName(inserts).unionByName(added(newcomers, "phone", "slot", F.lit(None))))


def phone_history_merge(history: DataFrame, person: DataFrame, day, as_of=None) -> DataFrame:
    """New phone history after applying one day's differences, stamped with ``as_of``."""
    as_of = as_date(as_of) if as_of is not None else as_date(day) + dt.timedelta(days=1)
    created = (changed_rows(person, day).where(F.col("change") == "created").select("person_id")
               .join(history.select("person_id").distinct(), "person_id", "left_anti"))
    newcomers = phone_directory(person.join(created, "person_id", "left_semi"), include_cell=True)
    return apply_phone_changes(history, phone_change_diff(history, person, day), newcomers, midnight(as_of))


def merge_phone_snapshot(history: DataFrame, snapshot: DataFrame, day) -> DataFrame:
    """New phone history after the contact snapshot of ``day``; people missing from it keep their rows."""
    numbers = usable_phones(snapshot, include_cell=True)
    known = history.select("person_id").distinct()
    current = history.where(is_current_phone()).join(snapshot.select("person_id").distinct(), "person_id", "left_semi")
    diff = diff_phone_rows(current, numbers.join(known, "person_id", "left_semi"))
    return apply_phone_changes(history, diff, numbers.join(known, "person_id", "left_anti"), midnight(day))


def replay_phone_history(snapshots: DataFrame) -> DataFrame:
    """The phone history that merging all daily snapshots in date order gives, in one pass.

    After each snapshot, a person's current rows are exactly the numbers in it. So
    every unbroken run of snapshots that show a number is one history row: the run's
    first day creates it, a change of slot modifies it, and the person's next
    snapshot after the run ends it. A run that ends on the day another one starts in
    its slot was replaced, otherwise it was removed. Windows run over one person's
    snapshots, whose number the calendar bounds.
    """
    days = snapshots.select("person_id", "snapshot_date").distinct().withColumn(
        "no", F.row_number().over(Window.partitionBy("person_id").orderBy("snapshot_date")))
    seen = usable_phones(snapshots, include_cell=True, keys=("person_id", "snapshot_date")).join(
        days, ["person_id", "snapshot_date"])
    by_day = Window.partitionBy("person_id", "phone").orderBy("no")
    starts = F.coalesce(F.lag("no").over(by_day) != F.col("no") - 1, F.lit(True))
    seen = seen.withColumn("starts", starts).withColumn("last_slot", F.lag("slot").over(by_day))
    seen = seen.withColumn("run", F.sum(F.col("starts").cast("int")).over(by_day))
    moved = ~F.col("starts") & (F.col("slot") != F.col("last_slot"))
    runs = seen.groupBy("person_id", "phone", "run").agg(
        F.min("snapshot_date").alias("created"), F.min("no").alias("first_no"), (F.max("no") + 1).alias("end_no"),
        F.min_by("slot", "no").alias("first_slot"), F.max_by("slot", "no").alias("slot"),
        F.max(F.when(moved, F.col("snapshot_date"))).alias("moved"))
    ends = days.select("person_id", F.col("no").alias("end_no"), F.col("snapshot_date").alias("ended"))
    runs = runs.join(ends, ["person_id", "end_no"], "left")
    successor = runs.select("person_id", F.col("first_no").alias("end_no"), F.col("first_slot").alias("slot"),
                            F.lit(True).alias("replaced"))
    predecessor = runs.select("person_id", F.col("end_no").alias("first_no"), F.col("slot").alias("first_slot"),
                              F.lit(True).alias("replaces"))
    first = runs.groupBy("person_id").agg(F.min("first_no").alias("known_no"))
    rows = (runs.join(successor, ["person_id", "end_no", "slot"], "left")
            .join(predecessor, ["person_id", "first_no", "first_slot"], "left").join(first, "person_id"))
    status = (F.when(F.col("ended").isNotNull() & F.col("replaced"), F.lit("outdated"))
              .when(F.col("ended").isNotNull(), F.lit("scrubbed"))
              .when(F.col("first_no") == F.col("known_no"), F.lit(None).cast("string"))
              .when(F.col("replaces"), F.lit("updated_phone")).otherwise(F.lit("new_phone")))
    return rows.select("person_id", "phone", "slot", F.col("created").cast("timestamp_ntz").alias("create_date"),
                       F.coalesce("ended", "moved").cast("timestamp_ntz").alias("modify_date"), status.alias("status"))


def rows_on_one_side(left: DataFrame, right: DataFrame) -> DataFrame:
    """Rows that only one of two tables has, as often as it has more of them, with the side in ``only_in``."""
    return left.exceptAll(right).withColumn("only_in", F.lit("left")).unionByName(
        right.exceptAll(left).withColumn("only_in", F.lit("right")))


def new_email_addresses(log: DataFrame, snapshot: DataFrame, day) -> DataFrame:
    """Valid addresses of a day's snapshot that differ from the one logged last for the person.

    Only what was logged up to ``day`` counts, so a day that is loaded again gives nothing.
    """
    stamp = midnight(day)
    logged = log.where(F.col("load_time") <= stamp).groupBy("person_id").agg(
        F.max_by("email", "load_time").alias("logged"))
    valid = snapshot.where(email_rule("email_address").isNull()).groupBy("person_id").agg(
        F.min(F.lower(F.trim("email_address"))).alias("email"))
    return valid.join(logged, "person_id", "left").where(~F.col("email").eqNullSafe(F.col("logged"))).select(
        "person_id", "email")
