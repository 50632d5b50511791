"""Phone history and e-mail log built from daily contact snapshots."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tessera.operators.history import merge_phone_snapshot, replay_phone_history, rows_on_one_side
from tessera.plans.history import load_email_log, publish_phone_history
from tessera.session import materialize
from tessera.sources.sinks import snapshot_before

SCHEMA = ("snapshot_date date, person_id long, email_address string, home_phone string, sec_home_phone string, "
          "day_phone string, alt_phone string, cell_phone string")
# Invented numbers.
A, B, C = "2135550101", "2135550102", "2135550103"


def day(n):
    return dt.date(2024, 1, n)


def row(n, person, *phones, email=None):
    return (day(n), person, email, *phones, *[None] * (5 - len(phones)))


def stamp(n):
    return dt.datetime(2024, 1, n) if n else None


SNAPSHOTS = [
    row(1, 1, A), row(2, 1, B), row(2, 1, B), row(3, 1, A),  # replaced, and back again
    row(1, 2, A, B), row(2, 2, B, A), row(4, 2, B, A),  # swapped slots; missing from one snapshot
    row(1, 3), row(2, 3, C), row(3, 3), row(4, 3, C),  # known from the first number on
    row(1, 4, A), row(2, 4, A, C), row(3, 4, C),  # added, then moved into the slot of a removed number
    row(1, 5, "short", " "),
]
HISTORY = {
    (1, A, 1, 1, 2, "outdated"), (1, B, 1, 2, 3, "outdated"), (1, A, 1, 3, None, "updated_phone"),
    (2, A, 2, 1, 2, None), (2, B, 1, 1, 2, None),
    (3, C, 1, 2, 3, "scrubbed"), (3, C, 1, 4, None, "new_phone"),
    (4, A, 1, 1, 3, "scrubbed"), (4, C, 1, 2, 3, "new_phone"),
}


def test_replay_and_daily_merges_give_the_same_history(spark):
    snapshots = spark.createDataFrame(SNAPSHOTS, SCHEMA)
    replayed = replay_phone_history(snapshots)
    want = sorted(((p, n, s, stamp(c), stamp(m), t) for p, n, s, c, m, t in HISTORY), key=str)
    assert sorted(map(tuple, replayed.collect()), key=str) == want
    history = replayed.limit(0)
    for n in (1, 2, 3, 3, 4):  # one day runs twice
        history = materialize(merge_phone_snapshot(history, snapshots.where(F.col("snapshot_date") == F.lit(day(n))), day(n)))
    assert rows_on_one_side(replayed, history).count() == 0
    assert replay_phone_history(snapshots.limit(0)).count() == 0


def test_email_log_appends_changes_once(spark, tmp_path):
    mails = {1: "a@mail.example", 2: " ", 3: "A@mail.example ", 4: "b@mail.example", 5: None, 6: "a@mail.example"}
    rows = [row(n, 1, email=e) for n, e in mails.items()] + [row(2, 2, email="a@mail.example")] * 2
    snapshots, path = spark.createDataFrame(rows, SCHEMA), str(tmp_path / "log")
    want = [(1, 1, "a"), (1, 4, "b"), (1, 6, "a"), (2, 2, "a")]
    for _ in range(2):
        log = load_email_log(spark, snapshots, path).collect()
        assert sorted((r.person_id, r.load_time.day, r.email[0]) for r in log) == want


def test_phone_history_run_twice_gives_one_result(spark, small_dir, tmp_path):
    first = publish_phone_history(spark, small_dir, "2024-01-13", out_dir=str(tmp_path)).collect()
    second = publish_phone_history(spark, small_dir, "2024-01-14", out_dir=str(tmp_path)).collect()
    path = str(tmp_path / "phone_history")
    assert sorted(snapshot_before(spark, path, "run_date", "2024-01-15").collect(), key=str) == sorted(first, key=str)
    again = publish_phone_history(spark, small_dir, "2024-01-14", out_dir=str(tmp_path)).collect()
    assert sorted(again, key=str) == sorted(second, key=str)
