"""The streaming jobs on calls that land in any order and on patients who change their numbers again and again."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tessera.sources.schemas import PERSON
from tessera.streaming.calls import ingest_calls, stored_calls
from tessera.streaming.contacts import latest_history, maintain_contact_history


def _land(folder, name, calls):
    folder.mkdir(exist_ok=True)
    (folder / f"{name}.json").write_text(json.dumps({"page": 1, "calls": calls}))


@pytest.mark.parametrize("order", [(0, 1, 2), (2, 1, 0)])
def test_calls_are_stored_once_whatever_their_order(spark, tmp_path, order):
    # Made-up calls over a year; some come again in another drop or the same one.
    calls = [{"id": f"c{i}", "start_time": f"2023-{1 + i % 12:02d}-03T09:00:00.000-0700", "company_id": i} for i in range(60)]
    drops = [calls[:25] + calls[:3], calls[20:45], calls[40:] + [{"id": None, "company_id": 1}, {"id": "odd", "start_time": "soon"}]]
    table, checkpoint = str(tmp_path / "table"), str(tmp_path / "checkpoint")
    for k in order:
        _land(tmp_path / "pages", str(k), drops[k])
        ingest_calls(spark, str(tmp_path / "pages"), table, checkpoint)
    stored = stored_calls(spark, table).collect()
    assert sorted((r.id, r.company_id) for r in stored) == sorted([(c["id"], c["company_id"]) for c in calls] + [("odd", None)])
    # The table holds what a batch wrote before a crash; without its progress, everything comes again.
    ingest_calls(spark, str(tmp_path / "pages"), table, str(tmp_path / "lost"))
    assert stored_calls(spark, table).count() == 61


def _history(spark, tmp_path, changes):
    """Land one row per day: home phone, cell phone and e-mail of patient 1."""
    for day, (home, cell, mail) in enumerate(changes, start=1):
        at = dt.datetime(2024, 1, day)
        row = {f.name: None for f in PERSON} | {"person_id": 1, "create_timestamp": dt.datetime(2024, 1, 1), "modify_timestamp": at, "home_phone": home, "cell_phone": cell, "email_address": mail}
        spark.createDataFrame([tuple(row.values())], PERSON).coalesce(1).write.mode("append").parquet(str(tmp_path / "changes"))
        maintain_contact_history(spark, str(tmp_path / "changes"), str(tmp_path / "history"), str(tmp_path / "checkpoint"))
    rows = latest_history(spark, str(tmp_path / "history")).collect()
    return sorted(((r.kind, r.value, r.slot, r.status) for r in rows), key=str)


A, B, C, D = (f"602555010{k}" for k in range(4))  # made-up numbers


def test_replaced_numbers_are_outdated_once(spark, tmp_path):
    found = _history(spark, tmp_path, [(A, None, "a@x.example"), (B, None, "a@x.example"), (B, None, "B@x.example"), (C, D, "b@x.example"), (D, None, None)])
    # On the last day, the cell phone's number moves to the home phone and replaces none.
    assert [(v, k, s) for kind, v, k, s in found if kind == "phone"] == [(A, 1, "outdated"), (B, 1, "outdated"), (C, 1, "scrubbed"), (D, 1, "new_phone")]
    assert [(v, s) for kind, v, _, s in found if kind == "email"] == [("a@x.example", "outdated"), ("b@x.example", None)]
