"""The new-patient funnel on hand-worked charges, and its monthly closes."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from tessera.operators import funnel as N
from tessera.plans.revenue import publish_new_patient_report
from tessera.sources.sinks import read_snapshots

CHARGE = ("charge_id long, person_id long, practice_id string, source_id long, service_item_id string, service_item_lib_id long, "
          "begin_date_of_service date, location_id long, rendering_id long, referring_id long, link_id long, create_timestamp timestamp_ntz")


def day(text):
    return dt.date.fromisoformat(text)


def charge(number, person, practice, date, code="EX1", referring=None, link=None, created=None, location=1, encounter=None):
    created = dt.datetime.fromisoformat(created or f"{date}T12:00")
    return (number, person, practice, encounter or number, code, 1, day(date), location, 50, referring, link, created)


@pytest.fixture(scope="module")
def tables(spark):
    items = [("EX1", 1, "old", day("2019-01-01"), day("2021-12-31")), ("EX1", 1, "new", day("2021-06-01"), None), ("EX1", 1, "new", day("2021-06-01"), None),
             ("EX1", 2, "other", day("2019-01-01"), None), ("EX2", 1, "gap", day("2019-01-01"), day("2019-06-30"))]
    appointments = [("a", 1, 1, None, dt.datetime(2021, 5, 1, 9)), ("a", 1, 1, "N", dt.datetime(2021, 4, 30, 9)), ("a", 1, 1, "Y", dt.datetime(2021, 1, 1)), ("b", 2, 9, None, dt.datetime(2021, 1, 1))]
    locations = [(1, "North - Hill ", "Y"), (2, "South - Bay", "N")]
    return (spark.createDataFrame(items, "service_item_id string, service_item_lib_id long, description string, eff_date date, exp_date date"),
            spark.createDataFrame(appointments, "practice_id string, person_id long, enc_id long, delete_ind string, create_timestamp timestamp_ntz"),
            spark.createDataFrame(locations, "location_id long, location_name string, same_store string"))


def test_from_charges_to_the_report(spark, tables):
    items, appointments, locations = tables
    charges = spark.createDataFrame([
        charge(1, 1, "a", "2021-05-31"), charge(2, 1, "a", "2021-06-01", referring=77), charge(3, 1, "b", "2021-06-01", referring=77, location=2), charge(4, 2, "b", "2022-01-01", referring=50),
        charge(5, 3, "a", "2021-05-31", link=1), charge(6, None, "a", "2021-05-31"), charge(7, 3, "a", "2019-07-01", "EX2"), charge(8, 3, "a", "2018-12-31"), charge(9, 3, "a", "2021-05-31", "ZZ"),
    ], CHARGE)
    rows = N.qualifying_charges(charges, items)
    assert {r.charge_id: r.description for r in rows.collect()} == {1: "old", 2: "new", 3: "new", 4: "new"}
    referrals = N.referral_type(rows, charges)
    assert {r.charge_id: r.referral[:4] for r in referrals.collect()} == {1: "self", 2: "exte", 3: "exte", 4: "self"}
    visits = N.first_visit_per_practice(referrals)
    assert sorted((r.person_id, r.practice_id, r.charge_id, r.practices) for r in visits.collect()) == [(1, "a", 1, 2), (1, "b", 3, 2), (2, "b", 4, 1)]
    report = N.new_patient_report(visits, appointments, locations).collect()
    assert sorted((r.charge_id, r.location_name, r.brand, r.booked, r.lead_days) for r in report) == [(1, "North - Hill", "North", day("2021-04-30"), 31), (3, "South - Bay", "South", None, None), (4, "North - Hill", "North", None, None)]
    # Two practices on two days are fine; on one day they are not.
    assert N.multi_practice_audit(rows).count() == 0
    assert {r.charge_id for r in N.multi_practice_audit(rows.where("charge_id != 1")).collect()} == {2, 3}


def test_charges_of_two_systems_count_once(spark, tables):
    items, appointments, locations = tables
    rows = [charge(k, k % 4, "b", f"2021-0{1 + k}-01") for k in range(1, 8)]
    undivided = spark.createDataFrame(rows, CHARGE)
    own = undivided.where("charge_id > 2")
    other = undivided.where("charge_id < 5").drop("practice_id").withColumnRenamed("service_item_id", "code")
    merged = N.merge_charges(own, other, "b", {"code": "service_item_id"})
    assert {r.charge_id: r.source for r in merged.collect()} == {1: 2, 2: 2, **dict.fromkeys(range(3, 8), 1)} and merged.count() == 7
    report = N.new_patients_of_two_systems(own, other, "b", {"code": "service_item_id"}, items, appointments, locations)
    visits = N.first_visit_per_practice(N.referral_type(N.qualifying_charges(undivided, items), undivided))
    assert sorted(map(tuple, report.drop("source").collect()), key=str) == sorted(map(tuple, N.new_patient_report(visits, appointments, locations).collect()), key=str)
    assert {r.charge_id: r.source for r in report.collect()} == {1: 2, 2: 2, 3: 1, 4: 1}


def test_restated_closes_equal_reports_as_of_each_close(spark, tables):
    rng, items = random.Random(8), tables[0]
    rows = []
    for k in range(400):
        date = day("2018-12-20") + dt.timedelta(rng.randrange(140))
        created = dt.datetime.combine(date, dt.time()) + dt.timedelta(rng.choice([0, 0, 3, 40]), rng.choice([0, 3600]))
        rows.append(charge(k, rng.randrange(60), rng.choice("ab"), str(date), created=str(created), location=rng.choice([1, 2, 3])))
    got = N.new_patient_restatement(N.qualifying_charges(spark.createDataFrame(rows, CHARGE), items), tables[2], "2019-05-04").collect()

    def report(moment):
        first = {}
        for c in sorted((c for c in rows if c[11] < moment and c[6] >= day("2019-01-01")), key=lambda c: (c[6], c[11], c[0])):
            first.setdefault((c[1], c[2]), c)
        counted = {}
        for c in first.values():
            key = (c[6].replace(day=1), {1: "North", 2: "South"}.get(c[7]))
            counted[key] = counted.get(key, 0) + 1
        return counted

    known, want = report(dt.datetime(2019, 5, 4)), set()
    for month in range(1, 6):
        close = report(dt.datetime(2019, month, 4))
        want |= {(day(f"2019-0{month}-01"), *key, close.get(key, 0), known.get(key, 0)) for key in close.keys() | known.keys() if key[0].month < month}
    assert {tuple(r) for r in got} == want and len(got) == len(want) and any(r.reported != r.known_now for r in got)


def test_a_close_that_is_run_again_replaces_its_month(spark, tmp_path, small_dir, monkeypatch):
    path = str(tmp_path / "out")
    n = publish_new_patient_report(spark, small_dir, "2024-01-04", out_dir=path).count()
    publish_new_patient_report(spark, small_dir, "2023-12-04", out_dir=path)
    publish_new_patient_report(spark, small_dir, "2023-12-05", out_dir=path)
    history = read_snapshots(spark, f"{path}/history", "snapshot_month").groupBy("snapshot_month").count().collect()
    assert n > 0 and sorted(map(tuple, history)) == [(day("2023-12-01"), n), (day("2024-01-01"), n)]
    monkeypatch.setattr("tessera.plans.revenue.Funnel.report", lambda self: spark.read.parquet(f"{small_dir}/charges.parquet").limit(0))
    publish_new_patient_report(spark, small_dir, "2024-01-04", out_dir=path)
    assert [r[0] for r in read_snapshots(spark, f"{path}/history", "snapshot_month").select("snapshot_month").distinct().collect()] == [day("2023-12-01")]
