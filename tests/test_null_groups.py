"""Groups without a name keep their rows, and replaced tables survive faults."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tessera.operators import calendar, series, web_value
from tessera.sources.sinks import complete_versions, older_versions, read_published, read_snapshots, sink_overwrite, write_snapshot
from tessera.streaming import contacts


def _visits(spark, counts):
    rows = [(brand, dt.date(year, 5, 1)) for (brand, year), n in counts.items() for _ in range(n)]
    return spark.createDataFrame(rows, "brand string, dos date")


def test_year_over_year_keeps_the_null_brand(spark):
    rows = calendar.year_over_year(_visits(spark, {(None, 2023): 4, (None, 2021): 2, ("A", 2023): 3})).collect()
    assert {(r.brand, r.cur, r.prev, r.growth) for r in rows} == {(None, 4, 2, 1.0), ("A", 3, None, None)}


def test_growth_keeps_the_null_brand(spark):
    report = _visits(spark, {(None, 2022): 8, (None, 2021): 2})
    projected = spark.createDataFrame([(None, dt.date(2023, 5, 1), 4.0)], "brand string, month date, projected double")
    rows = calendar.growth_vs_base_years(report, projected).collect()
    assert {(r.base_year, r.projected, r.actual, r.growth) for r in rows} == {(2022, 4.0, 8, -0.5), (2021, 4.0, 2, None)}


def test_series_keep_the_null_symbol(spark):
    bars = spark.createDataFrame([(None, i, 1.0, 2.0) for i in range(4)], "symbol string, ts int, open double, close double")
    assert [(r.symbol, r.s, r.latest) for r in series.block_momentum(bars, n=4).collect()] == [(None, 4.0, True)]
    held = spark.createDataFrame([(None, 2.0)], "symbol string, average_buy_price double")
    quotes = spark.createDataFrame([(None, 1, 1, 5.0), (None, 2, 2, 3.0)], "symbol string, ts int, quote_id int, ask double")
    assert series.position_price_gap(held, quotes).first().gap == 1.0


def test_call_credit_on_a_shared_number_matches_all_pairs(spark):
    def day(d):
        return dt.datetime(2023, 1, d, 9)

    number = "+15550000001"  # made up for the test
    calls = [(f"c{i}", number, day(1 + i % 5)) for i in range(12)]
    people = list(range(6))
    books = [(p, 100 + 10 * p + k, None, day(1 + (p + 2 * k) % 7)) for p in people for k in range(3)]
    got = web_value.call_credit(
        spark.createDataFrame(calls, "id string, customer_phone_number string, created_at timestamp_ntz"),
        spark.createDataFrame([(c[0],) for c in calls], "call_id string"),
        spark.createDataFrame([("5550000001", p) for p in people], "phone string, person_id long"),
        spark.createDataFrame(books, "person_id long, enc_id long, delete_ind string, create_timestamp timestamp_ntz"),
    ).collect()
    want = set()
    for p, enc, _, booked in books:
        same = sorted(c for c, _, at in calls if at.date() == booked.date())
        if same:
            first = min(b.date() for q, _, _, b in books if q == p and b >= day(1))
            want.add((same[0], p, enc, booked.date(), first, "full_credit" if booked.date() == first else "rel_credit"))
    assert {(r.call_id, r.person_id, r.enc_id, r.call_date, r.first_appt, r.credit) for r in got} == want


def test_a_failed_overwrite_leaves_the_old_table(spark, tmp_path):
    path = str(tmp_path / "table")
    sink_overwrite(spark.range(3), path)
    with pytest.raises(Exception, match="broken"):
        sink_overwrite(spark.range(5).select(F.raise_error(F.lit("broken")).cast("long").alias("id")), path)
    old = read_published(spark, path)
    assert old.count() == 3
    assert sink_overwrite(old.where("id > 0"), path).count() == 2
    # Who has begun to read the replaced version can go on; its owner sees that it may go.
    assert old.count() == 3
    assert len(complete_versions(spark, path)) == 2 and len(older_versions(spark, path)) == 2


def test_an_empty_rerun_clears_its_snapshot(spark, tmp_path):
    path = str(tmp_path / "history")
    assert write_snapshot(spark.range(3), path, "day", 1).count() == 3
    write_snapshot(spark.range(4), path, "day", 2)
    assert write_snapshot(spark.range(0), path, "day", 1).count() == 0
    assert [(r.day, r["count"]) for r in read_snapshots(spark, path, "day").groupBy("day").count().collect()] == [(2, 4)]


def test_a_listing_fault_stops_the_batch(spark, tmp_path, monkeypatch):
    assert contacts.previous_snapshot(spark, str(tmp_path / "none"), 1).count() == 0

    def fault(*_):
        raise OSError("storage is away")

    monkeypatch.setattr(contacts, "list_names", fault)
    with pytest.raises(OSError, match="away"):
        contacts.previous_snapshot(spark, str(tmp_path), 1)
