"""Agent productivity on hand-worked bookings: outcomes, money, presence, activity, tenure and volumes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tessera.operators import agents as K

STATUS = ("appt_id long, person_id long, enc_id long, agent_id long, booked_at timestamp_ntz, appt_date date, "
          "location_id long, event_id long, brand string, status string")
MONEY = "enc_id long, received decimal(29,4), refunds decimal(29,4)"


def at(text):
    return dt.datetime.fromisoformat(text)


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def locations(spark):
    return spark.createDataFrame([(1, " North - Hill ", "Y"), (2, "South - Bay", "N"), (3, "North - Hill", "Y")], "location_id long, location_name string, same_store string")


def booked(spark, rows):
    """(appointment, patient, encounter, agent, booked at, date, clinic, status) rows."""
    return spark.createDataFrame([(a, p, e, g, at(b), day(d), c, 7 if a % 2 else 8, "North", s) for a, p, e, g, b, d, c, s in rows], STATUS)


OUTCOMES = [
    (1, 1, 11, 5, "2024-01-02T08:00", "2024-01-05", 1, "kept"), (2, 1, 11, 5, "2024-01-02T09:00", "2024-01-05", 1, "kept"),
    (3, 1, 12, 6, "2024-01-01T09:00", "2024-01-05", 1, "unkept"),  # another visit that day was kept
    (4, 2, 13, 5, "2024-01-03T10:00", "2024-01-06", 1, "unkept"), (5, 2, 13, 6, "2024-01-03T09:00", "2024-01-06", 2, "unkept"),
    (6, 2, 14, 6, "2024-01-03T09:00", "2024-01-06", 2, "unkept"),  # ties go to the smaller id
    (7, 3, None, 5, "2024-01-04T10:00", "2024-02-01", 2, "expected"), (8, 3, None, 5, "2024-01-04T11:00", "2024-02-01", 2, "expected"),
    (9, 4, 15, 5, "2024-01-04T11:00", "2024-01-07", 2, None),
]


def test_one_outcome_for_each_patient_and_day(spark):
    assert sorted(r.appt_id for r in K.daily_outcome_dedupe(booked(spark, OUTCOMES)).collect()) == [1, 2, 5, 7, 8]


def test_outcomes_across_two_systems(spark):
    own = booked(spark, [(1, 1, 1, 5, "2024-01-02T08:00", "2024-01-05", 1, "unkept"), (2, 2, 1, 5, "2024-01-02T08:00", "2024-01-05", 1, "unkept"),
                         (3, 3, 1, 5, "2024-01-02T08:00", "2024-02-05", 1, "expected")])
    other = booked(spark, [(1, 1, 1, 9, "2024-01-03T08:00", "2024-01-05", 1, "kept"), (2, 2, 1, 9, "2024-01-02T08:00", "2024-01-05", 1, "unkept"),
                           (3, 3, 1, 9, "2024-01-02T08:00", "2024-02-05", 1, "expected"), (4, 4, 1, 9, "2024-01-02T08:00", "2024-01-05", 1, None)])
    rows = K.outcomes_across_systems(own, other)
    assert rows.columns[0] == "source" and sorted((r.source, r.appt_id) for r in rows.collect()) == [(1, 2), (1, 3), (2, 1), (2, 3)]


def test_money_is_split_over_the_appointments_of_an_encounter(spark, locations):
    outcomes = K.daily_outcome_dedupe(booked(spark, OUTCOMES))
    money = spark.createDataFrame([(11, Decimal("100.01"), Decimal("-10")), (14, Decimal(5), Decimal(0)), (None, Decimal(9), Decimal(9))], MONEY)
    rows = {r.appt_id: r for r in K.allocate_encounter_revenue(outcomes, money, locations).collect()}
    assert {k: (r.received_share, r.refunds_share, r.net_share) for k, r in rows.items()} == {
        k: tuple(map(Decimal, v)) for k, v in {1: ("50.01", "-5", "45.01"), 2: ("50.01", "-5", "45.01"), 5: "000", 7: "000", 8: "000"}.items()}
    assert (rows[1].clinic, rows[1].same_store) == ("North - Hill", "Y")
    brands = K.brand_revenue(K.allocate_encounter_revenue(outcomes, money, locations)).collect()
    assert {(r.month, r.clinic, r.status): (r.net, r.appointments) for r in brands} == {
        (day("2024-01-01"), "North - Hill", "kept"): (Decimal("90.02"), 2), (day("2024-01-01"), "South - Bay", "unkept"): (0, 1), (day("2024-01-01"), "South - Bay", "expected"): (0, 2)}


def test_hours_count_from_one_clock_hour_to_another(spark):
    rows = booked(spark, [(1, 1, 1, 5, "2024-01-02T08:59", "2024-01-05", 1, "kept"), (2, 1, 1, 5, "2024-01-02T12:01", "2024-01-05", 1, "kept"),
                          (3, 1, 1, 6, "2024-01-02T08:00", "2024-01-05", 1, "kept"), (4, 1, 1, 6, "2024-01-02T15:00", "2024-01-05", 1, "kept"),
                          (5, 1, 1, 6, "2024-01-03T08:00", "2024-01-05", 1, "kept")])
    found = {(r.agent_id, r.day.day): (r.bookings, r.hours, r.presence) for r in K.agent_daily_presence(rows).collect()}
    assert found == {(5, 2): (2, 4, Decimal("0.604")), (6, 2): (2, 7, 1), (6, 3): (1, 0, 0)}


def test_activity_follows_the_share_of_a_month(spark):
    daily = [(k, day("2024-01-02"), n, 2, Decimal("0.5")) for k, n in [(1, 10), (2, 10), (3, 10), (4, 70)]] + [(1, day("2024-01-03"), 0, 3, Decimal("0.25")), (1, day("2024-02-01"), 4, 1, Decimal(1))]
    monthly = K.agent_monthly_activity(spark.createDataFrame(daily, "agent_id long, day date, bookings long, hours int, presence decimal(6,3)"))
    rows = {(r.agent_id, r.month.month): r for r in monthly.collect()}
    assert (rows[1, 1].bookings, rows[1, 1].hours, rows[1, 1].presence, rows[1, 1].share) == (10, 5, Decimal("0.75"), 10)
    assert (rows[4, 1].mean_share, rows[4, 1].sd_share, rows[4, 1].z, rows[4, 1].activity) == (25, 30, Decimal("1.5"), "3_high_activity")
    assert (rows[1, 1].z, rows[1, 1].activity) == (Decimal("-0.5"), "2_normal_activity")
    assert (rows[1, 2].share, rows[1, 2].z, rows[1, 2].activity) == (100, None, "2_normal_activity")
    # January 2024 has 23 weekdays, one of them a holiday here.
    rates = {(r.agent_id, r.month.month): (r.revenue_days, r.rate) for r in K.agent_month_presence(monthly, ["2024-01-01"]).collect()}
    assert rates[1, 1] == (22, Decimal("0.034"))


def test_tenure_and_directory(spark):
    allocated = booked(spark, [(1, 1, 1, 5, "2022-12-31T08:00", "2024-01-05", 1, "kept"), (2, 1, 1, 5, "2024-01-02T08:00", "2024-01-05", 1, "kept"), (3, 1, 1, 6, "2023-07-05T08:00", "2024-01-05", 1, "kept")])
    monthly = spark.createDataFrame([(5, day("2022-12-01")), (5, day("2023-12-31")), (5, day("2024-01-01")), (6, day("2024-01-01"))], "agent_id long, month date")
    tenure = K.agent_tenure(allocated, monthly)
    assert sorted((r.agent_id, r.days, r.years, r.tenure) for r in tenure.collect()) == [
        (5, -30, 0, "1_newbie"), (5, 365, 1, "2_regular"), (5, 366, 2, "3_seasoned"), (6, 180, 1, "2_regular")]
    roster = spark.createDataFrame([(5, "Ana", "Ruiz", "FTE"), (7, "Bo", "Li", "CTH")], "agent_id long, first_name string, last_name string, employee_type string")
    rows = K.agent_directory(roster, tenure, allocated).collect()
    assert sorted((r.agent_id, r.full_name, r.tenure, r.first_booking, r.latest_booking, r.bookings) for r in rows) == [
        (5, "ana ruiz", "3_seasoned", day("2022-12-31"), day("2024-01-02"), 2), (7, "bo li", None, None, None, 0)]
    assert [(r.month, r.agent_id) for r in K.agent_brands(allocated).orderBy("month").collect()] == [(day("2022-12-01"), 5), (day("2023-07-01"), 6), (day("2024-01-01"), 5)]


def test_event_volume_adds_up_clinics_and_events_with_one_name(spark, locations):
    rows = booked(spark, [(1, 1, 1, 5, "2024-01-02T08:00", "2024-01-05", 1, "kept"), (2, 1, 1, 5, "2024-01-02T08:00", "2024-01-06", 3, "kept"),
                          (3, 1, 1, 5, "2024-01-02T08:00", "2024-02-06", 3, "expected"), (4, 1, 1, 5, "2024-01-02T08:00", "2024-01-06", 1, "unkept"), (6, 1, 1, 5, "2018-01-02T08:00", "2018-12-31", 1, "kept")])
    events = spark.createDataFrame([(7, "Exam"), (8, "Exam")], "event_id long, event string")
    assert sorted((r.month, r.clinic, r.status, r.event, r.appointments) for r in K.event_volume(rows, locations, events).collect()) == [
        (day("2024-01-01"), "North - Hill", "kept", "Exam", 2), (day("2024-02-01"), "North - Hill", "expected", "Exam", 1)]
