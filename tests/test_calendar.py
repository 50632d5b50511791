"""Business days and the measures built on them, against hand-worked months."""

from __future__ import annotations

import datetime as dt

import pytest

from tessera.operators import calendar as C


def day(text):
    return dt.date.fromisoformat(text)


@pytest.fixture(scope="module")
def report(spark):
    visits = {"2022-01-10": 42, "2023-01-10": 22, "2023-02-10": 5, "2024-01-10": 10}
    rows = [(day(d), "North", 1, "self", "Y") for d, n in visits.items() for _ in range(n)] + [(day("2024-01-11"), None, None, "self", None)]
    return spark.createDataFrame(rows, "dos date, brand string, location_id long, referral string, same_store string")


def test_weeks_start_on_sunday_and_the_first_holds_new_year(spark):
    rows = {str(r.date): r for r in C.date_dimension(spark, start="2017-01-01", end="2022-01-01", holidays=["2021-12-31"], as_of="2021-01-04").collect()}
    assert len(rows) == 1826
    assert [rows[d].week for d in ("2021-01-01", "2021-01-02", "2021-01-03", "2017-01-01", "2017-01-08")] == [1, 1, 2, 1, 2]
    assert (rows["2021-01-02"].week_start, rows["2021-01-09"].week_start) == (day("2021-01-01"), day("2021-01-03"))
    assert [(rows[d].rev_day, rows[d].rev_day_todate) for d in ("2021-01-02", "2021-01-04", "2021-01-05", "2021-12-31")] == [(0, 0), (1, 1), (1, 0), (0, 0)]
    assert (rows["2021-01-04"].month_name, rows["2021-01-04"].weekday_name) == ("January", "Monday")
    with pytest.raises(ValueError):
        C.date_dimension(spark, start="2020-01-01", end="2020-01-01")


def test_revenue_days_of_months_and_periods(spark, report):
    calendar = C.date_dimension(spark, start="2022-01-01", end="2025-01-01")
    months = C.monthly_revenue_days(calendar)
    rows = {(r.year, r.month): (r.rev_days, r.rev_days_todate, r.cur_year_days, r.negate_days) for r in months.collect()}
    assert rows[2022, 1] == (21, 21, 23, 2) and rows[2024, 1] == (23, 11, 23, 0) and rows[2024, 2] == (21, 0, 21, 0)
    # July to September, and October to December 2023.
    assert tuple(C.trailing_period_days(calendar).first()) == (65, 65)
    std = {(r.month, r.brand): (r.visits, r.std_visits) for r in C.standardize_visits(report, months).collect()}
    assert std == {(day("2022-01-01"), "North"): (42, 46.0), (day("2023-01-01"), "North"): (22, 23.0), (day("2023-02-01"), "North"): (5, 5.25), (day("2024-01-01"), "North"): (10, 10.0), (day("2024-01-01"), None): (1, 1.0)}


def test_adjusted_and_projected_visits(report):
    # January has 21 working days in 2022, 22 in 2023 and 23 in 2024 and 2025.
    adjusted = {r.month: r.adjusted for r in C.workday_adjust(report).collect()}
    assert adjusted == pytest.approx({day("2022-01-01"): 44.0, day("2023-01-01"): 22.0, day("2023-02-01"): 5.0, day("2024-01-01"): 11.0})
    projected = {(r.month, r.brand): r.projected for r in C.project_month(report).collect()}
    assert projected == pytest.approx({(day("2022-01-01"), "North"): 42, (day("2023-01-01"), "North"): 22, (day("2023-02-01"), "North"): 5, (day("2024-01-01"), "North"): 23, (day("2024-01-01"), None): 2.3})
    assert {r.projected for r in C.project_month(report, "2024-01-01").where("month = '2024-01-01'").collect()} == {None}
