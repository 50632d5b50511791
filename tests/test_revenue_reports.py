"""Campaign, cohort and top-payer figures on small hand-worked rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tessera.operators.revenue import campaign_roi, cohort_revenue, net_revenue, top_payers

MONEY = "decimal(19,4)"


def day(text):
    return dt.date.fromisoformat(text)


def ledger(spark):
    lines = [  # line, transaction, charge, encounter, paid, adjusted, day
        (1, 1, 1, 10, -100, 5, "2023-11-20"), (2, 1, None, 10, -50, None, "2024-01-02"),
        (3, 2, 2, 11, -70, 0, "2024-01-03"),  # linked charge
        (4, 3, 3, 12, 0, 20, "2024-01-04"),  # refund
        (5, 4, 3, 13, -999, 0, "2024-01-04"),  # not posted
        (6, 5, 3, 14, -40, 0, "2023-12-31"), (7, 5, 3, 14, -40, 0, "2024-01-16"), (8, 5, 3, 14, -40, 0, "2023-12-01"),
        (9, 6, None, 15, -500, 0, "2024-01-01"),  # nobody's
    ]
    lines = spark.createDataFrame(
        [(a, b, c, d, Decimal(e), None if f is None else Decimal(f), dt.datetime.fromisoformat(g)) for a, b, c, d, e, f, g in lines],
        f"line_id long, trans_id long, charge_id long, source_id long, paid_amt {MONEY}, adj_amt {MONEY}, create_timestamp timestamp_ntz")
    tx = spark.createDataFrame([(1, 1, "P", "Y"), (2, 1, "P", "Y"), (3, 1, "R", "Y"), (4, 1, "P", "N"), (5, 2, "P", "Y"), (6, None, "P", "Y")],
                               "trans_id long, person_id long, type string, post_ind string")
    return lines, tx, spark.createDataFrame([(1, None), (2, 1), (3, None)], "charge_id long, link_id long")


def test_top_payers_are_ordered_and_numbered(spark):
    net = net_revenue(*ledger(spark))
    assert [(r.position, r.person_id, r.received, r.refunds, r.net) for r in top_payers(net, 5).orderBy("position").collect()] == [
        (1, 1, 150, -20, 130), (2, 2, 120, 0, 120)]
    assert [r.person_id for r in top_payers(net, 1).collect()] == [1]


def test_cohorts_count_each_line_once_and_fill_empty_months(spark):
    report = spark.createDataFrame(
        [(1, "b", day("2023-11-20"), None), (1, "a", day("2023-12-05"), "North"), (2, "b", day("2023-12-31"), "South"),
         (2, "a", day("2023-12-31"), "North"), (3, "a", day("2024-01-16"), "North")],
        "person_id long, practice_id string, dos date, brand string")
    rows = cohort_revenue(report, *ledger(spark), "2024-01-15").collect()
    assert {(r.cohort, r.brand, r.month_no, r.patients, r.net, r.net_to_date) for r in rows} == {
        (day("2023-11-01"), None, 0, 1, 100, 100), (day("2023-11-01"), None, 1, 1, 0, 100), (day("2023-11-01"), None, 2, 1, 30, 130),
        (day("2023-12-01"), "North", 0, 1, 40, 40), (day("2023-12-01"), "North", 1, 1, 0, 40)}


def test_campaigns_keep_missing_names_and_idle_groups(spark):
    callers = spark.createDataFrame([("c1", "Ads", None, 2), ("c2", "Ads", None, 1), ("c3", "Ads", "x", 4)],
                                    "caller string, first_source string, first_campaign string, calls long")
    roi = spark.createDataFrame([("Ads", None, day("2024-01-01"), 3, Decimal(9)), ("Ads", None, None, 8, None)],
                                "first_source string, first_campaign string, first_dos date, lag_days int, received decimal(29,4)")
    rows = campaign_roi(callers, roi.selectExpr("*", "received as refunds", "received as net")).collect()
    assert {(r.first_campaign, r.callers, r.calls, r.patients, r.converted, r.conversion, r.mean_lag_days, r.received) for r in rows} == {
        (None, 2, 3, 2, 1, 0.5, 3.0, 9), ("x", 1, 4, 0, 0, None, None, 0)}
