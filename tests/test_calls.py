"""Tracked calls on hand-worked rows: callers, matches, conversions, revenue, channels and missed calls."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import pytest

from tessera.operators import calls as C
from tessera.operators import revenue as R
from tessera.operators import web_value as W
from tessera.operators.identity import shared_phone_risk

# Made-up numbers.
P1, P2, P3 = "6025550101", "6025550102", "6025550103"
CALL = ("id string, customer_phone_number string, created_at timestamp_ntz, source string, medium string, utm_medium string, company_name string, "
        "campaign string, utm_campaign string, duration int, answered boolean, voicemail boolean, direction string")
LINE = "trans_id long, charge_id long, source_id long, paid_amt decimal(19,4), adj_amt decimal(19,4), post_ind string, create_timestamp timestamp_ntz"


def at(text):
    return dt.datetime.fromisoformat(text)


def day(text):
    return dt.date.fromisoformat(text)


def call(number, phone, when, source="Ads", medium=None, utm=None, campaign="x", duration=10, answered=True, voicemail=False, direction="inbound"):
    return (number, f"+1{phone}", at(when), source, medium, utm, "North", campaign, f"u{number}", duration, answered, voicemail, direction)


@pytest.fixture(scope="module")
def money(spark):
    lines = [(1, 1, 11, -100, 0, "Y", "2024-01-10"), (1, None, 11, -20, None, "Y", "2024-01-12"), (2, 1, 12, 0, -7, "Y", "2024-01-12"), (3, 2, 11, -999, 0, "Y", "2024-01-12"),
             (1, 1, 11, -5, 0, "N", "2024-01-12"), (4, 1, 13, -50, 0, "Y", "2024-02-01"), (9, 1, 11, -1, 0, "Y", "2024-02-01"), (5, 1, 14, -3, 0, "Y", "2024-02-01")]
    lines = [(a, b, c, Decimal(d), None if e is None else Decimal(e), f, at(g)) for a, b, c, d, e, f, g in lines]
    tx = [(1, 1, 11, "P", "Y", day("2024-01-10")), (2, 1, 12, "R", "Y", day("2024-01-12")), (3, 1, 11, "P", "Y", day("2024-01-12")), (4, 2, 13, "P", "Y", day("2024-02-01")), (5, 2, 14, "P", None, day("2024-02-01"))]
    return (spark.createDataFrame(lines, LINE), spark.createDataFrame(tx, "trans_id long, person_id long, source_id long, type string, post_ind string, tran_date date"),
            spark.createDataFrame([(1, None), (2, 1)], "charge_id long, link_id long"))


def test_first_paid_call_names_the_caller(spark):
    rows = [call("b", P1, "2024-01-02", medium="CPC", campaign=None), call("a", P1, "2024-01-02", "Bing", utm="Paid"), call("a", P1, "2024-01-02", "Bing", utm="Paid"),
            call("c", P1, "2024-01-09", utm="cpc", duration=None), call("d", P2, "2024-01-01"), call("e", P2, "2024-01-01", medium="organic")]
    found = R.paid_callers(spark.createDataFrame(rows, CALL)).collect()
    assert [tuple(r) for r in found] == [(P1, "Bing", "ua", "North___x", 20, day("2024-01-02"), day("2024-01-09"), 3)]


def test_risk_of_shared_numbers(spark):
    names = {1: "Li", 2: " li ", 3: "Ng", 4: None, **{k: "Ruiz" for k in range(10, 36)}, **{k: "Diaz" if k < 57 else "Mora" for k in range(50, 60)}}
    people = spark.createDataFrame([(k, "Ana", n) for k, n in names.items()], "person_id long, first_name string, last_name string")
    phones = [(1, P1), (2, P1), (3, P1), (4, "4"), *((k, P2) for k in range(10, 36)), *((k, P3) for k in range(50, 60))]
    risk = shared_phone_risk(spark.createDataFrame([(k, p, 1) for k, p in phones], "person_id long, phone string, slot int"), people)
    rows = {r.person_id: (r.persons_on_phone, r.share, r.max_share, r.risk) for r in risk.collect()}
    assert (rows[1], rows[3]) == ((3, 0.667, 0.667, "risk_med"), (3, 0.333, 0.667, "risk_med_high"))
    assert (rows[4], rows[10]) == ((1, 1.0, 1.0, "risk_low"), (26, 1.0, 1.0, "risk_high"))
    assert (rows[50][3], rows[59][3]) == ("risk_med", "risk_high")


def test_from_callers_to_their_revenue(spark, money):
    callers = spark.createDataFrame([(P1, day("2024-01-05"), "Ads", "u", "c"), (P2, day("2024-01-02"), "Bing", "v", "d"), (P3, day("2024-01-01"), "Ads", "w", None)],
                                    "caller string, first_call_date date, first_source string, first_utm_campaign string, first_campaign string")
    risk = spark.createDataFrame([(1, P1, "ana", "li", "risk_low"), (1, P2, "ana", "li", "risk_med"), (2, P2, "bo", "ng", "risk_med"), (3, "0", "cy", "oz", "risk_low")],
                                 "person_id long, phone string, first_name string, last_name string, risk string")
    matches = R.match_callers(callers, risk)
    assert sorted((r.person_id, r.caller, r.people_on_caller, r.risk) for r in matches.collect()) == [(1, P2, 2, "risk_med"), (2, P2, 2, "risk_med")]
    visits = spark.createDataFrame([(1, 10, day("2024-01-01")), (1, 11, day("2024-01-10")), (1, 12, day("2024-01-12")), (2, 13, day("2024-02-01"))], "person_id long, enc_id long, dos date")
    appointments = spark.createDataFrame([(11, None, at("2024-01-03")), (11, "N", at("2024-01-04")), (11, "Y", at("2023-01-04"))], "enc_id long, delete_ind string, create_timestamp timestamp_ntz")
    converted = R.first_conversion(matches, visits, money[0], appointments)
    rows = {r.person_id: (r.paid, r.first_dos, r.first_booked, r.pairs) for r in converted.collect()}
    assert rows == {1: (1125, day("2024-01-10"), day("2024-01-02"), 3), 2: (50, day("2024-02-01"), day("2024-01-02"), 1)}
    excluded = spark.createDataFrame([(2, True), (1, False)], "person_id long, excluded boolean")
    row, = R.paid_call_roi(matches, excluded, converted, callers, *money).collect()
    assert (row.person_id, row.first_source, row.lag_days, row.received, row.refunds, row.net) == (1, "Bing", 0, 120, 7, 113)


def test_neighbours_on_a_shared_number(spark):
    dates = {1: "2024-03-01", 2: "2024-03-01", 3: "2023-01-01", 4: "2022-12-01"}
    converted = spark.createDataFrame([(k, day(d)) for k, d in dates.items()], "person_id long, first_booked date")
    matches = spark.createDataFrame([(k, P1, day("2023-01-01" if k < 4 else "2023-06-01")) for k in dates], "person_id long, caller string, first_call_date date")
    people = spark.createDataFrame([(1, "1 Hill", "Li"), (2, "1 HILL ", "Ng"), (3, "2 Bay", "Ng"), (4, None, None)], "person_id long, address_line_1 string, last_name string")
    rows = R.shared_phone_exclusions(converted, matches, people).collect()
    # 1 and 2 share an address and a day; 2 and 3 a surname, over a year apart; 4 booked before calling.
    assert sorted((r.person_id, r.booking_rank, r.score, r.excluded) for r in rows) == [(1, 1, 5, False), (2, 2, -6, True), (3, 3, 9, False)]


def test_value_of_calls_and_pages(spark, money):
    credits = spark.createDataFrame([("c1", 1, 11, day("2024-01-11"), "full_credit"), ("c2", 2, 13, day("2024-01-01"), "rel_credit"), ("c2", 2, 14, day("2024-01-01"), "rel_credit")],
                                    "call_id string, person_id long, enc_id long, first_appt date, credit string")
    values = W.call_value(credits, *money)
    # A refund counts by its adjustment; the encounter's unposted payment counts for relative credit.
    assert {(r.call_id, r.credit): r.value for r in values.collect()} == {("c1", "full_credit"): 7, ("c2", "rel_credit"): 53}
    hundred = spark.createDataFrame([(c, "full_credit", Decimal(100)) for c in "abc"], "call_id string, credit string, value decimal(30,4)")
    views = [(c, f"/{k}?q={k}", at(f"2024-01-01T0{k}:00")) for c, n in (("a", 1), ("b", 2), ("c", 4)) for k in range(n)]
    pages = W.page_value(spark.createDataFrame([*views, views[0]], "call_id string, page_url string, created_at timestamp_ntz"), hundred)
    assert [(r.call_id, r.page, r.value) for r in pages.orderBy("call_id", "view_no").collect()] == [
        ("a", "/0", 40), ("b", "/0", 40), ("b", "/1", 40), ("c", "/0", 40), ("c", "/1", 50), ("c", "/2", 50), ("c", "/3", 40)]


def test_revenue_of_channels(spark, money):
    rows = [call("a", P1, "2024-01-01"), call("b", P1, "2024-01-01T09:00"), call("c", P1, "2024-01-05", "Bing"), call("d", P1, "2024-01-08", "Bing"), call("e", P1, "2024-01-12", "Late"),
            call("f", P2, "2024-01-30", "Radio"), call("g", P3, "2024-01-01", "Radio")]
    risk = spark.createDataFrame([(P1, 1, "risk_low"), (P2, 2, "risk_med"), (P3, 1, "risk_high"), (P3, 3, "risk_low")], "phone string, person_id long, risk string")
    appointments = spark.createDataFrame([(1, "N", at("2023-12-31")), (1, None, at("2024-01-11")), (1, "Y", at("2024-01-02")), (2, "N", at("2024-01-30"))], "person_id long, delete_ind string, create_timestamp timestamp_ntz")
    touches = C.channel_touches(spark.createDataFrame(rows, CALL), risk, appointments, *money)
    assert sorted((r.person_id, r.source_type, r.lead_date.day, r.net_rev) for r in touches.collect()) == [(1, "Ads", 1, 13), (1, "Bing", 5, 13), (1, "Bing", 8, 13), (2, "Radio", 30, 53)]
    found = {r.source: (r.touches, r.people, r.sole, r.linear, r.decay) for r in C.channel_revenue(touches).collect()}
    # Days 10, 6 and 3 with half-life 6 weigh 0.31, 0.50 and 0.71.
    assert found == {"Ads": (1, 1, 0, Decimal("4.33"), Decimal("2.65")), "Bing": (2, 1, 0, Decimal("8.66"), Decimal("10.35")), "Radio": (1, 1, 53, 0, 0)}


def test_every_ledger_line_has_one_reason(spark, money):
    appointments = spark.createDataFrame([(11,), (11,), (12,), (None,)], "enc_id long")
    outcomes = spark.createDataFrame([(11,), (11,), (None,)], "enc_id long")
    rows = R.reconcile_ledger(*money, appointments, outcomes)
    found = {(r.month.month, r.reason): (r.lines, r.received, r.refunds) for r in rows.collect()}
    assert found == {(1, "counted"): (3, 125, 0), (1, "not_resolved"): (1, 0, 7), (1, "linked_charge"): (1, 999, 0),
                     (2, "no_appointment"): (1, 50, 0), (2, "unknown_transaction"): (1, 1, 0), (2, "not_posted"): (1, 3, 0)}
    net = spark.createDataFrame([(Decimal(182),)], "net decimal(30,4)")
    gaps = R.reconciliation_gaps(rows, net, spark.createDataFrame([(Decimal(120),)], "net decimal(30,4)"), 3)
    assert {r.report: r.differs for r in gaps.collect()} == {"net_revenue": False, "brand_revenue": True}


def test_missed_calls_equal_a_walk_through_each_callers_calls(spark):
    rng = random.Random(4)
    rows = []
    for k in range(500):
        phone = P1 if k % 3 else rng.choice([P2, P3])  # one number has most calls
        rows.append(call(f"{k:03d}", phone, f"2024-01-{rng.randint(1, 28):02d}T{rng.randint(8, 17):02d}:{rng.randint(0, 5)}0:30", f"s{k}", answered=rng.random() < 0.3, voicemail=rng.random() < 0.2, direction=rng.choice(["inbound", "Inbound", "outbound"])))
    want = []
    for phone in (P1, P2, P3):
        case = None
        for c in sorted((c for c in rows if c[1].endswith(phone)), key=lambda c: (c[2], c[0])):
            answered, inbound = c[10] and not c[11], c[12].lower() == "inbound"
            if answered and case:
                want.append((*case, c[2], int((c[2] - case[3]).total_seconds() // 60), phone == P2))
                case = None
            elif not answered and inbound:
                case = case or [c[0], phone, c[3], c[2], 0, 0]
                case[4] += 1
            elif not answered and case:
                case[5] += 1
        if case:
            want.append((*case, None, None, phone == P2))
    found = C.missed_call_cases(spark.createDataFrame([*rows, rows[0]], CALL), spark.createDataFrame([(P2,), (P2,)], "phone string"))
    assert sorted(map(tuple, found.collect())) == sorted(want) and len(want) > 50
