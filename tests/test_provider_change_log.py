"""Provider change log on hand-built records, checked against a plain-Python version."""

from __future__ import annotations

import datetime as dt

from tessera.operators.agents import provider_change_log


def test_provider_change_log_matches_brute_force(spark):
    t = lambda d, h: dt.datetime(2023, 1, d, h)
    # made-up provider records and staff
    providers = [(1, 10, t(1, 9), 11, t(5, 9), "N", "MD"), (2, 10, t(1, 9), None, None, "N", "MD"),
                 (3, 12, t(2, 9), 10, t(3, 9), "Y", "NP"), (4, 99, t(4, 9), 99, t(6, 9), "N", "PA"),
                 (5, 10, t(1, 9), 10, t(1, 9), "N", "MD")]
    team = [(10, "Ana", "N"), (11, "Ben", "Y"), (12, "Cy", None)]
    p = spark.createDataFrame(providers, "provider_id long, created_by long, create_timestamp timestamp, "
                              "modified_by long, modify_timestamp timestamp, delete_ind string, degree string")
    u = spark.createDataFrame(team, "agent_id long, first_name string, delete_ind string")
    names = {a: n for a, n, d in team if d != "Y"}
    events = set()
    for _, cb, ct, mb, mt, dl, deg in providers:
        if cb in names:
            events.add((ct, names[cb], dl, deg, "create"))
        if mb in names:
            events.add((mt, names[mb], dl, deg, "modify"))
    got = [tuple(r) for r in provider_change_log(p, u).collect()]
    assert sorted(got, key=str) == sorted(events, key=str)
    times = [r[0] for r in got]
    assert times == sorted(times, reverse=True)
