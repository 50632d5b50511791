"""Payer mix on hand-built appointments, checked against a plain-Python count."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from tessera.operators.agents import payer_mix


def test_payer_mix_matches_brute_force(spark):
    d1, d2 = dt.date(2023, 5, 1), dt.date(2023, 5, 2)
    # made-up appointments: repeated encounters, no encounter, uninsured, unnamed payer
    outcomes = [(1, 10, d1, "Alpha"), (2, 10, d1, "Alpha"), (3, 11, d1, "Alpha"), (4, None, d1, "Alpha"),
                (5, 12, d2, "Beta"), (6, 13, d2, None), (7, 14, d2, "Beta")]
    enc_payers = [(10, 1), (11, 2), (11, 1), (12, 7), (14, 2)]
    payers = [(1, "Acme Health"), (2, "Blue Plan"), (2, "Blue Plan")]
    o = spark.createDataFrame(outcomes, "appt_id long, enc_id long, appt_date date, brand string")
    e = spark.createDataFrame(enc_payers, "enc_id long, payer_id long")
    p = spark.createDataFrame(payers, "payer_id long, payer_name string")

    primary = {}
    for enc, pid in enc_payers:
        primary[enc] = min(pid, primary.get(enc, pid))
    names = dict(payers)
    expected = Counter((d, b, names.get(primary.get(enc))) for _, enc, d, b in outcomes if enc is not None)

    got = {(r.appt_date, r.brand, r.payer_name): r.appointments for r in payer_mix(o, e, p).collect()}
    assert got == dict(expected)
