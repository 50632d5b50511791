"""Households against a brute-force grouping of all pairs."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tessera.operators.households import household_index


def test_households_equal_brute_force(spark):
    rng = random.Random(5)
    names = ["Lee", " lee ", "Moss", "", None]
    streets = ["1 Oak Street", "22 Elm Road", "1 OAK STREET ", None, "x"]
    people = [(i, rng.choice(names), rng.choice(streets), rng.choice(["90001", "90001-22", "90002", " ", None])) for i in range(60)]
    phones = [(i, str(rng.randrange(25)), rng.choice(["risk_low", "risk_low", "risk_high"])) for i in range(60) for _ in range(2)]
    person = spark.createDataFrame(people, "person_id long, last_name string, address_line_1 string, zip string")
    risk = spark.createDataFrame(phones, "person_id long, phone string, risk string").distinct()
    rows = {r.person_id: r for r in household_index(person, risk).collect()}

    from tessera.operators.quality import validate_addresses
    valid = {r.person_id for r in validate_addresses(person).where(F.col("is_valid")).collect()}
    places = {i: {("phone", p) for j, p, r in phones if j == i and r != "risk_high"} for i, *_ in people}
    for i, _, street, code in people:
        if i in valid and (code or "").strip():
            places[i].add((street.strip().lower(), code.strip()[:5]))
    surname = {i: (n or "").strip().lower() for i, n, *_ in people}
    home = {i: i for i in surname}
    for _ in people:
        for i in home:
            for j in home:
                if surname[i] and surname[i] == surname[j] and places[i] & places[j]:
                    home[i] = home[j] = min(home[i], home[j])
    assert {i: r.household_id for i, r in rows.items()} == home
    for i, r in rows.items():
        members = [j for j in home if home[j] == home[i]]
        assert r.members == len(members)
        assert r.mail_to == (i == min((j for j in members if j in valid), default=None))
