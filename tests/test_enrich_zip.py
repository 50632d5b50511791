"""ZIP enrichment on hand-built rows, checked against a plain-Python brute force."""

from __future__ import annotations

from tessera.operators.quality import enrich_zip


def brute_force(people, lookup):
    best = {}
    for z, city, county in lookup:
        if z is None:
            continue
        if z not in best or (city, county) < best[z]:
            best[z] = (city, county)
    out = []
    for pid, z in people:
        z5 = None if z is None else z.strip()[:5]
        city, county = best.get(z5, (None, None))
        out.append((pid, z5, city, county))
    return sorted(out)


def test_enrich_zip_matches_brute_force(spark):
    # made-up ZIPs and places for the test
    people = [(1, "85004"), (2, "85004-1234"), (3, "  85251 "), (4, "8500"), (5, None),
              (6, "99999"), (7, ""), (8, "85004"), (9, "8501")]
    lookup = [("85004", "Phoenix", "Maricopa"), ("85004", "Alpha", "Zeta"), ("85251", "Scottsdale", "Maricopa"),
              ("8501", "Short", "Four"), (None, "Nowhere", "None")]
    p = spark.createDataFrame(people, "person_id long, zip string")
    z = spark.createDataFrame(lookup, "zip string, city string, county string")
    got = sorted(tuple(r) for r in enrich_zip(p, z).collect())
    assert got == brute_force(people, lookup)
    assert enrich_zip(p, z).columns == ["person_id", "zip5", "city", "county"]
