"""JSON document sources on hand-built payloads, checked against Python's json module."""

from __future__ import annotations

import json

from tessera.sources.documents import ip_prefixes, variant_lookup


def test_ip_prefixes_keep_region_sort_descending_keep_repeats(spark):
    # made-up address ranges for the test
    docs = [
        json.dumps({"syncToken": "1", "prefixes": [
            {"ip_prefix": "3.5.140.0/22", "region": "ap-northeast-2", "service": "AMAZON"},
            {"ip_prefix": "13.34.37.64/27", "region": "us-west-2", "service": "AMAZON"},
            {"ip_prefix": "52.94.76.0/22", "region": "us-west-2", "service": "EC2"},
            {"ip_prefix": "52.94.76.0/22", "region": "us-west-2", "service": "EC2"}]}),
        json.dumps({"syncToken": "2", "prefixes": [
            {"ip_prefix": "9.0.0.0/8", "region": "us-west-2"}, {"ip_prefix": None, "region": "us-west-2"}]}),
        json.dumps({"syncToken": "3"}),
        "not json",
    ]
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    got = [r.ip_prefix for r in ip_prefixes(df, "us-west-2").collect()]
    assert got == ["9.0.0.0/8", "52.94.76.0/22", "52.94.76.0/22", "13.34.37.64/27", None]


def test_variant_lookup_sorts_keys_and_extracts_paths(spark):
    # made-up lookup responses; the last one is deliberately cut short
    payloads = [
        '{"Results":[{"Result":{"Paths":[{"Domain":"a.example","Technologies":[{"Name":"nginx","Tag":"web"}]}]}}],'
        '"Lookup":"a.example","Errors":[]}',
        '{"Lookup":"b.example","Results":[],"Errors":[{"Code":-4,"Message":"no data"}]}',
        '{"Lookup":"c.example","Results":[{"Res',
    ]
    df = spark.createDataFrame([(i, p) for i, p in enumerate(payloads)], "id int, payload string")
    paths = {"domain": ("$.Lookup", "string"),
             "first_tech": ("$.Results[0].Result.Paths[0].Technologies[0].Name", "string"),
             "errors": ("$.Errors", "string")}
    rows = {r.id: r for r in variant_lookup(df, paths, keep=["id"]).collect()}
    for i, p in enumerate(payloads):
        try:
            expected = json.dumps(json.loads(p), sort_keys=True, separators=(",", ":"))
        except json.JSONDecodeError:
            expected = None
        assert rows[i].sorted_json == expected
    assert (rows[0].domain, rows[0].first_tech) == ("a.example", "nginx")
    assert (rows[1].domain, rows[1].first_tech) == ("b.example", None)
    assert json.loads(rows[1].errors) == [{"Code": -4, "Message": "no data"}]
    assert rows[2].domain is None
