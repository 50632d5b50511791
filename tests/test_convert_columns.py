"""Converting text columns: bad values become NULL, or drop their row."""

from __future__ import annotations

import datetime as dt

from tessera.sources.files import convert_columns

ROWS = [
    ("1", "2023-01-05", "4.5"),
    ("x", "2023-01-06", "1"),      # bad integer
    ("3", "2023-02-30", "2"),      # impossible date
    ("4", None, ""),               # missing and empty values are not errors
    (" 5 ", "2023-03-01", "abc"),  # padded integer converts; bad decimal
]
TYPES = {"n": "int", "d": "date", "v": "decimal(10,2)"}


def test_bad_values_become_null(spark):
    df = spark.createDataFrame(ROWS, "n string, d string, v string")
    got = convert_columns(df, TYPES, drop_errors=False).collect()
    assert len(got) == len(ROWS)
    assert [r.n for r in got] == [1, None, 3, 4, 5]
    assert got[2].d is None and got[0].d == dt.date(2023, 1, 5)
    assert got[4].v is None and got[3].v is None


def test_error_rows_are_dropped(spark):
    df = spark.createDataFrame(ROWS, "n string, d string, v string")
    got = convert_columns(df, TYPES).collect()
    assert [r.n for r in got] == [1, 4]
    assert got[1].d is None and got[1].v is None
    assert [f.dataType.simpleString() for f in convert_columns(df, TYPES).schema.fields] == ["int", "date", "decimal(10,2)"]
