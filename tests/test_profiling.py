"""Profiles of a small table, value by value."""

from __future__ import annotations

from carryover.operators import profiling


def test_profile_values(spark):
    rows = [(10, "b", None, [1]), (9, "B", None, None), (None, "b", None, [2]), (9, "é", None, [1])]
    df = spark.createDataFrame(rows, "n int, `a text` string, empty double, list array<int>")
    got = {r.column_name: tuple(r)[1:] for r in profiling.profile(df, approx_unique=True).collect()}
    assert got["n"][:5] == ("int", "9", "10", 4, 25.0)
    assert got["a text"][:5] == ("string", "B", "é", 4, 0.0)
    assert got["empty"][:5] == ("double", None, None, 4, 100.0)
    assert got["list"][1:5] == (None, None, 4, 25.0)
    assert {c: v[5] for c, v in got.items() if c != "list"} == {"n": 2, "a text": 3, "empty": 0}
    assert profiling.profile(df.limit(0)).first()["null_percentage"] is None
