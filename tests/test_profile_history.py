"""Profiles kept per period against profiles of the rows themselves."""

import statistics

from pyspark.sql import functions as F

from carryover.operators.profile_history import add_profiles, profile_through
from carryover.operators.profiling import profile
from carryover.workspace import Workspace

SCHEMA = "year int, name string, staff bigint, tags array<string>"


def _rows(year, n):
    return [(year, f"m{i % 40}" if i % 7 else "", i * i if i % 3 else None, ["a"]) for i in range(n)]


def test_merged_profiles_equal_profiles_of_the_rows(spark):
    rows = _rows(2001, 300) + _rows(2003, 500) + _rows(None, 20) + [(2000, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    ws = Workspace.create(spark)
    add_profiles(ws, "history", df, F.col("year"))
    found = {(r.through, r.column_name): r for r in profile_through(ws.table("history")).collect()}
    assert len(found) == 3 * 4
    for year in (2000, 2001, 2003):
        part = df.where((F.col("year") <= year) | F.col("year").isNull())
        kept = [r for r in rows if r[0] is None or r[0] <= year]
        for i, p in enumerate(profile(part).collect()):
            r = found[year, p.column_name]
            values = [row[i] for row in kept if row[i] is not None]
            assert (r.min, r.max, r.row_count, r.null_count) == (p.min, p.max, p["count"], len(kept) - len(values))
            distinct = len({str(v) for v in values})
            assert abs(r.approx_unique - distinct) <= max(1, 0.15 * distinct)
            if p.column_name == "staff":
                low, *_, high = statistics.quantiles(values, n=20)[8:11]
                assert r.median in values and low <= r.median <= high
            elif p.column_name != "year":
                assert r.median is None


def test_only_new_periods_are_profiled(spark):
    ws = Workspace.create(spark)
    add_profiles(ws, "history", spark.createDataFrame(_rows(2001, 30) + _rows(None, 5), SCHEMA), F.col("year"))
    # The year 2001 has other rows by now, but its profile is kept; rows without a year are profiled anew.
    later = spark.createDataFrame(_rows(2001, 99) + _rows(2002, 10) + _rows(None, 6), SCHEMA)
    later = later.withColumn("closed", F.lit(True))

    def counts():
        rows = profile_through(ws.table("history")).where("column_name = 'closed'").orderBy("through").collect()
        return [(r.through, r.row_count, r.null_count) for r in rows]

    assert add_profiles(ws, "history", later, F.col("year")) == 3
    assert counts() == [(2001, 36, 30), (2002, 46, 30)]
    assert add_profiles(ws, "history", later, F.col("year"), again=[2001]) == 3
    assert counts() == [(2001, 105, 0), (2002, 115, 0)]


def test_table_without_rows_or_numbers(spark):
    ws = Workspace.create(spark)
    add_profiles(ws, "empty", spark.createDataFrame([], SCHEMA), F.col("year"))
    assert profile_through(ws.table("empty")).collect() == []
    add_profiles(ws, "blank", spark.createDataFrame([(2001, None, None, None)], SCHEMA), F.col("year"))
    rows = {r.column_name: r for r in profile_through(ws.table("blank")).collect()}
    assert (rows["staff"].median, rows["staff"].approx_unique, rows["name"].min) == (None, 0, None)
