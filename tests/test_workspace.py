"""Versioned tables, replacement, exports, snapshots and snapshot merges."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from carryover import workspace
from carryover.sources import snapshots
from carryover.workspace import Workspace


def test_replace_swaps_rows_and_schema_and_skips_empty(spark):
    ws = Workspace.create(spark)
    a = spark.createDataFrame([(1, "x")], "a int, b string")
    b = spark.createDataFrame([("p",), ("p",), (None,)], "c string")
    assert ws.replace("snap", a) == 1
    assert ws.replace("snap", b) == 3
    assert ws.replace("snap", a.filter(F.lit(False)), skip_empty=True) is None
    assert ws.table("snap").schema == b.schema
    assert sorted(ws.table("snap").collect(), key=repr) == sorted(b.collect(), key=repr)
    ws.replace("snap", a.filter(F.lit(False)))
    assert ws.table("snap").count() == 0 and ws.table("snap").columns == ["a", "b"]


def test_half_written_version_is_invisible(spark):
    ws = Workspace.create(spark)
    ws.write_version("t", spark.createDataFrame([(1,)], "a int"))
    ws.fs.mkdirs(f"{ws.table_dir('t')}/v00000002")  # a version without _SUCCESS
    assert ws.latest_path("t").endswith("v00000001")
    assert ws.write_version("t", spark.createDataFrame([(2,), (3,)], "a int")) == 2
    assert ws.latest_path("t").endswith("v00000003")


def test_export_writes_header_and_json_for_nested(spark):
    ws = Workspace.create(spark)
    df = spark.createDataFrame([("k", ["x", "y"])], "k string, errors array<string>")
    assert ws.export("report", df) == 1
    back = spark.read.option("header", True).csv(ws.export_path("report")).collect()
    assert [tuple(r) for r in back] == [("k", '["x","y"]')]
    assert ws.audit[-1] == ("export", "report", 1)


def test_snapshot_sources_names_tables_by_stem(spark, tmp_path):
    folder = tmp_path / "in"
    spark.createDataFrame([(1,), (1,)], "a int").write.parquet(str(folder / "SRC_Mines.parquet"))
    spark.createDataFrame([(2,)], "a int").write.parquet(str(folder / "other.parquet"))
    ws = Workspace.create(spark)
    got = [tuple(r) for r in snapshots.snapshot_sources(ws, str(folder), "SRC*").collect()]
    assert got == [("src_mines", 2)]
    assert ws.table("src_mines").count() == 2


def test_merge_snapshot_is_idempotent(spark):
    prev = spark.createDataFrame([("1", "stale"), ("2", "stale"), ("3", "keep")], "Id string, Name string")
    changes = spark.createDataFrame([("1", "new"), ("4", "ins"), ("1", "new")], "Id string, Name string")
    once = snapshots.merge_snapshot(prev, changes, "Id")
    twice = snapshots.merge_snapshot(once, changes, "Id")
    expected = [("1", "new"), ("2", "stale"), ("3", "keep"), ("4", "ins")]
    assert sorted(tuple(r) for r in once.collect()) == expected
    assert sorted(tuple(r) for r in twice.collect()) == expected


def _changed(spark, key, value):
    return spark.createDataFrame([(key, value)], "k string, v int")


def test_changes_are_written_alone_and_merged_for_good_in_time(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MERGE_SHARE", 100)
    monkeypatch.setattr(workspace, "MERGE_COUNT", 3)
    ws = workspace.Workspace.create(spark)
    ws.write_version("t", spark.createDataFrame([("a", None), ("b", None), ("b", 9), (None, None)], "k string, v int"))
    for key, value in [("b", 1), ("b", 1), ("x", 5)]:  # the same change twice, as after a restart
        assert ws.write_changes("t", _changed(spark, key, value), ["k"], "v IS NULL") == 1
        assert spark.read.parquet(ws.latest_path("t")).count() == 1
        assert sorted(map(tuple, ws.table("t").collect()), key=repr) == [("a", None), ("b", 1), ("b", 9), (None, None)]
    ws.write_changes("t", _changed(spark, "a", 2), ["k"], "v IS NULL")
    assert spark.read.parquet(ws.latest_path("t")).count() == 4
    assert sorted(map(tuple, ws.table("t").collect()), key=repr) == [("a", 2), ("b", 1), ("b", 9), (None, None)]


def test_clean_up_spares_versions_in_use(spark):
    ws = workspace.Workspace.create(spark)
    for n in (1, 2):
        ws.write_version("t", spark.range(n))
    with ws.reading("t") as held:
        for n in (3, 4):
            ws.write_version("t", spark.range(n))
        ws.fs.mkdirs(f"{ws.table_dir('t')}/v00000005/_temporary")  # still being written
        assert ws.clean_up("t") == [1, 3]
        assert held.count() == 2 and ws.table("t").count() == 4
    assert ws.clean_up("t") == [2] and ws.clean_up("t") == []
    assert workspace.Workspace(spark, ws.root).clean_up("t") == []
    assert sorted(ws.fs.list_dirs(ws.table_dir("t"))) == ["_readers", "v00000004", "v00000005"]


def test_clean_up_keeps_what_changes_build_on(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MERGE_SHARE", 100)
    ws = workspace.Workspace.create(spark)
    ws.write_version("t", spark.range(1))
    ws.write_version("t", _changed(spark, "a", None))
    ws.write_changes("t", _changed(spark, "a", 3), ["k"], "v IS NULL")
    assert ws.clean_up("t") == [1]
    assert ws.table("t").collect() == [("a", 3)]


def test_exports_are_packed(spark, tmp_path):
    ws = Workspace.create(spark, str(tmp_path))
    rows = spark.range(1000).selectExpr("concat('row ', id) text", "repeat('same ', 20) note")
    ws.export("report", rows)
    files = list(Path(ws.export_path("report")).glob("part-*"))
    assert sum(f.stat().st_size for f in files) < 20_000
    assert ws.exported("report", rows.schema).exceptAll(rows).isEmpty() and ws.exported("report", rows.schema).count() == 1000
