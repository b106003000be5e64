"""Snapshots that copy changed files alone."""

from carryover.sources.deliveries import copy_changed_files, delivered
from carryover.workspace import Workspace


def test_only_changed_files_are_copied(spark, tmp_path):
    ws = Workspace.create(spark)

    def deliver(part, rows):
        df = spark.createDataFrame(rows, "id int, `full name` string").coalesce(1)
        df.write.mode("overwrite").parquet(f"{tmp_path}/in/part {part}")

    def snapshot():
        copied = copy_changed_files(ws, "register", f"{tmp_path}/in")
        rows = delivered(ws, "register")
        assert rows.columns == ["id", "full name"]
        return copied, sorted(tuple(r) for r in rows.collect())

    deliver("a", [])
    assert snapshot() == (1, [])
    deliver("b", [(1, "x"), (1, "x")])
    deliver("c", [(2, None)])
    assert snapshot() == (2, [(1, "x"), (1, "x"), (2, None)])
    assert snapshot() == (0, [(1, "x"), (1, "x"), (2, None)])
    deliver("c", [(3, "y")])
    assert snapshot() == (1, [(1, "x"), (1, "x"), (3, "y")])
    assert [n for step, _, n in ws.audit if step == "copy_changed_files"] == [0, 3, 1]
    deliver("b", [])
    assert snapshot() == (1, [(3, "y")])
