"""Refused loads, whole migrations against a remote store, and exports that come back unchanged."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from carryover.operators import loading, mapping, staging
from carryover.plans.migration import migrate
from carryover.sources.targets import ClientTarget, TableTarget
from carryover.workspace import Workspace, shared_root

STAGING = "AccountNumber string, Name string, source_table string, id string, success boolean, errors array<string>"
ARGS = ("Account", "AccountNumber", "src_c")


def _staged(ws, keys):
    rows = [(k, f"Name {i}", "src_c", None, None, None) for i, k in enumerate(keys)]
    ws.write_version(staging.staging_name("Account"), ws.spark.createDataFrame(rows, STAGING))


def test_a_refused_load_goes_on_once_the_data_is_repaired(spark):
    ws = Workspace.create(spark)
    target = TableTarget(ws)
    _staged(ws, ["A", "A", None])
    for _ in range(2):
        refused = loading.load(ws, target, *ARGS, batch_size=10)
        assert refused.sent == 0 and refused.refused.count() == 2
    _staged(ws, ["A", "B"])
    done = loading.load(ws, target, *ARGS, batch_size=10)
    assert (done.sent, done.succeeded, done.refused) == (2, 2, None)


def test_records_with_equal_or_missing_keys_get_their_own_ids(spark):
    ws = Workspace.create(spark)
    records = spark.createDataFrame([("A", "x")] * 50 + [(None, "y")] * 50, "AccountNumber string, Name string")
    target = TableTarget(ws)
    made = target.create("Account", records, "AccountNumber", "run-1")
    assert made.select("id").distinct().count() == 100
    again = target.create("Account", records, "AccountNumber", "run-1")
    assert sorted(r.id for r in made.collect()) == sorted(r.id for r in again.collect())
    assert target.read("Account").count() == 100


def _inputs(folder, spark, names):
    """A source and its mapping; the names and the broken key are made up for the test."""
    source = spark.createDataFrame(names, "number string, name string")
    source.write.mode("overwrite").parquet(f"{folder}/src_c.parquet")
    rules = [("Account", f, "src_c", "copy", c, None, None) for f, c in (("AccountNumber", "number"), ("Name", "name"))]
    columns = ", ".join(f"{c} string" for c in mapping.MAPPING_COLUMNS)
    spark.createDataFrame(rules, columns).write.mode("overwrite").parquet(f"{folder}/mapping.parquet")


def _folder_store():
    """The class of a small record store; made in a function, it reaches executors by value."""

    class FolderStore:
        """A small record store for this test: one JSON file per record in a local folder."""

        def __init__(self, folder):
            self.folder = folder

        def _files(self, obj):
            import pathlib

            return sorted(pathlib.Path(self.folder).glob(f"{obj}-*.json"))

        def create(self, obj, record, request):
            number = record["AccountNumber"]
            if record["Name"] == "bad":
                raise ValueError("no such name")
            with open(f"{self.folder}/{obj}-{number}.json", "w") as f:
                json.dump({"Id": f"R{number}", "IsDeleted": False, **record}, f)
            return {"id": f"R{number}", "success": True, "errors": []}

        def schema(self, obj):
            return "Id string, IsDeleted boolean, AccountNumber string, Name string" if self._files(obj) else None

        def pages(self, obj):
            return [str(p) for p in self._files(obj)]

        def read(self, obj, page):
            with open(page) as f:
                return [json.load(f)]

    return FolderStore


def test_migration_into_a_remote_store_after_repair_and_again(spark, tmp_path):
    store = tmp_path / "store"
    store.mkdir()
    folder = str(store)

    store_class = _folder_store()
    target = ClientTarget(lambda: store_class(folder), partitions=2)
    store_class(folder).create("Account", {"AccountNumber": "1", "Name": "one"}, "")
    ws = Workspace.create(spark)
    run = lambda **more: migrate(
        ws, target, str(tmp_path), f"{tmp_path}/mapping.parquet", source="src_c", dup_by=None, **more
    ).collect()
    _inputs(tmp_path, spark, [("1", "one"), ("2", "two"), ("2", "other")])
    assert "load" not in {r.step for r in run()} and len(list(store.iterdir())) == 1
    _inputs(tmp_path, spark, [("1", "one"), ("2", "two"), ("3", "bad")])
    first = run()
    assert first[-1].step == "postload_report" and first[-1].row_count == 3
    assert len(list(store.iterdir())) == 2
    errors = {r.AccountNumber: r.errors for r in ws.table("stg_account").collect()}
    assert errors == {"1": None, "2": [], "3": ["ValueError: no such name"]}
    assert run() == first
    _inputs(tmp_path, spark, [("1", "one"), ("2", "two"), ("4", "four")])
    assert run(again=True)[-1].row_count == 3 and len(list(store.iterdir())) == 3


def test_exports_come_back_unchanged(spark):
    rows = [(" Acme ", "a"), ("", "b"), (None, "c"), ('say "hi", ok', "d"), ("two\nlines", "e"), ("back\\slash", "f"), ("\t", "g")]
    df = spark.createDataFrame(rows, "text string, `other name` string")
    ws = Workspace.create(spark)
    assert ws.export("t", df) == len(rows)
    back = ws.exported("t", df.schema)
    assert back.columns == df.columns
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


def test_every_bad_mapping_row_is_named(spark):
    columns = ", ".join(f"{c} string" for c in mapping.MAPPING_COLUMNS)
    bad = spark.createDataFrame([("Account", f"F{i}_", "src_c", "lookup", None, None, None) for i in range(45)], columns)
    with pytest.raises(mapping.MappingError) as error:
        mapping.validate_mapping(bad)
    assert all(f"F{i}_" in str(error.value) for i in range(45))


def test_a_cluster_needs_a_shared_folder():
    class Session:
        class conf:
            get = staticmethod(lambda *a: None)

        class sparkContext:
            master = "spark://host:7077"
            getConf = staticmethod(lambda: Session.conf)

            class _jsc:
                sc = staticmethod(lambda: type("", (), {"getCheckpointDir": lambda s: type("", (), {"isDefined": lambda s: False})()})())

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(Session)


def test_appending_and_replacing_a_source(spark):
    first = staging.with_load_state(spark.createDataFrame([("1", 5, "a")], "AccountNumber string, Size int, source_table string"))
    more = staging.with_load_state(spark.createDataFrame([(2, "x", "b")], "AccountNumber int, Phone string, source_table string"))
    both = staging.append_by_name(first, more)
    assert both.columns == ["AccountNumber", "Size", "Phone", "source_table", "id", "success", "errors"]
    assert sorted(tuple(r)[:4] for r in both.collect()) == [("1", 5, None, "a"), ("2", None, "x", "b")]
    loaded = both.withColumn("id", F.lit("R"))
    new = staging.replace_source(loaded, more, "b")
    assert sorted((r.AccountNumber, r.id) for r in new.collect()) == [("1", "R"), ("2", None)]
    assert [r.AccountNumber for r in staging.replace_source(loaded, more.limit(0), "b").collect()] == ["1"]
