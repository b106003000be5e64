"""Loading in resumable runs into a table target, outcomes and restarts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from carryover import workspace
from carryover.operators import loading, staging
from carryover.sources.targets import TableTarget
from carryover.workspace import Workspace

STAGING = "AccountNumber string, Name string, source_table string, id string, success boolean, errors array<string>"
TARGET = "Id string, IsDeleted boolean, AccountNumber string, Name string, CreatedDate timestamp_ntz, LastModifiedDate timestamp_ntz, attributes struct<type:string,url:string>"


def _setup(spark, extra=()):
    ws = Workspace.create(spark)
    rows = [(f"C-{i:02d}", f"Name {i}", "src_contractors", None, None, None) for i in range(25)]
    rows += [
        ("C-90", "In target", "src_contractors", "001T", None, None),
        ("C-91", "Flagged", "src_contractors", None, None, ["2"]),
        ("O-01", "Other source", "src_operators", None, None, None),
        *extra,
    ]
    ws.write_version(staging.staging_name("Account"), spark.createDataFrame(rows, STAGING), step="stage")
    target = TableTarget(ws)
    target.seed("Account", spark.createDataFrame([], TARGET))
    return ws, target


def test_eligible_rows_and_batch_order(spark):
    ws, _ = _setup(spark)
    rows = loading.eligible(ws.table(staging.staging_name("Account")), "src_contractors")
    assert rows.count() == 25
    batch = [r["AccountNumber"] for r in loading.next_batch(rows, "AccountNumber", 10).collect()]
    assert sorted(batch) == [f"C-{i:02d}" for i in range(10)]


def test_runs_take_the_next_rows_and_finish(spark):
    ws, target = _setup(spark)
    first = loading.load(ws, target, "Account", "AccountNumber", "src_contractors", 10)
    assert (first.run, first.sent, first.succeeded) == (1, 10, 10)
    second = loading.load(ws, target, "Account", "AccountNumber", "src_contractors", 10)
    assert (second.run, second.sent) == (2, 10)
    rest = loading.load_until_done(ws, target, "Account", "AccountNumber", "src_contractors")
    assert rest.sent == 5
    stg = rest.staging
    loaded = stg.filter(F.col("success"))
    assert loaded.count() == 25
    assert loaded.filter(F.col("id").isNull() | (F.size("errors") != 0)).count() == 0
    # Rows that were never eligible are unchanged.
    others = stg.filter(F.col("AccountNumber").isin("C-90", "C-91", "O-01"))
    kept = {r["AccountNumber"]: (r["id"], r["success"], r["errors"]) for r in others.collect()}
    assert kept == {"C-90": ("001T", None, None), "C-91": (None, None, ["2"]), "O-01": (None, None, None)}
    # Every created record is in the target exactly once.
    made = target.read("Account").filter(F.col("AccountNumber").startswith("C-"))
    assert made.count() == 25 and made.select("Id").distinct().count() == 25


def test_restart_after_create_does_not_create_twice(spark):
    ws, target = _setup(spark)
    name = staging.staging_name("Account")
    batch_name = loading._run_name("Account", "src_contractors", 1, "batch")
    batch = loading.next_batch(loading.eligible(ws.table(name), "src_contractors"), "AccountNumber", 10)
    ws.write_version(batch_name, batch, step="load_batch")
    token = f"{ws.root}|Account|src_contractors|1"
    target.create("Account", loading.payload(ws.table(batch_name)), "AccountNumber", token).count()
    resumed = loading.load(ws, target, "Account", "AccountNumber", "src_contractors", 10)
    assert (resumed.run, resumed.sent) == (1, 10)
    assert target.read("Account").count() == 10
    assert resumed.staging.filter(F.col("success")).count() == 10


def test_repeated_keys_refuse_the_load(spark):
    ws, target = _setup(spark, extra=[("C-00", "Again", "src_contractors", None, None, None), (None, "No key", "src_contractors", None, None, None)])
    with pytest.raises(loading.LoadRefused):
        loading.load_until_done(ws, target, "Account", "AccountNumber", "src_contractors")
    assert target.read("Account").count() == 0
    problems = {r["AccountNumber"]: r["rows"] for r in loading.key_problems(loading.eligible(ws.table(staging.staging_name("Account")), "src_contractors"), "AccountNumber").collect()}
    assert problems == {"C-00": 2, None: 1}


def test_outcomes_apply_only_to_eligible_rows(spark):
    stg = spark.createDataFrame(
        [("K1", "a", "s", None, None, None), ("K1", "b", "s", "001Z", None, None), ("K2", "c", "s", None, None, None), ("K3", "d", "t", None, None, None)],
        STAGING,
    )
    outcomes = spark.createDataFrame(
        [("K1", "001N", True, []), ("K2", None, False, ["Validation: bad"]), ("K3", "001M", True, [])],
        "key_value string, id string, success boolean, errors array<string>",
    )
    got = sorted((r["AccountNumber"], r["Name"], r["id"], r["success"], r["errors"]) for r in loading.apply_outcomes(stg, outcomes, "AccountNumber", "s").collect())
    assert got == [
        ("K1", "a", "001N", True, []),
        ("K1", "b", "001Z", None, None),
        ("K2", "c", None, False, ["Validation: bad"]),
        ("K3", "d", None, None, None),
    ]


def test_payload_keeps_null_fields(spark):
    stg = spark.createDataFrame([("K1", None, "s", None, None, None)], STAGING)
    assert loading.payload(stg).columns == ["AccountNumber", "Name"]
    assert loading.payload_json(stg).first()["record"] == '{"AccountNumber":"K1","Name":null}'


def test_a_run_writes_only_its_own_rows(spark, monkeypatch):
    monkeypatch.setattr(workspace, "MERGE_SHARE", 100)  # the staging here is too small to spare a merge
    ws, target = _setup(spark)
    name = staging.staging_name("Account")
    for _ in range(2):
        before = ws.table(name)
        done = loading.load(ws, target, "Account", "AccountNumber", "src_contractors", 10)
        assert spark.read.parquet(ws.latest_path(name)).count() == 10
        run = loading._run_name("Account", "src_contractors", done.run, "outcomes")
        expected = loading.apply_outcomes(before, ws.table(run), "AccountNumber", "src_contractors")
        assert sorted(map(repr, done.staging.collect())) == sorted(map(repr, expected.collect()))
