"""Test loads in rounds, and loads through a client whose task dies.  All records are made up for the tests."""

from __future__ import annotations

import math
import os
import pathlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carryover.operators import loading, staging
from carryover.operators.trial_loads import TargetFull, load_in_rounds
from carryover.plans import jobs
from carryover.sources.targets import ClientTarget, TableTarget
from carryover.workspace import Workspace

STAGING = "AccountNumber string, Name string, source_table string, id string, success boolean, errors array<string>"


def test_every_eligible_row_is_tried_in_a_round_that_fits(spark, odd_tables):
    found = jobs.load_test_rounds(spark, odd_tables)
    payload = jobs.load_payload(spark, odd_tables)
    n = payload.count()
    rounds = [r["count"] for r in found.groupBy("round").count().orderBy("round").collect()]
    room = math.ceil(n / 5)
    assert sum(rounds) == n and all(r == room for r in rounds[:-1]) and 0 < rounds[-1] <= room
    assert found.where("success AND size(errors) = 0").count() == n
    back = found.select(*payload.columns)
    assert back.exceptAll(payload).isEmpty() and payload.exceptAll(back).isEmpty()


def test_the_target_ends_as_it_began(spark):
    ws = Workspace.create(spark)
    rows = [(f"{i % 9}", None if i == 3 else f"N{i}", "src_c", None, None, None) for i in range(23)]
    ws.write_version(staging.staging_name("Account"), spark.createDataFrame(rows, STAGING))
    before = spark.createDataFrame([("1", "old", "R1", False)] * 2, "AccountNumber string, Name string, Id string, IsDeleted boolean")
    target, most = TableTarget(ws), []
    target.seed("Account", before)
    delete = target.delete
    target.delete = lambda obj, ids: (most.append(target.read(obj).count()), delete(obj, ids))
    for _ in range(2):  # a second test load starts anew
        found = load_in_rounds(ws, target, "Account", "AccountNumber", "src_c", capacity=12)
        assert Counter(r.round for r in found.collect()) == {1: 10, 2: 10, 3: 3}
        assert target.read("Account").exceptAll(before).isEmpty() and target.read("Account").count() == 2
    assert most == [12, 12, 5] * 2
    with pytest.raises(TargetFull):
        load_in_rounds(ws, target, "Account", "AccountNumber", "src_c", capacity=2)


def _failing_store():
    """A record store made for this test; in a function, its class reaches executors by value."""

    class Store:
        def __init__(self, folder):
            self.folder = pathlib.Path(folder)

        def create(self, obj, record, request):
            if record["AccountNumber"] == "7" and not (self.folder / "died").exists():
                (self.folder / "died").touch()
                os._exit(1)
            with (self.folder / "made").open("a") as f:
                f.write(f"{record['AccountNumber']} {request}\n")
            if record["Name"] is None:
                raise ValueError("no name")
            return {"id": f"R{record['AccountNumber']}", "success": True, "errors": []}

    return Store


def test_a_task_that_dies_halfway_makes_no_record_twice(spark, tmp_path):
    ws = Workspace.create(spark)
    rows = [(f"{i}", None if i == 3 else f"N{i}", "src_c", None, None, None) for i in range(12)]
    ws.write_version(staging.staging_name("Account"), spark.createDataFrame(rows, STAGING).coalesce(1))
    store, folder = _failing_store(), str(tmp_path)
    target = ClientTarget(lambda: store(folder), partitions=1)
    args = (ws, target, "Account", "AccountNumber", "src_c", None)
    with pytest.raises(Exception):
        loading.load(*args)
    made = (tmp_path / "made").read_text().splitlines() if (tmp_path / "made").exists() else []
    done = loading.load(*args)
    after = (tmp_path / "made").read_text().splitlines()
    assert 0 < len(made) < 12 == len(after) == len(set(after)) and after[: len(made)] == made
    assert (done.sent, done.succeeded, done.failed) == (12, 11, 1)
    ids = {r.AccountNumber: r.id for r in done.staging.where(F.col("id").isNotNull()).collect()}
    assert ids == {f"{i}": f"R{i}" for i in range(12) if i != 3}
