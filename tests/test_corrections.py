"""Upserts into a table target, merged records and clusters of names."""

from __future__ import annotations

from collections import Counter

from carryover.operators import corrections, duplicates
from carryover.sources.targets import TableTarget
from carryover.workspace import Workspace

STAGED = "AccountNumber string, Name string, Type string, source_table string, id string, success boolean, errors array<string>"
STAGED_COLUMNS = [c.split()[0] for c in STAGED.split(", ")]
HELD = "Id string, IsDeleted boolean, AccountNumber string, Name string, Type string"


def _staging(spark, target):
    ids = {r.AccountNumber: r.Id for r in target.read("Account").collect()}
    rows = [
        ("new", "N", "t", None),
        ("new", "N", "t", ["Duplicate: 2"]),
        ("agrees", "A", None, None),
        ("differs", "new name", "t", None),
        ("conflict", "one", "t", None),
        ("conflict", "two", "t", None),
        ("flagged", "N", "t", ["Duplicate: 3"]),
        (None, "no key", "t", None),
    ]
    return spark.createDataFrame([(k, n, t, "src", ids.get(k), None, e) for k, n, t, e in rows], STAGED)


def test_upsert_creates_corrects_and_then_rests(spark, tmp_path):
    ws = Workspace.create(spark, str(tmp_path))
    target = TableTarget(ws)
    held = [("1", False, "agrees", "A", "kept"), ("2", True, "differs", "old name", "t"), ("3", False, "other", "O", None)]
    target.seed("Account", spark.createDataFrame(held, HELD))

    def run():
        done = corrections.upsert(ws, target, "Account", "AccountNumber", _staging(spark, target))
        return {r.AccountNumber: (r.action, r.changed_fields) for r in done.collect()}

    first = run()
    assert first == {
        "new": ("created", []),
        "agrees": ("unchanged", []),
        "differs": ("updated", ["Name"]),
        "conflict": ("conflict", []),
        "flagged": ("duplicate", []),
        None: ("conflict", []),
    }
    after = {r.AccountNumber: tuple(r) for r in target.read("Account").collect()}
    assert after["agrees"] == held[0] and after["other"] == held[2]
    assert after["differs"] == ("2", True, "differs", "new name", "t")
    assert after["new"][1:] == (False, "new", "N", "t") and len(after) == 4

    again = run()
    assert {action for action, _ in again.values()} == {"unchanged", "conflict", "duplicate"}
    assert target.read("Account").count() == 4


def test_a_second_upsert_of_one_staging_creates_nothing(spark, tmp_path):
    ws = Workspace.create(spark, str(tmp_path))
    target = TableTarget(ws)
    target.seed("Account", spark.createDataFrame([("1", False, "differs", "old name", "t")], HELD))
    staged = _staging(spark, target).drop("id").selectExpr("*", "string(null) id").select(*STAGED_COLUMNS)
    first, second = (corrections.upsert(ws, target, "Account", "AccountNumber", staged) for _ in range(2))
    actions = [Counter(r.action for r in done.collect()) for done in (first, second)]
    assert actions[0]["created"] == 2 and actions[0]["updated"] == 1
    assert set(actions[1]) == {"unchanged", "conflict", "duplicate"}
    assert target.read("Account").count() == 3


def test_staged_rows_move_once_to_their_key(spark):
    """Records are brought to the staged rows; those, being wide, are not sent on to the records."""
    records = spark.createDataFrame([("1", False, "a", "old", None), ("2", False, "a", "x", None), ("9", False, "z", "z", None)], HELD)
    rows = [("a", "x", None, "src", None), ("b", "y", None, "src", None), ("c", "new", None, "src", "1"), (None, "n", None, "src", "2")]
    staged = spark.createDataFrame([(*r, None, None) for r in rows], STAGED)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = corrections.upsert_plan(staged, records, "AccountNumber", look_up=True)
        assert "hashpartitioning(id#" not in plan._jdf.queryExecution().executedPlan().toString()
        found = {r.AccountNumber: (r.id, r.action, r.changed_fields) for r in plan.collect()}
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert found == {
        "a": ("2", "unchanged", []),
        "b": (None, "created", []),
        "c": ("1", "updated", ["AccountNumber", "Name"]),
        None: ("2", "conflict", []),
    }


def test_merge_moves_contacts_and_settles(spark, tmp_path):
    ws = Workspace.create(spark, str(tmp_path))
    accounts = spark.createDataFrame(
        [("1", False, "k", "a", None), ("2", False, "k", "b", None), ("3", False, "k", "c", None), ("4", True, "k", "d", None),
         ("5", False, "K", "e", None), ("6", False, None, "f", None), ("7", False, None, "g", None)],
        HELD,
    )
    contacts = spark.createDataFrame([("c1", "1"), ("c2", "1"), ("c3", "3"), ("c4", "4"), ("c5", None)], "Id string, AccountId string")
    merged = corrections.merge_records(ws, accounts, contacts, "AccountNumber")
    assert sorted(map(tuple, merged.collect())) == [("1", "k", "3", 2), ("2", "k", "3", 0)]
    assert {r.Id for r in ws.table("tgt_account").where("IsDeleted").collect()} == {"1", "2", "4"}
    assert dict(map(tuple, ws.table("tgt_contact").collect())) == {"c1": "3", "c2": "3", "c3": "3", "c4": "4", "c5": None}
    again = corrections.merge_records(ws, ws.table("tgt_account"), ws.table("tgt_contact"), "AccountNumber")
    assert again.count() == 0


def test_clusters_join_names_through_others(spark):
    chain = ["northern quarry services", "northern quarry services a", "northern quarry services ab", "northern quarry services abcd"]
    rows = [(n, "s") for n in [*chain, "NORTHERN  quarry services", "unrelated", "x", None]]
    found = duplicates.company_clusters(spark.createDataFrame(rows, "name string, source string")).collect()
    assert {r.norm_name: (r.company, r.name_rows) for r in found} == {
        chain[0]: (chain[0], 2), **{n: (chain[0], 1) for n in chain[1:]}, "unrelated": ("unrelated", 1), "x": ("x", 1)
    }
