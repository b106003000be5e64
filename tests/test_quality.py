"""Source and target checks against brute-force versions on small built rows."""

from __future__ import annotations

from datetime import datetime
from itertools import combinations

from carryover.operators import quality

SPELLS = "operator_id string, operator_name string, mine_id string, begin_date timestamp_ntz, end_date timestamp_ntz"


def d(y, m=1, day=1):
    return datetime(y, m, day)


def _spells():
    return [
        ("O1", "Alpha", "M1", d(1993), d(2001)),
        ("O2", "Beta", "M1", d(2000, 6), None),  # overlaps O1 in 2000-2001
        ("O3", "Gamma", "M1", d(2001), None),  # starts exactly when O1 ends
        ("O3", "Gamma", "M1", d(2001), None),  # repeated row
        ("O4", "Delta", "M2", d(2010), d(2012)),
        ("O5", "Eps", "M2", d(2012), None),  # half-open: no overlap with O4
        ("O6", "Zeta", "M3", d(2020), d(2020, 1, 1)),  # empty spell
        ("O7", "Eta", "M4", None, None),  # no begin date
    ]


def _overlap(a, b):
    return (a[4] is None or b[3] < a[4]) and (b[4] is None or a[3] < b[4])


def test_spell_overlaps_equal_brute_force(spark):
    rows = _spells()
    df = spark.createDataFrame(rows, SPELLS)
    got = sorted(
        tuple(sorted([(r["operator_a"], r["begin_a"]), (r["operator_b"], r["begin_b"])]))
        for r in quality.spell_overlaps(df).collect()
    )
    distinct = sorted({r for r in rows if r[3] is not None}, key=repr)
    expected = sorted(
        tuple(sorted([(a[0], a[3]), (b[0], b[3])]))
        for a, b in combinations(distinct, 2)
        if a[2] == b[2] and _overlap(a, b)
    )
    assert got == expected
    assert len(expected) == 2


def test_current_operator_is_latest_open_spell(spark):
    df = spark.createDataFrame(_spells(), SPELLS)
    got = {r["mine_id"]: (r["operator_id"], r["open_spells"]) for r in quality.current_operators(df).collect()}
    assert got == {"M1": ("O3", 2), "M2": ("O5", 1), "M4": ("O7", 1)}


def test_mine_operator_issues(spark):
    spells = spark.createDataFrame(_spells(), SPELLS)
    mines = spark.createDataFrame(
        [("M1", "O2"), ("M1", "O2"), ("M2", "O5"), ("M3", "O6"), ("M5", None), ("M6", "O99")],
        "mine_id string, operator_id string",
    )
    got = {r["mine_id"]: r["issue"] for r in quality.mine_operator_issues(mines, spells).collect()}
    assert got == {"M1": "not_current", "M3": "no_open_spell", "M5": "no_operator", "M6": "unknown_operator"}


def test_snapshot_changes_compare_row_sets(spark):
    schema = "k string, v string"
    old = spark.createDataFrame([("1", "a"), ("2", "b"), ("3", None), ("4", "x"), ("4", "y"), ("5", "z")], schema)
    new = spark.createDataFrame([("1", "a"), ("2", "B"), ("3", None), ("4", "y"), ("4", "x"), ("4", "x"), ("6", "n")], schema)
    got = {r["k"]: r["change"] for r in quality.snapshot_changes(old, new, "k").collect()}
    assert got == {"2": "update", "5": "delete", "6": "insert"}


def test_address_mine_orphans(spark):
    addresses = spark.createDataFrame([("M1",), ("M1",), ("M9",), ("M9",)], "mine_id string")
    mines = spark.createDataFrame([("M1",), ("M2",)], "mine_id string")
    got = {r["mine_id"]: (r["side"], r["rows"]) for r in quality.address_mine_orphans(addresses, mines).collect()}
    assert got == {"M9": ("address_only", 2), "M2": ("mine_only", 1)}


def test_contact_orphans_and_key_conflicts(spark):
    accounts = spark.createDataFrame(
        [("A1", False, "C-1"), ("A2", True, "C-1"), ("A3", False, None), ("A4", False, None)],
        "Id string, IsDeleted boolean, AccountNumber string",
    )
    contacts = spark.createDataFrame(
        [("K1", "A1"), ("K2", None), ("K3", "A9"), ("K4", "A2")], "Id string, AccountId string"
    )
    got = {r["Id"]: r["issue"] for r in quality.contact_account_orphans(contacts, accounts).collect()}
    assert got == {"K2": "no_account", "K3": "missing_account", "K4": "deleted_account"}
    conflicts = [(r["AccountNumber"], r["ids"], r["kept_id"]) for r in quality.target_key_conflicts(accounts).collect()]
    assert conflicts == [("C-1", ["A1", "A2"], "A2")]
