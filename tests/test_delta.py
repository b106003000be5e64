"""A second delivery against a full upsert of the same rows."""

from carryover.operators import mapping
from carryover.plans.delta import migrate_delivery
from carryover.sources.targets import TableTarget
from carryover.workspace import Workspace


def test_second_delivery(spark, tmp_path):
    ws = Workspace.create(spark)
    columns = ", ".join(f"{c} string" for c in mapping.MAPPING_COLUMNS)
    fields = {"target_object": "Account", "source_table": "src_contractors", "transform_action": "copy"}
    rows = [("AccountNumber", "number"), ("Name", "name"), ("Fax", "fax")]
    named = [fields | {"target_field": t, "source_column": s} for t, s in rows]
    ws.replace("mapping", spark.createDataFrame([tuple(r.get(c) for c in mapping.MAPPING_COLUMNS) for r in named], columns))
    target = TableTarget(ws)
    schema = "Id string, AccountNumber string, Name string, Fax string, IsDeleted boolean, LastModifiedDate timestamp_ntz"
    target.seed("Account", spark.createDataFrame([], schema))

    def deliver(part, rows):
        df = spark.createDataFrame(rows, "number string, name string, fax string").coalesce(1)
        df.write.mode("overwrite").parquet(f"{tmp_path}/{part}")

    def run():
        found = migrate_delivery(ws, target, str(tmp_path)).collect()
        return {r.AccountNumber: (r.action, *r.changed_fields) for r in found}, [n for step, _, n in ws.audit if step == "copy_changed_files"]

    deliver("a", [("1", "one", None), ("2", "same", None)])
    deliver("b", [("0", "same", None), ("3", "three", "5")])
    first, copied = run()
    assert copied == [4] and sorted(a for a, *_ in first.values()) == ["created", "created", "created", "duplicate"]
    flagged = next(k for k, (a, *_) in first.items() if a == "duplicate")
    free = {"0": "2", "2": "0"}[flagged]
    # The row that made another one a duplicate goes, and a number gets a new name.
    rest = [("3", "drei", None)] if free == "0" else [("3", "drei", None), ("0", "other", None)]
    deliver("b", rest)
    second, copied = run()
    assert copied == [4, len(rest)]
    assert second["1"] == ("unchanged",) and second["3"] == ("updated", "Name")
    if free == "0":
        assert second["2"] == ("created",) and second["0"] == ("missing",)
    names = {r.AccountNumber: (r.Name, r.Fax) for r in target.read("Account").collect()}
    assert names["3"] == ("drei", "5") and names["1"] == ("one", None)
    assert not {a for a, *_ in run()[0].values()} & {"created", "updated"}
