"""Rolling back loads: what was used or edited since stays."""

from carryover.operators.rollback import roll_back
from carryover.sources.targets import TableTarget
from carryover.workspace import Workspace

RECORDS = [
    # Id, AccountNumber, Name, Fax, IsDeleted
    ("1", "a", "Ann", None, False),
    ("2", "b", "Bob", None, True),
    ("3", "c", "Cy", "5", False),
    ("4", "d", "Di (new)", None, False),
    ("5", None, None, None, False),
    ("6", "f", "Flo", None, False),
    ("7", "g", "Gus", None, False),
]


def test_only_untouched_records_go(spark):
    ws = Workspace.create(spark)
    target = TableTarget(ws)
    target.seed("Account", spark.createDataFrame(RECORDS, "Id string, AccountNumber string, Name string, Fax string, IsDeleted boolean"))
    made = [(i, True, "Account") for i in "12345599"]  # 5 answered twice, 9 is not in the target
    made += [("6", False, "Account"), ("7", True, "Contact"), (None, True, "Account")]
    responses = spark.createDataFrame(made, "id string, success boolean, object string")
    contacts = spark.createDataFrame([("3", False), ("3", False), ("1", True), (None, False)], "AccountId string, IsDeleted boolean")
    staged = [("a", "Ann", None), ("a", "Ann", None), ("b", "Bob", None), ("c", "Cy", "5"), ("d", "Di", None), (None, None, None)]
    stg = spark.createDataFrame(
        [(*r, None, None, None, "src") for r in staged],
        "AccountNumber string, Name string, Fax string, id string, success boolean, errors array<string>, source_table string",
    )

    def run():
        plan = roll_back(ws, target, "Account", "AccountNumber", responses, contacts, stg)
        return sorted((r.Id, r.AccountNumber, r.action) for r in plan.collect())

    kept = [("2", "b", "gone"), ("3", "c", "in use"), ("4", "d", "edited")]
    assert run() == sorted([("1", "a", "removed"), ("5", None, "removed"), *kept])
    assert sorted(r.Id for r in target.read("Account").collect()) == ["2", "3", "4", "6", "7"]
    assert run() == kept
