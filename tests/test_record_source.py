"""Reading a remote store: pages in parallel, and only changes where these are enough."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from carryover.sources.targets import ClientTarget, refresh_snapshot
from carryover.workspace import Workspace


def _store(folder):
    class Store:
        """A small record store for this test: a page is a JSON file; every read is noted."""

        def schema(self, obj):
            return "Id string, Size long, LastModifiedDate timestamp_ntz, attributes struct<type: string>"

        def pages(self, obj):
            return ["a", "b", "c"]

        def read(self, obj, page, since=None):
            import json
            import uuid

            with open(f"{folder}/{page}.json") as f:
                records = [r for r in json.load(f) if since is None or r["LastModifiedDate"] >= since]
            with open(f"{folder}/sent-{uuid.uuid4().hex}", "w") as f:
                f.write(str(len(records)))
            return records

    return Store


def _record(number, day, size=None):
    return {"Id": f"R{number}", "Size": size, "LastModifiedDate": f"2024-01-{day:02d}T10:00:00", "attributes": {"type": "Account"}}


def test_only_changes_are_fetched(spark, tmp_path):
    pages = {"a": [_record(i, 1 + i) for i in range(5)], "b": [_record(i, 1 + i) for i in range(5, 9)], "c": []}

    def write():
        for page, records in pages.items():
            (tmp_path / f"{page}.json").write_text(json.dumps(records))

    def sent():
        files = list(tmp_path.glob("sent-*"))
        count = sum(int(f.read_text()) for f in files)
        for f in files:
            f.write_text("0")
        return count

    write()
    target, ws = ClientTarget(_store(str(tmp_path)), partitions=2), Workspace.create(spark)
    records = target.read("Account")
    assert records.rdd.getNumPartitions() == 2
    assert records.where(F.col("Id") == "R3").first() == ("R3", None, datetime(2024, 1, 4, 10), ("Account",))
    sent()

    assert refresh_snapshot(ws, target.read, "Account") == 9 and sent() == 9
    pages["a"][2] = _record(2, 20, 7)
    pages["c"].append(_record(99, 21))
    write()
    # The newest record known so far is fetched again with the two changed ones.
    assert refresh_snapshot(ws, target.read, "Account") == 3 and sent() == 3
    found = {r.Id: r.Size for r in ws.table("tgt_account").collect()}
    assert found == {**{f"R{i}": None for i in range(9)}, "R2": 7, "R99": None}
