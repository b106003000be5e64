"""Targets: where staged records are created, and where snapshots come from.

Two kinds of target are supported.

* :class:`TableTarget` keeps each object as a folder of Parquet parts on the
  shared filesystem.  Creating records appends one part per load run; the
  part is named by the run, so a retried run finds its part already written
  and answers with the records made the first time instead of making them
  again.  Ids are derived from the run and the record's number in the saved
  payload, so a rerun of the same Spark task gives the same ids and records
  that share a business key, or have none, still get ids of their own.

* :class:`ClientTarget` wraps a caller-supplied client for a remote record
  store.  Records are sent from executors, one client per partition, many
  partitions in parallel, and every answer is journalled; an exception fails
  only its own record and is stored as ``'Class: message'``.

Both answer a create with one outcome row per record: the business key as
sent, ``id``, ``success`` and ``errors``.
"""

from __future__ import annotations

import hashlib
import json
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Protocol

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions import col
from ..workspace import Workspace, file_access, saved, shared_root
from .record_source import record_source
from .snapshots import merge_snapshot

OUTCOME_SCHEMA = T.StructType(
    [
        T.StructField("key_value", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("success", T.BooleanType()),
        T.StructField("errors", T.ArrayType(T.StringType())),
    ]
)

JOURNAL = T.StructType([T.StructField("number", T.LongType()), *OUTCOME_SCHEMA])

# Prefix of record ids made by the table target: 18 characters in all, the
# same length as the ids a hosted record store hands out.
ID_PREFIX = "001L"


def derived_id(token: str, number) -> "F.Column":
    """An 18-character id from a run token and a record's number in that run.

    The first 64 bits of SHA-256 written in base 32 give 14 characters after
    the 4-character prefix.  The same run and number always give the same id.
    """
    digest = F.sha2(F.concat_ws("\u0001", F.lit(token), number.cast("string")), 256)
    body = F.lpad(F.conv(F.substring(digest, 1, 16), 16, 32), 14, "0")
    return F.concat(F.lit(ID_PREFIX), F.upper(body))


class TableTarget:
    """Objects stored as Parquet parts in ``<workspace>/tables/target/<object>``."""

    def __init__(self, ws: Workspace):
        self.ws = ws

    def _name(self, obj: str, part: str) -> str:
        return f"target/{obj.lower()}/{part}"

    def _parts(self, obj: str) -> list[str]:
        return sorted(self.ws.fs.list_dirs(self.ws.table_dir(f"target/{obj.lower()}")))

    def seed(self, obj: str, records: DataFrame) -> None:
        """Start an object with existing records, once."""
        name = self._name(obj, "base")
        if not self.ws.has_table(name):
            self.ws.write_version(name, records, step="target_seed")

    def read(self, obj: str) -> DataFrame | None:
        """Every record of ``obj`` in all complete parts, or None if it has none."""
        paths = [p for p in (self.ws.latest_path(self._name(obj, part)) for part in self._parts(obj)) if p]
        if not paths:
            return None
        return self.ws.spark.read.parquet(*paths)

    def create(self, obj: str, records: DataFrame, key: str, token: str) -> DataFrame:
        """Append one record per row of ``records`` and answer with outcomes.

        ``records`` holds the payload fields.  A new record takes the target's
        columns of the same names (cast to the target's types), ``IsDeleted``
        false, a derived ``Id`` and creation times.  If the run's part is
        already complete, nothing is written and its records answer.
        """
        name = self._name(obj, f"run-{token_slug(token)}")
        if not self.ws.has_table(name):
            existing = self.read(obj)
            numbered = saved(records.withColumn("_number", F.monotonically_increasing_id()))
            self.ws.write_version(name, self._as_records(obj, numbered, token, existing), step="target_create")
        made = self.ws.table(name)
        return made.select(
            col(key).alias("key_value"),
            F.col("Id").alias("id"),
            F.lit(True).alias("success"),
            F.array().cast("array<string>").alias("errors"),
        )

    def update(self, obj: str, values: DataFrame) -> None:
        """Set fields of existing records to the values that are not NULL.

        ``values`` has the record's ``id`` once and any of its fields.  Each
        part that holds such a record gets a new version; records without
        changes are carried over as they are.
        """
        rows = saved(values.withColumnRenamed("id", "_id"))
        for part in self._parts(obj):
            name = self._name(obj, part)
            if not self.ws.has_table(name):
                continue
            records = self.ws.table(name)
            if records.join(rows, F.col("Id") == F.col("_id"), "left_semi").isEmpty():
                continue
            new = rows.select("_id", *(col(c).alias(f"_new_{c}") for c in rows.columns if c != "_id" and c in records.columns))
            out = []
            for f in records.schema.fields:
                if f"_new_{f.name}" in new.columns:
                    value = F.coalesce(col(f"_new_{f.name}").cast(f.dataType), col(f.name))
                elif f.name == "LastModifiedDate":
                    value = F.when(F.col("_id").isNotNull(), F.localtimestamp().cast(f.dataType)).otherwise(col(f.name))
                else:
                    value = col(f.name)
                out.append(value.alias(f.name))
            joined = records.join(new, F.col("Id") == F.col("_id"), "left")
            self.ws.write_version(name, joined.select(*out), step="target_update")

    def delete(self, obj: str, ids: DataFrame) -> None:
        """Remove the records whose ``id`` is among ``ids``.

        Each part that holds such a record gets a new version without them.
        Versions that this run wrote before are removed, to give their room back.
        """
        gone = saved(ids.select(F.col("id").alias("_id")))
        for part in self._parts(obj):
            name = self._name(obj, part)
            if self.ws.has_table(name):
                records = self.ws.table(name)
                if not records.join(gone, F.col("Id") == F.col("_id"), "left_semi").isEmpty():
                    left = records.join(gone, F.col("Id") == F.col("_id"), "left_anti")
                    self.ws.write_version(name, left, step="target_delete")
                    self.ws.clean_up(name)

    def _as_records(self, obj, records, token, existing) -> DataFrame:
        now = F.localtimestamp()
        new_id = derived_id(token, F.col("_number"))
        fields = {
            "Id": new_id,
            "IsDeleted": F.lit(False),
            "CreatedDate": now,
            "LastModifiedDate": now,
            "attributes": F.struct(
                F.lit(obj).alias("type"),
                F.concat(F.lit(f"/sobjects/{obj}/"), new_id).alias("url"),
            ),
        }
        if existing is None:
            kept = [c for c in records.columns if c != "_number"]
            return records.select(*map(col, kept), *[c.alias(n) for n, c in fields.items() if n not in kept])
        out = []
        for f in existing.schema.fields:
            if f.name in fields:
                c = fields[f.name]
            elif f.name in records.columns:
                c = col(f.name)
            else:
                c = F.lit(None)
            out.append(c.cast(f.dataType).alias(f.name))
        return records.select(*out)


def token_slug(token: str) -> str:
    return "".join(ch if ch.isalnum() else "_" for ch in token)


class Journal:
    """One task's answers as lines of JSON, each written through before the next record is sent.

    Every attempt of the task has a file of its own in ``folder`` and knows
    the numbers that earlier attempts had answers for.
    """

    def __init__(self, folder: str):
        self.files, self.folder = file_access(folder)
        self.answered: set[int] = set()

    def __enter__(self) -> Journal:
        self.files.create_dir(self.folder, recursive=True)
        for info in self.files.get_file_info(pafs.FileSelector(self.folder)):
            with self.files.open_input_stream(info.path) as f:
                # What follows the last line end was cut off when the task died.
                for line in f.read().split(b"\n")[:-1]:
                    self.answered.add(json.loads(line)["number"])
        self.out = self.files.open_output_stream(f"{self.folder}/{uuid.uuid4().hex}.json")
        return self

    def write(self, answer: dict) -> None:
        self.out.write(json.dumps(answer).encode() + b"\n")
        self.out.flush()

    def __exit__(self, *_) -> None:
        self.out.close()


class RecordClient(Protocol):
    """What a remote record store's client offers to a load."""

    def create(self, obj: str, record: dict, request: str) -> dict:
        """Create one record; answer ``{'id': ..., 'success': ..., 'errors': [...]}``.

        A record whose answer got lost is sent again with the same
        ``request``, by which the store can find the one it made.
        """
        ...

    def delete(self, obj: str, record_id: str) -> None:
        """Remove one record; one that is gone already is no error."""
        ...

    def schema(self, obj: str) -> str | None:
        """The object's fields as ``name type, ...`` in Spark's notation; None if the object holds no records."""
        ...

    def pages(self, obj: str) -> list[str]:
        """Names of the parts in which the object's records can be read, such as cursors or id ranges."""
        ...

    def read(self, obj: str, page: str, since: str | None = None) -> Iterable[dict]:
        """All records of one part, deleted ones included; times as ISO text.

        With ``since``, given only when a reader asks for changes, those
        changed at that time or later are enough.
        """
        ...


class ClientTarget:
    """A remote record store reached through clients made on executors.

    ``make_client`` is called once per partition on the executor, so
    connections and credentials are the caller's.  ``partitions`` bounds the
    number of clients working at once; ``per_second`` bounds each client's
    rate.  Speculative execution should stay off for loads.

    Every answer goes to a journal in the cluster's shared folder before the
    next record is sent.  A task that Spark repeats, or a run that is started
    again, sends only what the journal lacks.
    """

    def __init__(
        self,
        make_client: Callable[[], RecordClient],
        partitions: int = 8,
        per_second: float | None = None,
    ):
        self.make_client = make_client
        self.partitions = partitions
        self.per_second = per_second

    def read(self, obj: str) -> DataFrame | None:
        """Every record of ``obj``, its pages read on executors by several clients at once; None if it has none.

        A condition on ``LastModifiedDate`` is passed on to the clients.  For
        this, Spark's filter pushdown to Python sources is switched on.
        """
        if self.make_client().schema(obj) is None:
            return None
        spark = SparkSession.active()
        spark.conf.set("spark.sql.python.filterPushdown.enabled", True)
        spark.dataSource.register(record_source(self.make_client, self.partitions))
        return spark.read.format("records").option("object", obj).load()

    def create(self, obj: str, records: DataFrame, key: str, token: str) -> DataFrame:
        """Send every record once and answer with outcomes, read from the run's journal.

        The records are numbered and saved under the run's ``token`` first,
        so that a later call with this token goes on where the last one stopped.
        """
        spark = records.sparkSession
        place = hashlib.sha256(f"{token}|{obj}".encode()).hexdigest()
        run = Workspace.create(spark, f"{shared_root(spark).rstrip('/')}/sent/{place}")
        if not run.has_table("records"):
            run.write_version("records", records.withColumn("_number", F.monotonically_increasing_id()))
        journal = f"{run.root}/journal"
        run.fs.mkdirs(journal)
        answers = (
            spark.read.schema(JOURNAL).option("mode", "DROPMALFORMED").option("recursiveFileLookup", True)
        )
        answered = saved(answers.json(journal).select(F.col("number").alias("_number")))
        unsent = run.table("records").join(answered, "_number", "left_anti")
        attempt = f"{journal}/{uuid.uuid4().hex}"
        make_client, gap = self.make_client, 1.0 / self.per_second if self.per_second else 0.0

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            client, last = make_client(), 0.0
            with Journal(f"{attempt}/{TaskContext.get().partitionId()}") as book:
                for batch in batches:
                    for record in batch.to_pylist():
                        number = record.pop("_number")
                        if number in book.answered:
                            continue
                        if (wait := last + gap - time.monotonic()) > 0:
                            time.sleep(wait)
                        last = time.monotonic()
                        business_key = record.get(key)
                        try:
                            answer = client.create(obj, record, f"{place}-{number}")
                        except Exception as exc:  # one record fails, not the run
                            answer = {"errors": [f"{type(exc).__name__}: {exc}"]}
                        book.write(
                            {
                                "number": number,
                                "key_value": None if business_key is None else str(business_key),
                                "id": answer.get("id"),
                                "success": bool(answer.get("success")),
                                "errors": list(answer.get("errors") or []),
                            }
                        )
                    yield pa.RecordBatch.from_pydict({"sent": pa.array([batch.num_rows], pa.int64())})

        saved(unsent.repartition(self.partitions, "_number").mapInArrow(send, "sent long"))
        return answers.json(journal).dropDuplicates(["number"]).select(*OUTCOME_SCHEMA.names)

    def delete(self, obj: str, ids: DataFrame) -> None:
        """Remove the records whose ``id`` is among ``ids``; repeating it does no harm."""
        make_client = self.make_client

        def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            client = make_client()
            for batch in batches:
                for record_id in batch.column("id").to_pylist():
                    client.delete(obj, record_id)
                yield batch

        saved(ids.select("id").repartition(self.partitions).mapInArrow(remove, "id string"))


def snapshot_target(
    ws: Workspace,
    read_object: Callable[[str], DataFrame | None],
    objects: list[str],
    skip_empty: bool = False,
    export: bool = True,
) -> DataFrame:
    """Extract every record of each object into ``tgt_<object>`` and export it.

    ``read_object`` gives an object's records (all fields, deleted records
    included) or None when the object holds none, in which case an empty
    snapshot with an ``Id`` column is written.  One output row per object:
    ``object``, ``table_name``, ``row_count`` as counted by the write.
    """
    spark = ws.spark
    rows = []
    for obj in objects:
        name = f"tgt_{obj.lower()}"
        df = read_object(obj)
        if df is None:
            df = spark.createDataFrame([], "Id string")
        written = ws.replace(name, df, skip_empty=skip_empty, step="target_snapshot")
        if written is not None and export:
            ws.export(name, ws.table(name))
        rows.append((obj, name, int(written or 0)))
    return spark.createDataFrame(rows, "object string, table_name string, row_count bigint")



def refresh_snapshot(ws: Workspace, read_object: Callable[[str], DataFrame | None], obj: str) -> int:
    """Bring ``tgt_<object>`` up to date and return how many records were fetched.

    Only records changed since the newest one of the snapshot are asked for;
    without a snapshot, or without times in it, all are.  Records marked as
    deleted count as changed; ones that are gone altogether stay in the
    snapshot until the next full one.
    """
    name, records = f"tgt_{obj.lower()}", read_object(obj)
    if records is None:
        return ws.replace(name, ws.spark.createDataFrame([], "Id string"), step="target_snapshot")
    last = None
    if ws.has_table(name) and "LastModifiedDate" in ws.table(name).columns:
        last = ws.table(name).agg(F.max("LastModifiedDate")).first()[0]
    if last is None:
        return ws.replace(name, records, step="target_snapshot")
    # Records of the same moment may have come since, so they are fetched again.
    fetched = ws.write_version(f"{name}_changes", records.where(F.col("LastModifiedDate") >= F.lit(last)), step="target_changes")
    if fetched:
        ws.write_version(name, merge_snapshot(ws.table(name), ws.table(f"{name}_changes")), step="target_refresh")
    return fetched
