"""Named, versioned tables on a shared filesystem.

A migration keeps three kinds of state: snapshots of sources and targets,
the staging of each target object, and exports of reports.  Parquet cannot
be updated in place and a table cannot be overwritten while a plan still
reads it, so every write of a named table goes to a new numbered version
directory.  Readers take the latest version that carries Spark's
``_SUCCESS`` marker, which makes a half-written version invisible and lets a
job that died mid-write simply run again.

A few changed rows need no copy of the whole table: :meth:`Workspace.write_changes`
stores them alone as the next version, and readers merge them with the last
whole version.  Once changes pile up, they are merged for good.

Old versions stay until :meth:`Workspace.clean_up` removes them; a reader that
takes its time holds its version with :meth:`Workspace.reading`.

Every write is counted by an ``Observation`` on the written DataFrame, so
the audit count comes from the write itself rather than a second scan.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

import pyarrow.fs as pafs
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .functions import quote

# How exports write text, so that blanks, empty text, NULL and line breaks all
# come back.  Text that is exactly \\N reads as NULL.
CSV_OPTIONS = {
    "header": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "nullValue": "\\N",
    "emptyValue": '""',
    # Reports repeat much text; Spark and most other readers unpack .csv.gz by themselves.
    "compression": "gzip",
}

#: Tables are kept whole for every version, so they are packed more tightly than Spark does by default.
COMPRESSION = "zstd"

#: Changed rows are merged for good once they take this share of the table's bytes ...
MERGE_SHARE = 0.1
#: ... or once readers would have to merge more sets of changes than this.
MERGE_COUNT = 16

AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("step", T.StringType()),
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
    ]
)


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names as its checkpoint directory.

    On a cluster ``spark.checkpoint.dir`` points at storage every executor
    can reach.  Only in a local session, as in tests, may it be unset: a
    fresh local folder is then made and installed as the checkpoint
    directory.  On a cluster each executor would write to its own disk, so
    an unset folder is an error there.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        current = spark.sparkContext._jsc.sc().getCheckpointDir()
        if current.isDefined():
            return current.get()
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
        root = tempfile.mkdtemp(prefix="carryover-")
        spark.sparkContext.setCheckpointDir(root)
        spark.conf.set("spark.checkpoint.dir", root)
    return root


def saved(df: DataFrame) -> DataFrame:
    """The same rows, written to the shared checkpoint folder.

    This cuts the plan: later steps read the files, so a lost executor costs
    a re-read and not a recomputation.
    """
    shared_root(df.sparkSession)
    return df.checkpoint()


def file_access(path: str) -> tuple[pafs.FileSystem, str]:
    """A file system that Python tasks on executors can use, and the path in it."""
    return pafs.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


class _FS:
    """Thin access to the Hadoop filesystem that holds the workspace."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(root).getFileSystem(conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs.exists(self._Path(path)))

    def mkdirs(self, path: str) -> None:
        self._fs.mkdirs(self._Path(path))

    def list_dirs(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().getName() for s in self._fs.listStatus(p) if s.isDirectory()]

    def list_files(self, path: str) -> list[str]:
        p = self._Path(path)
        if not self._fs.exists(p):
            return []
        return [s.getPath().toString() for s in self._fs.listStatus(p)]

    def size(self, path: str) -> int:
        """Bytes of all files below ``path``."""
        return int(self._fs.getContentSummary(self._Path(path)).getLength())

    def touch(self, path: str) -> None:
        self._fs.create(self._Path(path)).close()

    def delete(self, path: str) -> None:
        self._fs.delete(self._Path(path), True)


def count_rows(df: DataFrame) -> tuple[DataFrame, Observation]:
    """Attach a row counter that fills in when the returned DataFrame runs."""
    obs = Observation(f"rows_{uuid.uuid4().hex[:8]}")
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def _merged(whole: DataFrame, changes: list[tuple[int, DataFrame]]) -> DataFrame:
    """A whole table with the values of its changed rows."""
    if not changes:
        return whole
    note = changes[0][1].schema[0].metadata
    on = [f"_on{i}" for i in range(len(note["on"]))]
    new = [c for c in changes[0][1].columns if c not in note["on"]]
    found = None
    for version, rows in changes:
        part = rows.select(
            *(F.col(quote(c)).alias(k) for c, k in zip(note["on"], on)),
            F.struct(F.lit(version).alias("_version"), *map(quote, new)).alias("_new"),
        )
        found = part if found is None else found.unionByName(part)
    # A step that was stopped and run again wrote the same changes twice.
    first = found.groupBy(*on).agg(F.min_by("_new", "_new._version").alias("_new"))
    same = F.expr(note["changes"])
    for c, k in zip(note["on"], on):
        same = same & (F.col(quote(c)) == F.col(k))
    value = {c: F.when(F.col("_new").isNotNull(), F.col("_new")[c]).otherwise(F.col(quote(c))).alias(c) for c in new}
    return whole.join(first, same, "left").select(*(value.get(c, F.col(quote(c))) for c in whole.columns))


@dataclass
class Workspace:
    """A session plus a root folder in which tables are named and versioned."""

    spark: SparkSession
    root: str
    audit: list[tuple[str, str, int]] = field(default_factory=list)
    reports: dict[str, Callable[[], DataFrame]] = field(default_factory=dict)
    written: set[str] = field(default_factory=set)

    @classmethod
    def create(cls, spark: SparkSession, root: str | None = None) -> "Workspace":
        """A workspace in ``root``, or a fresh folder under the shared root."""
        if root is None:
            root = f"{shared_root(spark).rstrip('/')}/carryover/{uuid.uuid4().hex}"
        ws = cls(spark, root.rstrip("/"))
        ws.fs.mkdirs(ws.root)
        return ws

    @property
    def fs(self) -> _FS:
        return _FS(self.spark, self.root)

    # -- versioned tables -------------------------------------------------
    def table_dir(self, name: str) -> str:
        return f"{self.root}/tables/{name}"

    def _versions(self, name: str) -> list[int]:
        out = []
        for d in self.fs.list_dirs(self.table_dir(name)):
            if d.startswith("v") and d[1:].isdigit():
                out.append(int(d[1:]))
        return sorted(out)

    def _path(self, name: str, version: int) -> str:
        return f"{self.table_dir(name)}/v{version:08d}"

    def _complete(self, name: str) -> Iterator[int]:
        """Numbers of the complete versions of ``name``, newest first."""
        fs = self.fs
        return (v for v in reversed(self._versions(name)) if fs.exists(f"{self._path(name, v)}/_SUCCESS"))

    def latest_path(self, name: str) -> str | None:
        """Folder of the newest complete version of ``name``, if any."""
        return next((self._path(name, v) for v in self._complete(name)), None)

    def has_table(self, name: str) -> bool:
        return self.latest_path(name) is not None

    def _layers(self, name: str, version: int | None = None) -> list[tuple[int, DataFrame]]:
        """A version's changed rows, newest first, and last the whole table that they change."""
        layers = []
        for v in self._complete(name):
            if version is None or v <= version:
                layers.append((v, self.spark.read.parquet(self._path(name, v))))
                if "changes" not in layers[-1][1].schema[0].metadata:
                    return layers
        raise KeyError(f"no complete version of table {name!r} in {self.root}")

    def table(self, name: str, version: int | None = None) -> DataFrame:
        """The newest complete version of a named table, or the one with the given number."""
        layers = self._layers(name, version)
        return _merged(layers[-1][1], layers[:-1])

    def write_version(
        self, name: str, df: DataFrame, step: str | None = None, partition_by: tuple[str, ...] = ()
    ) -> int:
        """Write ``df`` as the next version of ``name`` and return its row count."""
        versions = self._versions(name)
        nxt = (versions[-1] + 1) if versions else 1
        path = f"{self.table_dir(name)}/v{nxt:08d}"
        counted, obs = count_rows(df)
        self.written.add(path)
        counted.write.mode("errorifexists").partitionBy(*partition_by).parquet(path, compression=COMPRESSION)
        rows = int(obs.get["rows"])
        self.audit.append((step or "write", name, rows))
        return rows

    def write_changes(
        self, name: str, changes: DataFrame, on: Sequence[str], where: str, step: str | None = None
    ) -> int:
        """Write changed values of some rows as the next version and return how many there are.

        ``changes`` holds the columns ``on``, which name a row, and its new
        values.  Only rows of the table that fulfil the SQL condition
        ``where`` take them, and the new values must end that: a row changes
        at most once until the next whole version.  When a key comes several
        times, the first change counts.
        """
        note = {"changes": where, "on": list(on)}
        first, *others = [*on, *(c for c in changes.columns if c not in on)]
        rows = self.write_version(
            name, changes.select(F.col(quote(first)).alias(first, metadata=note), *map(quote, others)), step=step
        )
        layers, size = self._layers(name), lambda v: self.fs.size(self._path(name, v))
        changed = sum(size(v) for v, _ in layers[:-1])
        if len(layers) - 1 > MERGE_COUNT or changed > MERGE_SHARE * size(layers[-1][0]):
            self.write_version(name, _merged(layers[-1][1], layers[:-1]), step="merge_changes")
        return rows

    @contextmanager
    def reading(self, name: str) -> Iterator[DataFrame]:
        """The newest version of a table, which no clean-up removes before the block ends."""
        version = next(self._complete(name))
        hold = f"{self.table_dir(name)}/_readers/{version}-{uuid.uuid4().hex}"
        self.fs.touch(hold)
        try:
            yield self.table(name, version)
        finally:
            self.fs.delete(hold)

    def clean_up(self, name: str) -> list[int]:
        """Remove old versions of a table and return their numbers.

        The newest complete version stays, as do those held by
        :meth:`reading`, the versions that these build on, and any that is
        still being written.  Only versions that this workspace object wrote
        itself are removed, never those of an earlier run.
        """
        fs, complete = self.fs, list(self._complete(name))
        held = {int(f.rsplit("/", 1)[-1].split("-")[0]) for f in fs.list_files(f"{self.table_dir(name)}/_readers")}
        needed = {v for top in {*complete[:1], *held} for v, _ in self._layers(name, top)}
        gone = [v for v in complete if v not in needed and self._path(name, v) in self.written]
        for v in gone:
            fs.delete(self._path(name, v))
        return sorted(gone)

    def replace(
        self, name: str, df: DataFrame, skip_empty: bool = False, step: str | None = None
    ) -> int | None:
        """Replace a table's rows and schema together.

        With ``skip_empty`` an empty input leaves the current version in place
        and returns ``None``; otherwise an empty input becomes an empty table
        that keeps the input's schema.
        """
        if skip_empty and df.isEmpty():
            return None
        return self.write_version(name, df, step=step)

    # -- exports ----------------------------------------------------------
    def export_dir(self, name: str) -> str:
        return f"{self.root}/exports/{name}"

    def export(self, name: str, df: DataFrame, fmt: str = "csv") -> int:
        """Export a whole report or table with a header and return its row count.

        Each export is a new complete version; the newest one replaces the
        previous export for readers (:meth:`export_path`).  CSV cannot hold
        lists or structs, so those columns are written as JSON text.
        """
        out = df
        if fmt == "csv":
            out = df.select(
                *[
                    (F.to_json(F.col(quote(f.name))) if isinstance(f.dataType, (T.ArrayType, T.MapType, T.StructType)) else F.col(quote(f.name))).alias(f.name)
                    for f in df.schema.fields
                ]
            )
        path = self.next_export(name)
        counted, obs = count_rows(out)
        writer = counted.write.mode("errorifexists").format(fmt)
        if fmt == "csv":
            writer = writer.options(**CSV_OPTIONS)
        writer.save(path)
        rows = int(obs.get["rows"])
        self.audit.append(("export", name, rows))
        return rows

    def next_export(self, name: str) -> str:
        """Folder for the next export of ``name``; it counts once it holds a ``_SUCCESS`` file."""
        base = self.export_dir(name)
        versions = [int(d[1:]) for d in self.fs.list_dirs(base) if d.startswith("v") and d[1:].isdigit()]
        return f"{base}/v{max(versions, default=0) + 1:08d}"

    def export_path(self, name: str) -> str | None:
        """Folder of the current export of ``name``."""
        base = self.export_dir(name)
        fs = self.fs
        for d in sorted((d for d in fs.list_dirs(base) if d.startswith("v")), reverse=True):
            if fs.exists(f"{base}/{d}/_SUCCESS"):
                return f"{base}/{d}"
        return None

    def exported(self, name: str, schema: T.StructType | str) -> DataFrame:
        """The rows of the current CSV export of ``name``, unchanged."""
        options = {**CSV_OPTIONS, "emptyValue": "", "multiLine": True}
        return self.spark.read.schema(schema).options(**options).csv(self.export_path(name))

    # -- reports ----------------------------------------------------------
    def register_report(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """Register a report that is rebuilt over the current tables on each use."""
        self.reports[name] = build
        df = build()
        df.createOrReplaceTempView(name)
        return df

    def report(self, name: str) -> DataFrame:
        df = self.reports[name]()
        df.createOrReplaceTempView(name)
        return df

    def audit_frame(self) -> DataFrame:
        return self.spark.createDataFrame(
            [(s, t, int(r)) for s, t, r in self.audit], AUDIT_SCHEMA
        )
