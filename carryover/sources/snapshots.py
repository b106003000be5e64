"""Snapshots: full copies of source files and of target objects as tables.

A migration works on frozen copies so that staging, loading and reports all
see the same data.  Each snapshot replaces the previous one (as a new table
version) and its row count, taken from the write itself, goes to the audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import col
from .workbooks import ingest_workbooks, read_workbook_cells


def source_files(ws, path: str, glob: str = "src*") -> list[tuple[str, str]]:
    """``(table_name, file path)`` for every entry under ``path`` matching ``glob``.

    The table name is the entry's lower-cased stem.  An entry may be a file
    or a folder of files.
    """
    spark = ws.spark
    jvm = spark.sparkContext._jvm
    Path = jvm.org.apache.hadoop.fs.Path
    fs = Path(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    statuses = fs.globStatus(Path(f"{path.rstrip('/')}/{glob}")) or []
    out = []
    for s in statuses:
        name = s.getPath().getName()
        if name.startswith((".", "_")):
            continue
        stem = name.rsplit(".", 1)[0] if "." in name else name
        out.append((stem.lower(), s.getPath().toString()))
    return sorted(out)


def snapshot_sources(
    ws, path: str, glob: str = "src*", fmt: str = "parquet", skip_empty: bool = False, options: dict | None = None
) -> DataFrame:
    """Copy every matching source to a table named by its lower-cased stem.

    Column names (spaces and case included), types and repeated rows are
    kept.  An empty source writes an empty table with its schema, or with
    ``skip_empty`` leaves the previous snapshot and reports nothing.

    With ``fmt`` ``xlsx`` the sources are workbooks, in subfolders too: all
    files of one stem make up one table, typed from all of their values.
    """
    if fmt == "xlsx":
        cells = read_workbook_cells(ws.spark, path, f"{glob.removesuffix('.xlsx')}.xlsx")
        return ingest_workbooks(ws, cells).select(F.col("source").alias("table_name"), "row_count")
    rows = []
    for name, file in source_files(ws, path, glob):
        df = ws.spark.read.format(fmt).options(**(options or {})).load(file)
        written = ws.replace(name, df, skip_empty=skip_empty, step="source_snapshot")
        if written is not None:
            rows.append((name, int(written)))
    return ws.spark.createDataFrame(rows, "table_name string, row_count bigint")


def merge_snapshot(
    previous: DataFrame, changes: DataFrame, key: str = "Id", modified: str = "LastModifiedDate"
) -> DataFrame:
    """Merge changed records into a snapshot by ``key``.

    A change replaces the snapshot row with its key entirely; a change with a
    new key is inserted; rows without a change stay.  Of several changes of
    one record the latest by ``modified`` counts, if there is such a column,
    then the greatest row.  Merging the same changes again gives the same result.
    """
    row = F.struct(*[col(c) for c in changes.columns])
    order = F.struct(*[col(c) for c in changes.columns if c == modified], *[col(c) for c in changes.columns])
    latest = changes.groupBy(col(key).alias("_k")).agg(F.max_by(row, order).alias("_r"))
    latest = latest.select("_r.*")
    kept = previous.join(latest.select(col(key).alias("_k")), col(key) == F.col("_k"), "left_anti")
    return kept.unionByName(latest.select(*[col(c) for c in previous.columns]))
