"""Snapshots of deliveries of many files, of which each time only a few change.

A list of the files' sizes and times is kept with the snapshot.  The next
snapshot copies the files that are new or differ from the list, and goes on
using the earlier copies of all others.
"""

from __future__ import annotations

import json
from hashlib import md5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE = ["file", "bytes", "modified"]


def copy_changed_files(ws, name: str, path: str, fmt: str = "parquet", options: dict | None = None) -> int:
    """Bring the snapshot ``name`` in line with the files below ``path`` and return how many were copied.

    A file counts as changed if its size or time differs; rows of files that
    are gone leave the snapshot.  The snapshot's columns are those that
    Spark finds now, so pass ``mergeSchema`` where files differ.  A run that
    stops halfway leaves the previous snapshot in place.
    """
    spark, nested = ws.spark, {"recursiveFileLookup": True}
    # Only the files' names, sizes and times are asked for, so none is opened.
    listed = spark.read.format("binaryFile").options(**nested).load(path)
    listed = listed.select(*(F.col(f"_metadata.file_{c}").alias(n) for c, n in zip(("path", "size", "modification_time"), FILE)))
    source = spark.read.format(fmt).options(**nested, **(options or {})).load(path)
    files = listed.withColumn("folder", F.lit(None).cast("string"))
    if ws.has_table(f"{name}_files"):
        files = listed.join(ws.table(f"{name}_files").select(*FILE, "folder"), FILE, "left")
    ws.write_version(f"{name}_listed", files, step="list_files")
    files = ws.table(f"{name}_listed")

    changed = [r.file for r in files.where("folder IS NULL").select("file").collect()]
    if changed:
        # A condition on the file name is applied while Spark lists the files.
        rows = source.where(F.col("_metadata.file_path").isin(changed))
        rows = rows.select("*", F.md5("_metadata.file_path").alias("_file"))
        ws.write_version(f"{name}_copies", rows, step="copy_changed_files", partition_by=("_file",))
        files = files.fillna({"folder": ws.latest_path(f"{name}_copies")})
    ws.write_version(f"{name}_files", files.select(*(F.col(c).alias(c, metadata={"schema": source.schema.json()}) for c in files.columns)))
    return len(changed)


def delivered(ws, name: str) -> DataFrame:
    """All rows of the snapshot ``name``, from the latest copy of each file."""
    files = ws.table(f"{name}_files")
    schema = T.StructType.fromJson(json.loads(files.schema["file"].metadata["schema"]))
    wanted: dict[str, set[str]] = {}
    for r in files.select("folder", "file").collect():
        wanted.setdefault(r.folder, set()).add(f"_file={md5(r.file.encode()).hexdigest()}")
    # Files without rows have no folder.
    paths = [f"{folder}/{d}" for folder, own in wanted.items() for d in ws.fs.list_dirs(folder) if d in own]
    return ws.spark.read.schema(schema).parquet(*paths) if paths else ws.spark.createDataFrame([], schema)
