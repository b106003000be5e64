"""Test loads of more records than the target has room for.

A sandbox often holds only a small part of what is to be migrated.  To try out
every record all the same, they are loaded in rounds: as many as fit are
created, read back, kept as the round's result and deleted again.

Each step of a round is saved before the next one, so a test load that was
stopped goes on where it was.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import col
from .loading import eligible, payload
from .ranking import numbered
from .staging import staging_name


class TargetFull(RuntimeError):
    """The target has no room for even one record."""


def load_in_rounds(ws, target, obj: str, key: str, source: str, capacity: int) -> DataFrame:
    """Try out every eligible record of ``source`` in a target that holds at most ``capacity`` records.

    Returns one row per eligible row: ``round`` (from 1), the mapped fields as
    the target gave them back, and ``success`` and ``errors`` of its create.  A
    record that the target refused has only its key, and the rounds go on
    without it.  Repeated rows and keys are sent like any other.  Only records
    that the test made are deleted, and the staging stays as it is.
    """
    folder = f"trials/{obj.lower()}/{source}"
    past = [int(n) for n in ws.fs.list_dirs(ws.table_dir(folder)) if n.isdigit()]
    trial = max(past, default=1)
    if ws.has_table(f"{folder}/{trial:06d}/finished"):
        trial += 1
    place = f"{folder}/{trial:06d}"
    if not ws.has_table(f"{place}/rows"):
        rows = payload(eligible(ws.table(staging_name(obj)), source))
        ws.write_version(f"{place}/rows", rows.withColumn("_row", F.monotonically_increasing_id()), step="trial_rows")
    saved_rows = ws.table(f"{place}/rows")
    rows, total = numbered(saved_rows, "_place"), saved_rows.count()
    sent, number, results = 0, 0, []
    while sent < total or not results:
        number += 1
        step = f"{place}/{number:06d}"
        if not ws.has_table(f"{step}/batch"):
            held = target.read(obj)
            room = capacity - (0 if held is None else held.count())
            if room <= 0 < total:
                raise TargetFull(f"{obj} holds {capacity - room} records and may hold {capacity}")
            batch = rows.where((F.col("_place") >= sent) & (F.col("_place") < sent + room)).drop("_place")
            ws.write_version(f"{step}/batch", batch, step="trial_batch")
        batch = ws.table(f"{step}/batch")
        if not ws.has_table(f"{step}/outcomes"):
            token = f"{ws.root}|{step}"
            ws.write_version(f"{step}/outcomes", target.create(obj, batch, key, token), step="trial_outcomes")
        outcomes = ws.table(f"{step}/outcomes")
        if not ws.has_table(f"{step}/result"):
            ws.write_version(f"{step}/result", _read_back(target.read(obj), batch, outcomes, key, number), step="trial_result")
        if not ws.has_table(f"{step}/deleted"):
            made = outcomes.where("id IS NOT NULL").select("id")
            target.delete(obj, made)
            ws.write_version(f"{step}/deleted", made, step="trial_deleted")
        results.append(ws.table(f"{step}/result"))
        sent += batch.count()
    if not ws.has_table(f"{place}/finished"):
        ws.write_version(f"{place}/finished", ws.spark.range(number), step="trial_finished")
    return ws.spark.read.schema(results[0].schema).parquet(*(ws.latest_path(f"{place}/{n:06d}/result") for n in range(1, number + 1)))


def _read_back(records: DataFrame | None, batch: DataFrame, outcomes: DataFrame, key: str, number: int) -> DataFrame:
    """One row per sent record with its fields as the target holds them."""
    kept = [c for c in batch.columns if records is not None and c in records.columns]
    found = outcomes
    if kept:
        fields = records.select(F.col("Id").alias("_id"), *(col(c).alias(f"_{c}") for c in kept))
        found = outcomes.join(fields, F.col("id") == F.col("_id"), "left")

    def value(field: str):
        back = col(f"_{field}") if field in kept else F.lit(None)
        if field == key:
            back = F.coalesce(back, F.col("key_value"))
        return back.cast(batch.schema[field].dataType).alias(field)

    return found.select(F.lit(number).cast("long").alias("round"), *map(value, batch.columns), "success", "errors")
