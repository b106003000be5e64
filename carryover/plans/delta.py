"""Bringing an earlier migration up to date with a new delivery of its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import col
from ..operators import corrections, staging
from ..sources.deliveries import copy_changed_files, delivered
from ..sources.targets import refresh_snapshot


def migrate_delivery(
    ws,
    target,
    path: str,
    obj: str = "Account",
    key: str = "AccountNumber",
    source: str = "src_contractors",
    dup_by: str | None = "Name",
) -> DataFrame:
    """Bring the target in line with the files below ``path``; one row per business key.

    Copies only files that changed since the last call and fetches only
    records that changed since the last snapshot.  All rows are staged anew,
    because a row of an unchanged file may have become free of duplicates.
    Missing records are created and those that disagree corrected.  Returns
    the key, ``action`` and ``changed_fields`` as an upsert gives them; a key
    that only the previous delivery had is ``missing``, and its record stays.
    The workspace needs a table ``mapping``.  The first call migrates everything.
    """
    name, before = staging.staging_name(obj), None
    if ws.has_table(name):
        before = ws.table(name).where(F.col("source_table") == source).select(col(key)).distinct()
    copy_changed_files(ws, source, path)
    refresh_snapshot(ws, target.read, obj)
    stg = staging.stage(ws, obj, key, source, src=delivered(ws, source), dup_by=dup_by)
    plan = corrections.upsert(ws, target, obj, key, stg, records=ws.table(f"tgt_{obj.lower()}"))
    found = plan.select(col(key), "action", "changed_fields")
    if before is None:
        return found
    missing = before.join(found.select(col(key).alias("_key")), col(key).eqNullSafe(F.col("_key")), "left_anti")
    return found.unionByName(
        missing.select(col(key), F.lit("missing").alias("action"), F.array().cast("array<string>").alias("changed_fields"))
    )
