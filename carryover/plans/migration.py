"""The whole migration of one object from one source, as a resumable sequence.

Steps, in order: snapshot the sources, snapshot the target, load and check
the mapping, stage, export the pre-load report, load every eligible row,
snapshot the target again and export the post-load report.  Each finished
step saves the audit rows of its writes in the workspace; running
:func:`migrate` again after a stop skips the finished steps and continues
with the next one.  A load whose eligible keys are NULL or repeated stops
the sequence before anything is sent; the next call starts a new sequence,
from the sources as they are then.  Calling again after the last step does
nothing, so a retried job is safe, unless ``again`` asks for a new migration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import loading, mapping, reports, staging
from ..sources import snapshots, workbooks
from ..sources.targets import snapshot_target
from ..workspace import AUDIT_SCHEMA


def _current(ws, again: bool) -> str:
    """The folder of the sequence to go on with, or of a new one if the last was refused or is to be repeated."""
    past = sorted(int(d) for d in ws.fs.list_dirs(ws.table_dir("cycle")) if d.isdigit())
    last = past[-1] if past else 1
    over = ws.has_table(f"cycle/{last:06d}/refused") or again and ws.has_table(f"cycle/{last:06d}/finished")
    return f"cycle/{last + bool(over):06d}"


def _run_step(ws, name: str, step: str, work) -> bool:
    """Run ``work`` unless the step finished before; save its audit rows under ``name``."""
    if ws.has_table(name):
        return True
    start = len(ws.audit)
    ok = work()
    if ok is False:
        return False
    rows = [(step, t, int(r)) for _, t, r in ws.audit[start:]]
    ws.write_version(name, ws.spark.createDataFrame(rows, AUDIT_SCHEMA), step="cycle")
    ws.audit[start:] = rows
    return True


def migrate(
    ws,
    target,
    source_path: str,
    mapping_path: str,
    obj: str = "Account",
    key: str = "AccountNumber",
    source: str = "src_contractors",
    source_glob: str = "src*",
    dup_by: str | None = "Name",
    mapping_format: str = "parquet",
    again: bool = False,
) -> DataFrame:
    """Run (or resume) the migration; one output row per audited write.

    ``target`` offers ``read(obj)`` and ``create(...)`` as the table and
    client targets do.  Output columns: ``step``, ``table_name``,
    ``row_count``.
    """
    low = obj.lower()

    def load_mapping():
        m = mapping.read_mapping(ws.spark, mapping_path, mapping_format)
        mapping.validate_mapping(m)
        ws.replace("mapping", m, step="mapping_load")

    def stage():
        staging.stage(ws, obj, key, source, dup_by=dup_by)

    def preload():
        reports.register_standard_reports(ws, obj)
        ws.export(f"preload_{low}", ws.report(f"preload_{low}"))

    def load():
        result = loading.load(ws, target, obj, key, source, batch_size=None, check_all_keys=True)
        return result.refused is None

    def postload():
        reports.register_standard_reports(ws, obj)
        ws.export(f"postload_{low}", ws.report(f"postload_{low}"))

    steps = [
        ("source_snapshot", lambda: snapshots.snapshot_sources(ws, source_path, source_glob)),
        ("target_snapshot", lambda: snapshot_target(ws, target.read, [obj])),
        ("mapping_load", load_mapping),
        ("stage_refresh", stage),
        ("preload_report", preload),
        ("load", load),
        ("target_snapshot_after_load", lambda: snapshot_target(ws, target.read, [obj])),
        ("postload_report", postload),
    ]
    cycle, ending = _current(ws, again), "finished"
    names = [f"{cycle}/{n:02d}_{step}" for n, (step, _) in enumerate(steps, start=1)]
    for name, (step, work) in zip(names, steps):
        if not _run_step(ws, name, step, work):
            ending = "refused"
            break
    out = None
    for n, name in enumerate(names):
        if ws.has_table(name):
            t = ws.table(name).withColumn("_n", F.lit(n))
            out = t if out is None else out.unionByName(t)
    if not ws.has_table(f"{cycle}/{ending}"):
        ws.write_version(f"{cycle}/{ending}", ws.spark.range(1), step="cycle")
    if out is None:
        return ws.spark.createDataFrame([], AUDIT_SCHEMA)
    return out.orderBy("_n").drop("_n")


def stage_from_workbooks(ws, sources: str, mapping_path: str, obj: str, key: str, source: str) -> DataFrame:
    """Stage one source straight from delivered workbooks and the mapping's workbook.

    The workbooks below ``sources`` have their column names in row 3, the
    mapping in row 1.  Every source becomes a table of the workspace, named by
    its lower-cased file stem.  The mapping is checked before it is stored, and
    the target's snapshot is the one that the workspace holds.
    """
    (rules,) = workbooks.read_tables(ws.spark, mapping_path, header_row=1).values()
    missing = [F.lit(None).cast("string").alias(c) for c in mapping.MAPPING_COLUMNS if c not in rules.columns]
    rules = rules.select("*", *missing).select(*(F.col(c).cast("string") for c in mapping.MAPPING_COLUMNS)).distinct()
    mapping.validate_mapping(rules)
    for name, rows in workbooks.read_tables(ws.spark, sources, header_row=workbooks.HEADER_ROW).items():
        ws.replace(name, rows.drop("_file"), step="source_snapshot")
    ws.replace("mapping", rules, step="mapping_load")
    return staging.stage(ws, obj, key, source)
