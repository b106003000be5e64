"""Command line: run one migration step against a persistent workspace.

Each subcommand is one step a migration team runs by hand, in this order::

    get-src           snapshot every source file into a table named by its stem
    get-tgt           snapshot the target objects (and export them)
    get-map           load and check the field mapping
    stage             stage one source for one target object
    pre-load-create   define the pre-load report of an object
    load              send the next batch of eligible rows to the target
    post-load-create  define the post-load reconciliation of an object
    run-reports       export every defined report, or those with a prefix
    profile           profile one workspace table
    migrate           all of the above for one object and source, resumable

State lives in the workspace folder, which should be on storage every
executor can reach.  The target is a table target kept in the workspace; it
is seeded once from ``tgt_<object>`` files with ``get-tgt --seed``.
Run ``python -m carryover``, or on a cluster submit a script that calls
:func:`main` with the package shipped by ``--py-files``; the session takes
its settings from the submit command.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from .operators import loading, mapping, profiling, reports, staging
from .sources import snapshots
from .sources.targets import TableTarget, snapshot_target
from .workspace import Workspace

DEFINITIONS = "report_definitions"
DEFAULT_OBJECTS = ("Account", "Address", "Contact")


def _seed_target(ws: Workspace, target: TableTarget, folder: str, objects: Sequence[str]) -> None:
    """Start each object of the table target from ``<folder>/tgt_<object>.parquet`` once."""
    base = folder.rstrip("/")
    for obj in objects:
        path = f"{base}/tgt_{obj.lower()}.parquet"
        if ws.fs.exists(path):
            target.seed(obj, ws.spark.read.parquet(path))


def _define_report(ws: Workspace, kind: str, obj: str) -> None:
    """Record that a report of ``kind`` exists for ``obj`` so later runs rebuild it."""
    row = ws.spark.createDataFrame([(kind, obj)], "kind string, object string")
    if ws.has_table(DEFINITIONS):
        row = ws.table(DEFINITIONS).unionByName(row).distinct()
    ws.replace(DEFINITIONS, row, step="report_definition")


def _register_defined_reports(ws: Workspace) -> list[str]:
    """Register every recorded report over the current tables; return their names."""
    if not ws.has_table(DEFINITIONS):
        return []
    names = []
    for r in ws.table(DEFINITIONS).collect():
        reports.register_standard_reports(ws, r["object"])
        names.append(f"{r['kind']}_{r['object'].lower()}")
    for name in [n for n in ws.reports if n not in names]:
        del ws.reports[name]  # only defined reports are exported
    return names


def run(ws: Workspace, args: argparse.Namespace) -> DataFrame:
    """Run the chosen step and return its summary."""
    spark = ws.spark
    target = TableTarget(ws)
    action = args.action
    if action == "get-src":
        return snapshots.snapshot_sources(ws, args.source_dir, args.glob, args.format)
    if action == "get-tgt":
        if args.seed:
            _seed_target(ws, target, args.seed, args.objects)
        return snapshot_target(ws, target.read, list(args.objects), export=not args.no_export)
    if action == "get-map":
        m = mapping.read_mapping(spark, args.mapping, args.format)
        mapping.validate_mapping(m)
        ws.replace("mapping", m, step="mapping_load")
        return ws.audit_frame()
    if action == "stage":
        stg = staging.stage(ws, args.object, args.key, args.source, dup_by=args.dup_by or None)
        return reports.load_status_summary(stg)
    if action in ("pre-load-create", "post-load-create"):
        _define_report(ws, action.split("-load")[0] + "load", args.object)
        return ws.table(DEFINITIONS)
    if action == "load":
        result = loading.load(ws, target, args.object, args.key, args.source, args.batch_size)
        if result.refused is not None:
            return result.refused
        return spark.createDataFrame(
            [(result.run, result.sent, result.succeeded, result.failed)],
            "run int, sent bigint, succeeded bigint, failed bigint",
        )
    if action == "run-reports":
        _register_defined_reports(ws)
        return reports.run_reports(ws, args.prefix)
    if action == "profile":
        return profiling.profile(ws.table(args.table), approx_unique=args.approx_unique)
    if action == "migrate":
        from .plans.migration import migrate

        if args.seed:
            _seed_target(ws, target, args.seed, [args.object])
        return migrate(
            ws,
            target,
            source_path=args.source_dir,
            mapping_path=args.mapping,
            obj=args.object,
            key=args.key,
            source=args.source,
            source_glob=args.glob,
            dup_by=args.dup_by or None,
            mapping_format=args.format,
            again=args.again,
        )
    raise ValueError(f"unknown action {action!r}")


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="carryover", description="Migrate tabular data into a target system with Spark.")
    p.add_argument("--workspace", required=True, help="folder of the migration's tables, on shared storage")
    sub = p.add_subparsers(dest="action", required=True)

    def obj_args(s, source=False):
        s.add_argument("--object", default="Account")
        s.add_argument("--key", default="AccountNumber")
        if source:
            s.add_argument("--source", default="src_contractors")

    s = sub.add_parser("get-src", help="snapshot source files")
    s.add_argument("--source-dir", required=True)
    s.add_argument("--glob", default="src*")
    s.add_argument("--format", default="parquet")

    s = sub.add_parser("get-tgt", help="snapshot target objects")
    s.add_argument("--objects", nargs="+", default=list(DEFAULT_OBJECTS))
    s.add_argument("--seed", help="folder of tgt_<object>.parquet files that start the table target")
    s.add_argument("--no-export", action="store_true")

    s = sub.add_parser("get-map", help="load and check the field mapping")
    s.add_argument("--mapping", required=True)
    s.add_argument("--format", default="parquet")

    s = sub.add_parser("stage", help="stage one source for one object")
    obj_args(s, source=True)
    s.add_argument("--dup-by", default="Name", help="field whose repeats are flagged; empty for none")

    for name in ("pre-load-create", "post-load-create"):
        obj_args(sub.add_parser(name, help=f"define the {name.split('-create')[0]} report"))

    s = sub.add_parser("load", help="send the next batch of eligible rows")
    obj_args(s, source=True)
    s.add_argument("--batch-size", type=int, default=10)

    s = sub.add_parser("run-reports", help="export defined reports")
    s.add_argument("--prefix", default=None)

    s = sub.add_parser("profile", help="profile a workspace table")
    s.add_argument("--table", required=True)
    s.add_argument("--approx-unique", action="store_true")

    s = sub.add_parser("migrate", help="the whole migration of one object, resumable")
    obj_args(s, source=True)
    s.add_argument("--source-dir", required=True)
    s.add_argument("--glob", default="src*")
    s.add_argument("--mapping", required=True)
    s.add_argument("--format", default="parquet")
    s.add_argument("--seed")
    s.add_argument("--again", action="store_true", help="start a new migration if the last one is finished")
    s.add_argument("--dup-by", default="Name")
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    args = parser().parse_args(argv)
    spark = spark or SparkSession.builder.appName(f"carryover {args.action}").getOrCreate()
    ws = Workspace.create(spark, args.workspace)
    result = run(ws, args)
    result.show(50, truncate=False)
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
