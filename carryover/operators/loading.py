"""Resumable loads: send eligible staged rows to a target and keep the outcomes.

A create is not idempotent and Spark may rerun a task or re-evaluate a lazy
plan, so a load is a sequence of saved steps:

1. the batch is chosen and **saved** before anything is sent;
2. the saved batch is sent with exactly one Spark action, and the outcomes
   are **saved**;
3. the saved outcomes become the staging's next version.  Only the rows of
   the run are written; whoever reads the staging gets them merged in.

Each run lives in ``runs/<object>/<source>/<n>``.  A run that stopped after
any step resumes from the next one; a refused run is closed, so the next run
chooses a new batch from the repaired staging.  A table target recognises a batch it
already created and answers with those records, so nothing is made twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import TECH_COLUMNS, col
from .staging import staging_name


class LoadRefused(RuntimeError):
    """The batch has NULL or repeated business keys; nothing was sent."""


def eligible(stg: DataFrame, source: str) -> DataFrame:
    """Rows of one source with no target id and no error or flag.

    An empty ``errors`` list (a loaded row) is not NULL, so it excludes the
    row like any other list.
    """
    return stg.filter(
        (F.col("source_table") == F.lit(source)) & F.col("id").isNull() & F.col("errors").isNull()
    )


def key_problems(rows: DataFrame, key: str) -> DataFrame:
    """Business keys that are NULL or held by two or more rows, with counts.

    Writing outcomes back is keyed, so such keys would mark the wrong rows.
    """
    return (
        rows.groupBy(col(key).alias(key))
        .agg(F.count(F.lit(1)).alias("rows"))
        .filter(col(key).isNull() | (F.col("rows") > 1))
    )


def next_batch(rows: DataFrame, key: str, batch_size: int | None = 10) -> DataFrame:
    """At most ``batch_size`` rows with the smallest keys; all rows for None.

    ``orderBy(...).limit(n)`` plans as a top-k per partition followed by a
    merge of ``n`` rows per partition, so no full sort is done.
    """
    if batch_size is None:
        return rows
    return rows.orderBy(col(key).asc_nulls_last()).limit(batch_size)


def payload(rows: DataFrame) -> DataFrame:
    """The records to send: mapped fields only, NULLs kept."""
    return rows.drop(*TECH_COLUMNS)


def payload_json(rows: DataFrame) -> DataFrame:
    """Each record as JSON text with NULL fields written as explicit nulls."""
    p = payload(rows)
    return p.select(
        F.to_json(F.struct(*[col(c) for c in p.columns]), {"ignoreNullFields": "false"}).alias("record")
    )


def apply_outcomes(stg: DataFrame, outcomes: DataFrame, key: str, source: str) -> DataFrame:
    """Write create outcomes back to the eligible rows they belong to.

    ``outcomes`` has ``key_value``, ``id``, ``success``, ``errors`` and at most
    one row per key.  An eligible row of ``source`` whose key matches takes
    ``success`` and ``errors``, and the id when the outcome has one; every
    other row, including non-eligible rows sharing the key, is unchanged.
    """
    o = outcomes.select(
        F.col("key_value").alias("_o_key"),
        F.col("id").alias("_o_id"),
        F.col("success").alias("_o_success"),
        F.col("errors").alias("_o_errors"),
        F.lit(True).alias("_o_hit"),
    )
    is_eligible = (F.col("source_table") == F.lit(source)) & F.col("id").isNull() & F.col("errors").isNull()
    joined = stg.join(o, is_eligible & (col(key) == F.col("_o_key")), "left")
    hit = F.coalesce(F.col("_o_hit"), F.lit(False))
    new = {
        "id": F.when(hit, F.coalesce(F.col("_o_id"), F.col("id"))).otherwise(F.col("id")),
        "success": F.when(hit, F.col("_o_success")).otherwise(F.col("success")),
        "errors": F.when(hit, F.col("_o_errors")).otherwise(F.col("errors")),
    }
    return joined.select(*[(new[c].alias(c) if c in new else col(c)) for c in stg.columns])


def write_outcomes(ws, name: str, outcomes: DataFrame, key: str, source: str) -> None:
    """Make the staging's next version from the outcomes of one run, with the result of :func:`apply_outcomes`."""
    changes = outcomes.where("key_value IS NOT NULL").select(
        F.lit(source).alias("source_table"),
        F.col("key_value").cast(ws.table(name).schema[key].dataType).alias(key),
        "id",
        "success",
        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"),
    )
    ws.write_changes(name, changes, ["source_table", key], "id IS NULL AND errors IS NULL", step="load_writeback")


@dataclass
class LoadResult:
    """What one load run did; ``staging`` is the staging after the run."""

    staging: DataFrame
    run: int
    sent: int
    succeeded: int
    failed: int
    refused: DataFrame | None = None


def _run_name(obj: str, source: str, run: int, part: str) -> str:
    return f"runs/{obj.lower()}/{source}/{run:06d}/{part}"


def _runs(ws, obj: str, source: str) -> list[int]:
    names = ws.fs.list_dirs(ws.table_dir(f"runs/{obj.lower()}/{source}"))
    return sorted(int(n) for n in names if n.isdigit())


def load(
    ws,
    target,
    obj: str,
    key: str,
    source: str,
    batch_size: int | None = 10,
    check_all_keys: bool = False,
) -> LoadResult:
    """Run (or finish) one load of ``source``'s eligible rows of ``obj``.

    The batch is the ``batch_size`` eligible rows with the smallest keys (all
    of them for None).  If a batch key is NULL or repeated, or with
    ``check_all_keys`` if any eligible key is, nothing is sent and the
    staging is returned unchanged, with the offending keys in ``refused``.
    A second run takes the next rows: loaded and failed rows are no longer
    eligible.
    """
    name = staging_name(obj)
    runs = _runs(ws, obj, source)
    run = runs[-1] if runs else 1
    if runs and any(ws.has_table(_run_name(obj, source, run, part)) for part in ("applied", "refused")):
        run += 1
    batch_name = _run_name(obj, source, run, "batch")
    outcome_name = _run_name(obj, source, run, "outcomes")
    applied_name = _run_name(obj, source, run, "applied")

    if not ws.has_table(batch_name):
        rows = eligible(ws.table(name), source)
        if check_all_keys:
            problems = key_problems(rows, key)
            if not problems.isEmpty():
                return LoadResult(ws.table(name), run, 0, 0, 0, problems)
        ws.write_version(batch_name, next_batch(rows, key, batch_size), step="load_batch")
    batch = ws.table(batch_name)
    problems = key_problems(batch, key)
    if not problems.isEmpty():
        refused_name = _run_name(obj, source, run, "refused")
        ws.write_version(refused_name, problems, step="load_refused")
        problems = ws.table(refused_name)
        return LoadResult(ws.table(name), run, 0, 0, 0, problems)

    if not ws.has_table(outcome_name):
        token = f"{ws.root}|{obj}|{source}|{run}"
        outcomes = target.create(obj, payload(batch), key, token)
        ws.write_version(outcome_name, outcomes, step="load_outcomes")
    outcomes = ws.table(outcome_name)

    if not ws.has_table(applied_name):
        write_outcomes(ws, name, outcomes, key, source)
        counts = outcomes.agg(
            F.count(F.lit(1)).alias("sent"),
            F.count(F.when(F.col("success"), 1)).alias("succeeded"),
        ).select("sent", "succeeded", (F.col("sent") - F.col("succeeded")).alias("failed"))
        ws.write_version(applied_name, counts, step="load_summary")
    c = ws.table(applied_name).first()
    return LoadResult(ws.table(name), run, int(c["sent"]), int(c["succeeded"]), int(c["failed"]))


def load_until_done(ws, target, obj: str, key: str, source: str) -> LoadResult:
    """Send every eligible row in one run, refusing if any key is NULL or repeated."""
    result = load(ws, target, obj, key, source, batch_size=None, check_all_keys=True)
    if result.refused is not None:
        raise LoadRefused(f"{obj} load from {source} refused: eligible keys are NULL or repeated")
    return result
