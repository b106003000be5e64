"""Jobs over the test tables compared with SQL that states their result."""

from __future__ import annotations

import datetime as dt
import glob
import os

import duckdb
import pytest

from carryover.plans import jobs, sql

PAIRS = [
    (jobs.response_final_outcome, "final_outcome_per_key"),
    (jobs.load_run_summary, "run_summary"),
    (jobs.failure_reasons, "failures_by_error_class"),
    (jobs.double_loads, "keys_created_twice"),
    (jobs.target_key_conflicts, "target_keys_held_twice"),
    (jobs.current_operator, "current_operator_per_mine"),
    (jobs.address_mine_orphans, "mine_ids_on_one_side"),
    (jobs.contact_account_orphans, "contacts_without_live_account"),
    (jobs.repeated_source_rows, "exact_copies_per_source"),
    (jobs.late_responses, "responses_over_an_hour"),
    (jobs.mapping_select, "account_rules_from_contractors"),
    (jobs.duplicate_groups, "names_held_twice"),
    (jobs.duplicate_survivors, "survivor_per_name"),
    (jobs.map_copy, "contractor_copied_fields"),
    (jobs.map_default, "contractor_default_fields"),
]


def _connect(folder: str):
    con = duckdb.connect()
    for path in glob.glob(f"{folder}/*.parquet"):
        name = os.path.basename(path).removesuffix(".parquet")
        src = f"{path}/**/*.parquet" if os.path.isdir(path) else path
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{src}')")
    return con


def _normal(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_normal(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _compare(spark, folder, job, stem):
    rel = _connect(folder).sql(sql.read(stem))
    cols = list(rel.columns)
    expected = sorted((tuple(_normal(v) for v in row) for row in rel.fetchall()), key=repr)
    got = job(spark, folder)
    actual = sorted((tuple(_normal(r[c]) for c in cols) for r in got.select(*cols).collect()), key=repr)
    assert len(actual) == len(expected)
    assert actual == expected


@pytest.mark.parametrize("job,stem", PAIRS, ids=[s for _, s in PAIRS])
def test_job_equals_sql_on_small_tables(spark, small_tables, job, stem):
    _compare(spark, small_tables, job, stem)


@pytest.mark.parametrize("job,stem", PAIRS, ids=[s for _, s in PAIRS])
def test_job_equals_sql_on_odd_tables(spark, odd_tables, job, stem):
    _compare(spark, odd_tables, job, stem)
