"""The command line runs the migration steps one process call at a time."""

from __future__ import annotations

from carryover.cli import main


def _run(spark, ws, *args):
    return main(["--workspace", ws, *args], spark=spark)


def test_steps_in_order_share_one_workspace(spark, small_tables, tmp_path):
    ws = str(tmp_path / "ws")
    src = {r["table_name"]: r["row_count"] for r in _run(spark, ws, "get-src", "--source-dir", small_tables).collect()}
    assert src["src_contractors"] == spark.read.parquet(f"{small_tables}/src_contractors.parquet").count()

    tgt = {r["object"]: r["row_count"] for r in _run(spark, ws, "get-tgt", "--seed", small_tables).collect()}
    accounts = spark.read.parquet(f"{small_tables}/tgt_account.parquet").count()
    assert tgt == {"Account": accounts, "Address": 0, "Contact": spark.read.parquet(f"{small_tables}/tgt_contact.parquet").count()}

    _run(spark, ws, "get-map", "--mapping", f"{small_tables}/field_mapping.parquet")
    states = {r["state"]: r["rows"] for r in _run(spark, ws, "stage").collect()}
    assert sum(states.values()) == src["src_contractors"]

    _run(spark, ws, "pre-load-create")
    _run(spark, ws, "post-load-create")
    first = _run(spark, ws, "load", "--batch-size", "5").first()
    second = _run(spark, ws, "load", "--batch-size", "5").first()
    assert (first["run"], first["sent"], second["run"], second["sent"]) == (1, 5, 2, 5)

    _run(spark, ws, "get-tgt", "--objects", "Account", "--no-export")
    exported = {r["report_name"]: r["row_count"] for r in _run(spark, ws, "run-reports", "--prefix", "post").collect()}
    assert exported == {"postload_account": src["src_contractors"]}
    everything = {r["report_name"] for r in _run(spark, ws, "run-reports").collect()}
    assert everything == {"preload_account", "postload_account"}

    prof = _run(spark, ws, "profile", "--table", "src_contractors")
    assert prof.count() == len(spark.read.parquet(f"{small_tables}/src_contractors.parquet").columns)


def test_migrate_resumes_without_sending_twice(spark, small_tables, tmp_path):
    ws = str(tmp_path / "ws")
    args = [
        "migrate",
        "--source-dir", small_tables,
        "--glob", "src_contractors*",
        "--mapping", f"{small_tables}/field_mapping.parquet",
        "--seed", small_tables,
    ]
    first = [tuple(r) for r in _run(spark, ws, *args).collect()]
    again = [tuple(r) for r in _run(spark, ws, *args).collect()]
    assert first == again
    assert ("stage_refresh", "stg_account") in {(s, t) for s, t, _ in first}
