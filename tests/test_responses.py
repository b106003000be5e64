"""Response-log analyses on a small built log with repeats and late answers."""

from __future__ import annotations

from datetime import datetime, timedelta

from carryover.operators import responses

LOG = (
    "run_id bigint, object string, source_table string, key_value string, sent_at timestamp_ntz, "
    "received_at timestamp_ntz, id string, success boolean, errors array<string>"
)
T0 = datetime(2024, 1, 1, 9, 0, 0)


def _r(run, key, minutes, ok, rid=None, err=None, delay=timedelta(seconds=2)):
    sent = T0 + timedelta(minutes=minutes)
    return (run, "Account", "src_contractors", key, sent, sent + delay, rid, ok, [] if ok else [err])


def _log():
    return [
        _r(1, "C-1", 0, False, err="Timeout: gateway"),
        _r(2, "C-1", 60, True, rid="001X1"),
        _r(2, "C-1", 60, True, rid="001X1"),  # delivered twice
        # C-2 succeeds first; its late failure from an earlier run arrives afterwards
        _r(2, "C-2", 61, True, rid="001X2"),
        _r(1, "C-2", 1, False, err="Validation: bad", delay=timedelta(days=2)),
        # C-3 only fails, twice
        _r(1, "C-3", 2, False, err="Validation: first"),
        _r(3, "C-3", 120, False, err="Timeout: later"),
        # C-4 created twice
        _r(1, "C-4", 3, True, rid="001X4a"),
        _r(3, "C-4", 121, True, rid="001X4b"),
    ]


def test_final_outcome_ignores_arrival_order_and_repeats(spark):
    df = spark.createDataFrame(_log(), LOG)
    got = {r["key_value"]: (r["success"], r["id"], r["errors"], r["attempts"]) for r in responses.final_outcomes(df).collect()}
    assert got == {
        "C-1": (True, "001X1", [], 2),
        "C-2": (True, "001X2", [], 2),
        "C-3": (False, None, ["Timeout: later"], 2),
        "C-4": (True, "001X4b", [], 2),
    }


def test_double_loads_lists_every_created_id(spark):
    df = spark.createDataFrame(_log(), LOG)
    got = [(r["key_value"], r["ids"], r["records"]) for r in responses.double_loads(df).collect()]
    assert got == [("C-4", ["001X4a", "001X4b"], 2)]


def test_failure_reasons_by_class(spark):
    df = spark.createDataFrame(_log(), LOG)
    got = {r["error_class"]: (r["failures"], r["keys"], r["later_succeeded"]) for r in responses.failure_reasons(df).collect()}
    assert got == {"Timeout": (2, 2, 1), "Validation": (2, 2, 1)}


def test_run_summary_counts_each_response_once(spark):
    df = spark.createDataFrame(_log(), LOG)
    got = {r["run_id"]: (r["responses"], r["succeeded"], r["failed"]) for r in responses.run_summary(df).collect()}
    assert got == {1: (4, 1, 3), 2: (2, 2, 0), 3: (2, 1, 1)}


def test_late_response_is_marked_overtaken(spark):
    df = spark.createDataFrame(_log(), LOG)
    got = [(r["run_id"], r["key_value"], r["delay_seconds"], r["overtaken"]) for r in responses.late_responses(df).collect()]
    assert got == [(1, "C-2", 2 * 86400, True)]


def test_latency_quantiles_are_observed_latencies(spark):
    df = spark.createDataFrame(_log(), LOG)
    got = {r["q"]: r["latency_seconds"] for r in responses.latency_quantiles(df).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    assert got[0.5] == 2.0 and got[0.99] == 2 * 86400.0


def test_delays_ignore_the_session_zone(spark):
    """A hundred minutes across the hour that clocks skip in March stay a hundred minutes."""
    log = spark.sql(
        "SELECT 1L run_id, 'Account' object, 's' source_table, 'k' key_value, timestamp_ntz'2024-03-10 01:30:00' sent_at, "
        "timestamp_ntz'2024-03-10 03:10:00.5' received_at, 'R' id, true success, array('') errors"
    )
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert [r["delay_seconds"] for r in responses.late_responses(log).collect()] == [6000]
        assert {r["latency_seconds"] for r in responses.latency_quantiles(log).collect()} == {6000.5}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
