"""Both streams: repeats, late answers, restarts, and only the touched parts rewritten."""

from __future__ import annotations

from datetime import datetime, timedelta

from carryover.operators import responses
from carryover.streaming.outcomes import RESPONSE_SCHEMA, OutcomeTable, start_outcome_stream
from carryover.workspace import Workspace

START = datetime(2024, 3, 1)


def _answer(run, key, ok=True, minutes=0, micros=0):
    sent = START + timedelta(days=run)
    received = sent + timedelta(minutes=minutes, microseconds=micros)
    return (run, "Account", "src_c", key, sent, received, f"R{run}{key}" if ok else None, ok, [] if ok else ["E: no"])


def test_outcomes_follow_the_stream(spark, tmp_path):
    ws = Workspace.create(spark)
    table = OutcomeTable(ws, buckets=8)
    batches = [
        [_answer(1, f"k{i}", ok=i % 3 > 0) for i in range(40)],
        [_answer(1, "k1"), _answer(2, "k0"), _answer(2, "k0", micros=1)],  # a repeat, a new run, an answer a microsecond later
        [_answer(0, "k5", ok=False, minutes=90_000)],  # a late failure must not undo a success
        [_answer(1, "k1")],  # nothing new
    ]
    seen = []
    for rows in batches:
        spark.createDataFrame(rows, RESPONSE_SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
        before = table._written_by()
        start_outcome_stream(spark, f"{tmp_path}/in", table, f"{tmp_path}/ck").awaitTermination()
        seen += rows
        want = responses.final_outcomes(spark.createDataFrame(seen, RESPONSE_SCHEMA))
        got = table.current().select(*want.columns)
        assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)
        changed = {b for b, n in table._written_by().items() if before.get(b) != n}
        assert len(changed) <= len({r[3] for r in rows})
    last = spark.createDataFrame(batches[0], RESPONSE_SCHEMA)
    table.apply_batch(last, 0)  # a replayed batch writes nothing
    assert table.history().count() == 43
