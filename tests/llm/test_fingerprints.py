"""Fingerprints and edited texts against plain Python."""

import hashlib
import random

import pytest

from carryover.llm import fingerprints


@pytest.mark.parametrize("ranges", [1, 7])
def test_edited_text_takes_the_start_of_the_next_document(spark, ranges):
    rng = random.Random(4)
    rows = [(i * 3, "".join(rng.choice("ab é𝄞\n") for _ in range(rng.choice([0, 1, 5, 40, 300])))) for i in range(90)]
    rows += [(5, None), (rows[7][0], rows[7][1])]
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, sketch int")
    got = fingerprints.compare_with_edits(docs, ranges=ranges).collect()
    ordered = sorted((d, t or "") for d, t in rows)
    want = []
    for (d, t), (_, after) in zip(ordered, ordered[1:] + ordered[:1]):
        n = len(t) // 4
        edited = t[: len(t) - n] + after[:n]
        want.append((d, len(t), hashlib.sha256(edited.encode()).hexdigest()))
    assert sorted((r.doc_id, r.n_chars, r.edited_sha256) for r in got) == sorted(want)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_sketch_tells_how_much_texts_share(spark):
    rng = random.Random(6)
    long = [f"w{rng.randrange(10**6)}" for _ in range(4000)]
    rows = [(1, " ".join(long)), (2, " ".join(long[1000:2000])), (3, " ".join(reversed(long))), (4, "two words"), (5, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    assert got[1].near_next == 1.0  # a quarter of a text, found from sketches of unequal length
    assert got[2].near_next == 0.0
    assert got[1].near_edited == 1.0  # its new end is text that it already holds
    assert 0.6 < got[2].near_edited < 0.9  # a quarter of it is new
    assert got[4].fingerprint and not got[5].fingerprint


def test_empty_table_and_missing_keys(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert fingerprints.compare_with_edits(docs).count() == 0
    docs = spark.createDataFrame([(None, "abcd"), (None, "efgh")], "doc_id long, text string")
    assert fingerprints.compare_with_edits(docs).count() == 2
