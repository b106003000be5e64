"""Repeated passages, planted at any place in unrelated text."""

import random

from pyspark.sql import functions as F

from carryover.llm import passages


def words(rng, n):
    return [f"w{rng.randrange(10**7)}" for _ in range(n)]


def run(spark, rows):
    docs = spark.createDataFrame([(d, t, 0) for d, t in rows], "doc_id long, text string, n_removed int")
    return {r.row.doc_id: r for r in passages.remove_repeats(docs).collect()}


def test_passages_inside_other_text_are_removed_but_once(spark):
    rng = random.Random(1)
    shared = [words(rng, n) for n in (52, 60, 75, 120, 300)]
    rows, planted = [], {}
    for doc in range(120):
        text, own = words(rng, rng.randrange(0, 300)), doc % 8
        if own < 5:
            at = rng.randrange(len(text) + 1)
            text[at:at] = shared[own]
            planted[doc] = own
        rows.append((doc, rng.choice([" ", "\n", " \t"]).join(text)))
    got = run(spark, rows)
    seen, missed = set(), 0
    for doc, text in rows:
        if (own := planted.get(doc)) is None or own not in seen:
            assert got[doc].text == text and got[doc].n_removed == 0
            assert got[doc].component_id == own
            seen.add(own)
            continue
        assert got[doc].component_id == own
        left = len(set(got[doc].text.split()) & set(shared[own]))
        missed += left > 8
        rest = set(text.split()) - set(shared[own])
        assert rest <= set(got[doc].text.split()) or len(rest) < passages.SHINGLE
    assert missed == 0


def test_a_changed_word_does_not_hide_a_passage(spark):
    rng = random.Random(2)
    base = words(rng, 200)
    rows = [(0, " ".join(base))]
    for doc in range(1, 40):
        copy = list(base)
        for i in range(rng.randrange(60), 200, 70):
            copy[i] = "changed"
        rows.append((doc, " ".join(words(rng, 30) + copy)))
    got = run(spark, rows)
    removed = [got[d].n_removed for d in range(1, 40)]
    assert min(removed) >= 50 and sum(removed) > 0.85 * 200 * 39


def test_inserted_and_deleted_words_do_not_hide_a_passage(spark):
    rng = random.Random(4)
    base = words(rng, 200)
    rows = [(0, " ".join(base))]
    for doc in range(1, 41):
        copy = list(base)
        for i in range(190 - rng.randrange(40), 0, -60):
            copy[i : i + doc % 2] = [] if doc % 2 else ["inserted"]
        rows.append((doc, " ".join(words(rng, 30) + copy)))
    got = run(spark, rows)
    removed = [got[d].n_removed for d in range(1, 41)]
    assert min(removed) >= 50 and sum(removed) > 0.85 * 200 * 40


def test_copies_are_found_when_the_first_document_holds_only_an_excerpt(spark):
    rng = random.Random(5)
    passage = words(rng, 120)
    rows = [(d, " ".join(words(rng, 60) + passage[30 * d : 30 * d + 30] + words(rng, 60))) for d in range(4)]
    rows += [(d, " ".join(words(rng, 60) + passage + words(rng, 60))) for d in range(4, 40)]
    got = run(spark, rows)
    assert all(got[d].n_removed == 0 for d in range(5))
    assert all(110 <= got[d].n_removed <= 120 for d in range(5, 40))


def test_many_surroundings_are_compared_in_blocks(spark, monkeypatch):
    rng = random.Random(6)
    passage = words(rng, 100)
    rows = [(d, " ".join(words(rng, 60) + passage[:40] + words(rng, 60))) for d in range(30)]
    rows += [(d, " ".join(words(rng, 60) + passage + words(rng, 60))) for d in range(30, 60)]
    whole = run(spark, rows)
    monkeypatch.setattr(passages, "BLOCK", 4)
    assert {d: r.text for d, r in run(spark, rows).items()} == {d: r.text for d, r in whole.items()}
    assert sorted(d for d, r in whole.items() if r.n_removed >= 90) == list(range(31, 60))


def test_short_lines_and_odd_rows_stay(spark):
    rng = random.Random(3)
    line = " ".join(words(rng, 20))
    rows = [(d, f"{' '.join(words(rng, 60))}\n{line}\n{' '.join(words(rng, 60))}") for d in range(20)]
    rows += [(100, None), (101, ""), (102, " \n"), (103, "a " * 400)]
    got = run(spark, rows)
    assert all(got[d].text == t and got[d].n_removed == 0 for d, t in rows)
    twin = " ".join(words(rng, 80))
    docs = spark.createDataFrame([(None, twin), (1, twin), (1, twin), (2, twin)], "doc_id long, text string")
    out = sorted((r.row.doc_id or 0, r.text) for r in passages.remove_repeats(docs).collect())
    assert out == [(0, twin), (1, twin), (1, twin), (2, "")]
    assert passages.remove_repeats(docs.where(F.lit(False))).count() == 0


def test_sliding_min():
    import numpy as np

    values = np.random.default_rng(1).integers(0, 1000, 200)
    for width in (1, 2, 3, 31, 46, 64):
        want = [values[i : i + width].min() for i in range(len(values) - width + 1)]
        assert passages.sliding_min(values, width).tolist() == want


def test_a_large_group_gets_few_close_looks(monkeypatch):
    """Rows that share 30 words are told apart by counting; copies are found as in a small group."""
    import numpy as np

    rng = np.random.default_rng(5)
    words = rng.integers(1, 60_000, (600, passages.WIDTH)).astype(np.uint16)
    words[:, 35:65] = words[0, 35:65]
    looks, close = [], passages.same_passage
    monkeypatch.setattr(passages, "same_passage", lambda own, other: looks.append(len(own)) or close(own, other))
    group, doc = np.zeros(600, np.int64), np.arange(600) // 2
    assert len(passages.compared_by_size(group, doc, words)[0]) == 0
    assert sum(looks) == 0

    copies = np.arange(0, 600, 3)
    words[copies, 20:80] = words[0, 20:80]
    words[copies[::4], 70] += 1
    found = sorted(zip(*(x.tolist() for x in passages.compared_by_size(group, doc, words))))
    assert {row for row, *_ in found} == set(copies[1:].tolist())
    assert found == sorted(zip(*(x.tolist() for x in passages.compared(group, doc, words))))
