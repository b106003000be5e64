"""Bucket bounds against all choices, and batches that lose no token."""

import random
from itertools import combinations

from carryover.llm import packing


def test_bounds_are_the_best_of_all():
    rng = random.Random(1)
    for _ in range(30):
        counts = {n: rng.randrange(1, 20) for n in rng.sample(range(1, 60), 8)}

        def padding(bounds):
            return sum(c * (min(b for b in bounds if b >= n) - n) for n, c in counts.items())

        top = max(counts)
        best = min(padding((*c, top)) for c in combinations(sorted(counts)[:-1], 2))
        assert padding(packing.best_bounds(counts, 3)) == best
    assert packing.best_bounds({}, 3) == []
    assert packing.best_bounds({4: 1, 9: 2}, 5) == [4, 9]


def test_sequences_cover_every_document_once(spark):
    rng = random.Random(2)
    sizes = {d: rng.choice([0, 1, 7, 50, 64, 65, 500]) for d in range(300)}
    rows = [(d, "\n".join(["w"] * n), "x") for d, n in sizes.items()] + [(900, None, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, batch string")
    got = packing.pack(docs, longest=64, buckets=4, batch_tokens=256).collect()
    covered = {}
    for r in got:
        covered.setdefault(r.doc_id, []).append((r.first_token, r.n_tokens))
    for d, n in {**sizes, 900: 0}.items():
        at = 0
        for first, length in sorted(covered[d]):
            assert first == at
            at += length
        assert at == n
    batches = {}
    for r in got:
        if r.n_tokens:
            assert r.n_tokens <= r.bucket_length <= 64
            batches.setdefault((r.bucket_length, r.batch), []).append(r.place)
        else:
            assert r.bucket_length is None and r.batch is None
    assert all(sorted(p) == list(range(len(p))) and len(p) * b <= 256 for (b, _), p in batches.items())
    full = {b: 256 // b for b, _ in batches}
    assert sum(len(p) < full[b] for (b, _), p in batches.items()) <= len(full)
    assert packing.pack(docs.limit(0)).count() == 0


def test_batches_follow_a_given_order(spark):
    rng = random.Random(3)
    places = [*rng.sample(range(-20_000, 20_000), 400), None]
    rows = [(d, "w " * rng.choice([3, 9, 150]), p) for d, p in enumerate(places)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, at long")
    got = packing.pack(docs, longest=64, buckets=3, batch_tokens=256, order=docs["at"]).collect()
    assert sum(r.n_tokens for r in got) == sum(len(t.split()) for _, t, _ in rows)
    for bucket in {r.bucket_length for r in got}:
        own = sorted((r for r in got if r.bucket_length == bucket), key=lambda r: (r.batch, r.place))
        at = [(places[r.doc_id] is not None, places[r.doc_id] or 0, r.doc_id, r.sequence) for r in own]
        assert at == sorted(at)
