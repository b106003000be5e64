"""Interleaving: every source stays within one block of its weight."""

import random
from collections import Counter

from carryover.llm import mixing


def test_each_source_is_less_than_one_block_off():
    rng = random.Random(1)
    for _ in range(40):
        quota = mixing.quotas({f"s{i}": rng.random() ** 4 + 1e-3 for i in range(rng.randrange(1, 30))}, 200)
        assert sum(quota.values()) == 200
        period = mixing.one_period(quota)
        assert sorted(x for own in period.values() for x in own) == list(range(200))
        for s, own in period.items():
            for slot in range(1, 201):
                assert abs(sum(x < slot for x in own) - slot * quota[s] / 200) < 1


def test_every_document_gets_one_place(spark):
    rng = random.Random(2)
    rows = [(i, "t", "hot" if rng.random() < 0.4 else rng.choice(["a", "b", None]), 5) for i in range(3000)]
    rows += rows[:3]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, slot int")
    weights = {"hot": 1, "a": 2, "b": 4, None: 1}
    got = mixing.mix(docs, weights, block_rows=10, slots=80).collect()
    assert Counter((r.row.doc_id, r.source) for r in got) == Counter((d, s) for d, _, s, _ in rows)
    assert all(r.row.slot == 5 for r in got)
    places = Counter((r.slot, r.place) for r in got)
    assert max(places.values()) == 1
    assert all(len({r.source for r in got if r.slot == s}) <= 1 for s in range(0, 200, 7))  # sources that ran out leave gaps
    upto = max(r.slot for r in got if r.all_sources) + 1
    slots = Counter(s for s, _ in {(r.source, r.slot) for r in got if r.all_sources})
    quota = mixing.quotas({"hot": 1, "a": 2, "b": 4, "": 1}, 80)
    assert upto > 50
    assert all(abs(slots[s] - upto * quota[s or ""] / 80) < 1 for s in weights)
    assert mixing.mix(docs.limit(0)).count() == 0
