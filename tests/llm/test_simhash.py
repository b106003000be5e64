"""SimHash classes against a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
import xxhash

from carryover.llm import simhash


def plain_fingerprint(text):
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_classes(rows, distance=2):
    prints = [plain_fingerprint(t) for _, t in rows]
    root = list(range(len(rows)))

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= distance:
                root[find(i)] = find(j)
    least = {}
    for i, (doc, _) in enumerate(rows):
        least[find(i)] = min(least.get(find(i), doc), doc)
    return {(doc, f"{prints[i]:016x}", least[find(i)]) for i, (doc, _) in enumerate(rows)}


def test_classes_match_all_pairs(spark):
    rng = random.Random(3)
    words = [f"w{i}é" for i in range(300)]
    rows = [(1, None), (2, ""), (3, "  \n"), (4, "One"), (5, "one"), (6, "a b"), (7, "a b c")]
    for i in range(60):
        base = [rng.choice(words) for _ in range(rng.choice([20, 200, 900]))]
        for _ in range(rng.randrange(1, 6)):
            copy = list(base)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows) + 1, rng.choice([" ", "\n\t"]).join(copy)))
    rows.append(rows[-1])
    docs = spark.createDataFrame([(d, t, 1) for d, t in rows], "doc_id long, text string, component_id int")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    assert {tuple(r) for r in got} == plain_classes(rows)
    assert len({r.component_id for r in got}) < len(rows) - 20


@pytest.mark.parametrize("largest", [4, 8192])
def test_links_connect_all_near_fingerprints(spark, largest):
    """Chains of fingerprints one or two bits apart, whole and cut into blocks."""
    rng = random.Random(5)
    values = set()
    for _ in range(12):
        v = rng.getrandbits(64)
        for _ in range(25):
            values.add(v)
            for b in rng.sample(range(64), rng.choice([1, 2, 2, 3])):
                v ^= 1 << b
    signed = [v - (1 << 64) if v >> 63 else v for v in sorted(values)]
    found = simhash.near_links(spark.createDataFrame(list(enumerate(signed)), "node long, bits long"), 2, largest)
    groups = simhash.components(found)
    component = {r.node: r.component for r in groups.collect()}
    bits = np.array(signed, np.int64)
    want = simhash.local_roots(bits, 2)
    assert [component.get(i, i) for i in range(len(bits))] == want.tolist()


def test_thresholds_take_the_cheapest_split():
    cost, chosen = simhash.deal_thresholds([[5.0, 9.0, 50.0], [5.0, 30.0, 40.0], [20.0, 90.0, 99.0]], 2)
    assert (cost, chosen) == (14.0, [1, 0, -1])


def test_many_fingerprints_get_fewer_longer_parts():
    both = np.full((64, 64), 0.25)
    np.fill_diagonal(both, 0.5)
    assert [t for _, t in simhash.choose_parts(both * 1e5, 10**5, 2)] == [0, 0, 0]
    assert [t for _, t in simhash.choose_parts(both * 0, 0, 2)] == [0, 0, 0]
    assert sorted(t for _, t in simhash.choose_parts(both * 1e10, 10**10, 2)) == [0, 1]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(docs).count() == 0
