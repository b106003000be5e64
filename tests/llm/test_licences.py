"""Licence notices against a search with every window of every text."""

import random

from carryover.llm import licences


def plain(text):
    found = set()
    for name, notice in licences.NOTICES:
        n = min(5, len(licences.word_hashes(notice.encode())))
        want, have = (licences.shingles(t.encode(), n).tolist() for t in (notice, text or ""))
        width = 2 * len(set(want))
        if any(len(set(want) & set(have[i : i + width])) >= 0.8 * len(set(want)) for i in range(max(1, len(have)))):
            found.add(name)
    return found


def test_notices_are_found_wherever_they_stand(spark):
    """Made-up texts with whole, damaged and half notices inside."""
    rng = random.Random(1)
    rows = [(-1, None, 0), (-2, "", 0), (-3, "All rights reserved.", 0), (-4, "all rights", 0)]
    for i in range(400):
        text = [f"w{rng.randrange(5000)}" for _ in range(rng.choice([0, 5, 80, 700]))]
        for _ in range(rng.randrange(3)):
            notice = rng.choice(licences.NOTICES)[1].upper().split()
            if rng.random() < 0.3:
                notice = notice[: len(notice) // 2]
            elif len(notice) > 30:
                notice[rng.randrange(len(notice))] = "changed"
            at = rng.randrange(len(text) + 1)
            text[at:at] = notice
        rows.append((i, " ".join(text), 0))
    docs = spark.createDataFrame(rows, "doc_id long, text string, licences int")
    got = {r.doc_id: {x.licence for x in r.licences} for r in licences.scan(docs).collect()}
    assert len(got) == len(rows)
    assert {d: f for d, f in got.items()} == {d: plain(t) for d, t, _ in rows}
    assert licences.scan(docs.limit(0)).count() == 0
