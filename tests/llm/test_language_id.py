"""Language identification: phrases against a plain search, and accuracy on held-out text."""

import random

import numpy as np
from pyspark.sql import functions as F

from carryover.llm import language_id

ENGLISH = "the quick brown fox jumps over the lazy dog and then runs through the woods with all of its friends "
GERMAN = "der schnelle braune fuchs springt über den faulen hund und läuft dann mit seinen freunden durch den wald "


def plain_phrases(text, sample):
    count = at = 0
    while at < len(text):
        end = at + 1
        while end < len(text) and text[at : end + 1] in sample:
            end += 1
        at, count = end, count + 1
    return count


def test_phrases_match_a_plain_search():
    rng = random.Random(1)
    samples = tuple((n, "".join(rng.choice("abcd ") for _ in range(200))) for n in "xy")
    parser = language_id.Parser(samples)
    texts = ["".join(rng.choice("abcde ") for _ in range(rng.randrange(1, 500))) for _ in range(50)]
    got = parser.phrases([parser.coded(t) for t in texts])
    assert got.tolist() == [[plain_phrases(t, s) for _, s in samples] for t in texts]
    long = "abc d" * 1000
    assert parser.phrases([parser.coded(long)])[0, 0] == sum(
        plain_phrases(long[i : i + language_id.STRETCH], samples[0][1]) for i in range(0, len(long), language_id.STRETCH)
    )


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(2)
    rows = []
    for i in range(400):
        lang = "en" if i % 3 else "de"
        words = (ENGLISH if lang == "en" else GERMAN).split()
        text = " ".join(rng.choice(words) for _ in range(rng.choice([6, 40, 900])))
        rows.append((i, text.upper() if i % 7 == 0 else text, lang if i % 5 else None, "x"))
    rows += [(900, None, "en", "x"), (901, "", "en", "x"), (902, "123 !?", "de", "x"), (None, "the fox", "en", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in language_id.identify(docs, F.col("doc_id") % 4 == 2).collect()}
    assert len(got) == len(rows)
    right = [got[i].lang_pred == ("en" if i % 3 else "de") for i in range(400) if got[i].held_out]
    assert np.mean(right) > 0.97
    assert [(got[i].lang_pred, got[i].score) for i in (900, 901, 902)] == [("und", 0.0)] * 3
    assert all(0 <= r.score <= 1 for r in got.values())


def test_nothing_labelled(spark):
    docs = spark.createDataFrame([(1, "the fox", None)], "doc_id long, text string, lang string")
    assert [r.lang_pred for r in language_id.identify(docs, F.lit(False)).collect()] == ["und"]
    assert language_id.identify(docs.limit(0), F.lit(False)).count() == 0
