"""Quality counts against plain Python, and the bound that the cutoffs rest on."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from carryover.llm import quality


def plain_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated),
    )


def test_counts_match_plain_python(spark):
    rng = random.Random(1)
    texts = [None, "", " \n ", "one", "a b c d e a b c d e", "x " * 40, "a\n\na\n b\na", "𝄞# é\x0b|\x1cz\x85 >"]
    texts += ["".join(rng.choice(["a ", "b ", "c\n", "dé ", "#", "\t"]) for _ in range(rng.randrange(80))) for _ in range(150)]
    docs = spark.createDataFrame([(i, t, None, "x") for i, t in enumerate(texts)], "doc_id long, text string, lang string, n_words string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = {r.doc_id: r for r in quality.judge(docs, labels).collect()}
    for i, t in enumerate(texts):
        r, want = got[i], plain_counts(t)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, t
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
        assert r.kept == (not r.base_failed)


def test_binomial_chance(spark):
    for k, n, p in [(0, 10, 0.1), (3, 100, 0.05), (40, 5000, 0.01), (900, 20000, 0.05)]:
        exact = sum(
            math.exp(math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log(1 - p))
            for i in range(k + 1)
        )
        got = spark.range(1).select(quality.chance_of_at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert math.isclose(got, exact, rel_tol=1e-6)


def test_binomial_chance_of_very_many_tries(spark):
    """Beyond a million tries the sum leaves out terms that add nothing."""
    for k, n, p in [(160_000, 5_000_000, 0.0325), (33_180_000, 1_000_000_000, 0.0332), (50_000, 3_000_000, 0.0333)]:
        log_term = lambda i: math.lgamma(n + 1) - math.lgamma(i + 1) - math.lgamma(n - i + 1) + i * math.log(p) + (n - i) * math.log(1 - p)
        exact = sum(math.exp(log_term(i)) for i in range(k - 100_000 if k > 100_000 else 0, k + 1))
        got = spark.range(1).select(quality.chance_of_at_most(F.lit(k).cast("long"), F.lit(n).cast("long"), p)).first()[0]
        assert math.isclose(got, exact, rel_tol=1e-4), (k, n)


def test_every_label_counts(spark):
    """A small language has just enough labelled documents for a proof, beside more than a million of another."""
    rare, bad = F.col("id") < 220, F.col("id") % 4 == 0
    rows = spark.range(1_300_000).select(
        F.col("id").alias("doc_id"),
        F.when(rare, "rare").otherwise("common").alias("lang"),
        F.when(bad, 0.5).otherwise(0.0).alias("symbol_share"),
        F.lit(0.0).alias("repeated_line_share"),
        F.lit(0.0).alias("repeated_word_share"),
    )
    labels = spark.range(1_300_000).select(F.col("id").alias("doc_id"), (~bad).cast("int").alias("quality"))
    found = {r.stratum: r.max_symbol_share for r in quality.certified_cutoffs(rows, labels, 0.1, 0.05).collect()}
    assert found.keys() == {"common", "rare"}
    assert all(0 <= cutoff < 0.5 for cutoff in found.values())


def test_cutoffs_reject_noise_and_keep_good_documents(spark):
    """Made-up texts: one in four is full of symbols; a small language proves nothing and keeps all."""
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(1600):
        noisy, lang = i % 4 == 0, "xx" if i < 1580 else "rare"
        words = [f"w{rng.randrange(10**6)}" + ("###" if noisy else "") for _ in range(40)]
        rows.append((i, " ".join(words), lang))
        if i % 2 == 0:
            labels.append((i, int(not noisy)))
    labels += [(None, 1), (3, None)]
    got = quality.judge(
        spark.createDataFrame(rows, "doc_id long, text string, lang string"),
        spark.createDataFrame(labels, "doc_id long, quality int"),
    ).collect()
    assert all(r.kept == (r.doc_id % 4 != 0 or r.doc_id >= 1580) for r in got)
    assert len(got) == 1600


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    assert quality.judge(docs, spark.createDataFrame([], "doc_id long, quality int")).count() == 0
