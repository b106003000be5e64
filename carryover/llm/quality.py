"""Quality rules whose cutoffs come with a guarantee on rejected good documents.

Base rules reject texts that are too short or mostly repeat themselves.
Three further signals (symbols, repeated lines, repeated words) are cut off
per language.  A cutoff is only used if the labelled holdout proves, by an
exact binomial bound corrected for the number of tests, that it rejects few
good documents.
"""

from __future__ import annotations

from math import log, pi

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..workspace import saved
from .common import SPACE, let

SYMBOLS = "#*$%&|<>"
WINDOW = 5
#: Shares that a signal may be cut off at, from lenient to strict.
CUTOFFS = [0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.35, 0.3, 0.25, 0.2, 0.15, 0.1, 0.075, 0.05, 0.04, 0.03, 0.02, 0.01]
SIGNALS = ["symbol_share", "repeated_line_share", "repeated_word_share"]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of five words found at least twice in the text, the first included."""

    def covered(windows: Column) -> Column:
        by_value = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeats(s: Column) -> Column:
            twin = lambda x, j: F.coalesce(F.get(s, j)["h"] == x["h"], F.lit(False))
            found = F.filter(s, lambda x, j: twin(x, j - 1) | twin(x, j + 1))
            return F.array_sort(F.transform(found, lambda x: x["i"]))

        def length(at: Column) -> Column:
            own = F.transform(at, lambda p, j: F.least(F.lit(WINDOW), F.coalesce(F.get(at, j + 1) - p, F.lit(WINDOW))))
            return F.aggregate(own, F.lit(0).cast("long"), lambda total, n: total + n)

        return let(let(by_value, repeats), length)

    starts = F.when(F.size(words) < WINDOW, F.array().cast("array<int>")).otherwise(
        F.sequence(F.lit(0), F.size(words) - WINDOW)
    )
    windows = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    return let(
        windows,
        lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), F.lit(0).cast("long")).otherwise(covered(w)),
    )


def with_signals(documents: DataFrame) -> DataFrame:
    """``doc_id, lang``, the base counts and the three signals of every text."""
    words = F.array_remove(F.split("text", f"{SPACE}+"), "")
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("lang").cast("string").alias("lang"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).select(
        "doc_id",
        "lang",
        let(
            words,
            lambda w: F.struct(
                F.size(w).cast("long").alias("n_words"),
                F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
                repeated_words(w).alias("n_repeat_words"),
            ),
        ).alias("w"),
        F.length(F.regexp_replace("text", f"[^{SYMBOLS}]+", "")).cast("long").alias("n_symbols"),
        let(
            lines,
            lambda x: F.struct(
                F.size(x).cast("long").alias("n_lines"),
                (F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            ),
        ).alias("l"),
    )
    share = lambda part, whole: F.coalesce(F.try_divide(part, whole), F.lit(0.0))
    return counted.select(
        "doc_id", "lang", "w.n_words", "w.word_chars", "n_symbols", "l.n_dup_lines", "w.n_repeat_words",
        share(F.col("n_symbols"), F.col("w.word_chars")).alias("symbol_share"),
        share(F.col("l.n_dup_lines"), F.col("l.n_lines")).alias("repeated_line_share"),
        share(F.col("w.n_repeat_words"), F.col("w.n_words")).alias("repeated_word_share"),
    )


def _log_factorial(n: Column) -> Column:
    """ln(n!) by Stirling's series, for ``n`` from the hundreds."""
    n = n.cast("double")
    return n * F.log(n) - n + F.log(2 * pi * n) / 2 + 1 / (12 * n)


def chance_of_at_most(k: Column, n: Column, rate: float) -> Column:
    """P(X <= k) for X binomial with ``n`` tries at ``rate``, summed term by term; 1 where k is at or above its mean.

    Terms more than ten standard deviations below ``k`` add nothing that a
    double can hold, so the sum stays short for millions of tries.
    """
    far = k - F.ceil(10 * F.sqrt(n * rate))
    first = F.when(far < 1000, F.lit(0)).otherwise(far).cast("long")
    ways = F.when(first == 0, F.lit(0.0)).otherwise(_log_factorial(n) - _log_factorial(first) - _log_factorial(n - first))
    term = ways + first * log(rate) + (n - first) * log(1 - rate)
    start = F.struct(term.alias("term"), F.lit(0.0).alias("total"))
    odds = log(rate / (1 - rate))
    step = lambda s, i: F.struct(
        (s["term"] + F.log((n - i) / (i + 1.0)) + odds).alias("term"), (s["total"] + F.exp(s["term"])).alias("total")
    )
    return F.when(k >= n * rate, F.lit(1.0)).otherwise(
        F.aggregate(F.sequence(first, k), start, step)["total"]
    )


def certified_cutoffs(signals: DataFrame, labels: DataFrame, false_rejections: float, doubt: float) -> DataFrame:
    """The cutoff of each signal per language, as ``stratum`` and one column per signal.

    The cutoffs of a signal are tested from lenient to strict and testing
    stops at the first that fails, so only the number of languages and
    signals needs correction.  Among the proven cutoffs the one that best
    tells bad from good documents is taken.  Languages whose holdout is too
    small to prove anything get no row and reject nothing.

    Every labelled document counts.  They are reduced to counts per language,
    signal and level before any test, so there is one row per language at most.
    """
    judged = labels.where("doc_id is not null and quality is not null").select(
        F.col("doc_id").cast("long").alias("_id"), F.col("quality").cast("int").alias("quality")
    )
    held = signals.join(judged, F.col("doc_id") == F.col("_id")).select(
        F.coalesce("lang", F.lit("")).alias("stratum"),
        "quality",
        F.explode(F.array(*(F.struct(F.lit(s).alias("signal"), F.col(s).alias("value")) for s in SIGNALS))).alias("s"),
    )
    # The strictness at which a document is first rejected; past the end: never.
    first = F.size(F.filter(F.array(*map(F.lit, CUTOFFS)), lambda c: c >= F.col("s.value")))
    binned = held.groupBy("stratum", "s.signal", first.alias("level")).agg(
        F.count_if(F.col("quality") == 1).alias("good"), F.count_if(F.col("quality") == 0).alias("bad")
    )
    levels = binned.select("stratum", "signal").distinct().select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(len(CUTOFFS)))).alias("level")
    )
    family = Window.partitionBy("stratum", "signal")
    upto = family.orderBy("level")
    tests = F.lit(len(SIGNALS)) * F.size(F.collect_set("stratum").over(Window.partitionBy("signal")))
    table = (
        levels.join(binned, ["stratum", "signal", "level"], "left")
        .na.fill(0, ["good", "bad"])
        .withColumn("good_out", F.sum("good").over(upto))
        .withColumn("bad_out", F.sum("bad").over(upto))
        .withColumn("n_good", F.sum("good").over(family))
        .withColumn("n_bad", F.sum("bad").over(family))
        .withColumn("tests", tests)
        .where(F.col("level") < len(CUTOFFS))
    )
    proven = chance_of_at_most(F.col("good_out"), F.col("n_good"), false_rejections / len(SIGNALS)) <= doubt / F.col("tests")
    # Among proven cutoffs, losing a good document weighs more the fewer may be lost.
    gain = F.coalesce(F.try_divide("bad_out", "n_bad"), F.lit(0.0)) - F.try_divide("good_out", "n_good") / false_rejections
    usable = (
        table.withColumn("proven", proven)
        .withColumn("proven", F.min("proven").over(upto))
        .where("proven and n_good > 0")
        .withColumn("gain", gain)
        .where("gain > 0")
    )
    cutoff = F.get(F.array(*map(F.lit, CUTOFFS)), F.col("level"))
    best = usable.groupBy("stratum", "signal").agg(F.max_by(cutoff, F.struct("gain", -F.col("level"))).alias("cutoff"))
    return best.groupBy("stratum").agg(
        *(F.max(F.when(F.col("signal") == s, F.col("cutoff"))).alias(f"max_{s}") for s in SIGNALS)
    )


def judge(
    documents: DataFrame,
    labels: DataFrame,
    false_rejections: float = 0.1,
    doubt: float = 0.05,
) -> DataFrame:
    """Decide for every document whether it is kept.

    Returns one row per input row: ``doc_id``, ``n_words``, ``word_chars``,
    ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed``,
    ``kept`` and the shares that the cutoffs apply to.  With probability
    ``1 - doubt`` the cutoffs of all languages together reject at most
    ``false_rejections`` of the good documents of each.  All labelled
    documents are used.

    A NULL text has no words and fails the base rules.  Documents without a
    language form a stratum of their own.  Without labels only the base
    rules apply.  Columns other than ``doc_id, text, lang`` are ignored.
    """
    signals = saved(with_signals(documents))
    cutoffs = certified_cutoffs(signals, labels, false_rejections, doubt)
    base_failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    over = F.lit(False)
    for s in SIGNALS:
        over = over | F.coalesce(F.col(s) > F.col(f"max_{s}"), F.lit(False))
    return (
        signals.withColumn("base_failed", base_failed)
        .join(F.broadcast(cutoffs), F.coalesce("lang", F.lit("")) == F.col("stratum"), "left")
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
            (~F.col("base_failed") & ~over).alias("kept"), *SIGNALS,
        )
    )
