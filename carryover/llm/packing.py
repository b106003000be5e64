"""Length buckets with the least padding, and batches of a fixed token budget inside them."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..workspace import saved
from .common import numbered

#: Neighbouring positions of a given order that are numbered together.
LANE = 4096


def best_bounds(counts: dict[int, int], buckets: int) -> list[int]:
    """The bucket lengths that pad the given lengths least, by dynamic programming.

    Each sequence is padded to the length of the shortest bucket that holds
    it.  ``counts`` has the sequences of each length.
    """
    lengths = np.array(sorted(counts), np.float64)
    if not len(lengths):
        return []
    number = np.cumsum([0.0, *(counts[int(n)] for n in lengths)])
    tokens = np.cumsum([0.0, *(counts[int(n)] * n for n in lengths)])
    size = len(lengths)
    least = np.full(size + 1, np.inf)
    least[0] = 0.0
    choices = []
    for _ in range(min(buckets, size)):
        step, chosen = np.full(size + 1, np.inf), np.zeros(size + 1, np.int64)
        step[0] = 0.0
        for end in range(1, size + 1):
            # What it costs if the last bucket holds the lengths from i to end.
            cost = least[:end] + lengths[end - 1] * (number[end] - number[:end]) - (tokens[end] - tokens[:end])
            chosen[end] = np.argmin(cost)
            step[end] = cost[chosen[end]]
        choices.append(chosen)
        least = step
    bounds, end = [], size
    for chosen in reversed(choices):
        if end == 0:
            break
        bounds.append(int(lengths[end - 1]))
        end = int(chosen[end])
    return bounds[::-1]


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def pack(
    documents: DataFrame,
    length: Column | None = None,
    longest: int = 2048,
    buckets: int = 16,
    batch_tokens: int = 65_536,
    order: Column | None = None,
) -> DataFrame:
    """Cut documents into sequences, and put those of similar length into batches.

    ``length`` gives a document's tokens; its words by default.  A document
    of more than ``longest`` tokens becomes several sequences, so nothing is
    lost and at most ``longest`` lengths exist.  Their counts over the whole
    corpus decide the bucket bounds.  A batch takes as many sequences of one
    bucket as its token budget allows after padding.

    ``order`` gives a document's position as a whole number: each bucket's
    batches are then filled in that order, NULL first, so a mixture of
    sources holds inside them.  Without it the order is random but fixed.

    Returns one row per sequence: ``doc_id, sequence, first_token, n_tokens,
    bucket_length, batch, place``.  A document without tokens gets one row
    of length 0 that is in no batch.  Rows that repeat are packed as often.
    """
    length = word_count(F.col("text").cast("string")) if length is None else F.coalesce(length, F.lit(0)).cast("long")
    pieces = F.greatest(F.ceil(F.col("n") / longest), F.lit(1)).cast("int")
    sequences = saved(
        documents.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            length.alias("n"),
            (F.lit(None) if order is None else order).cast("long").alias("_order"),
        )
        .select("*", F.explode(F.sequence(F.lit(0), pieces - 1)).alias("sequence"))
        .select(
            "doc_id",
            "sequence",
            (F.col("sequence").cast("long") * longest).alias("first_token"),
            F.least(F.lit(longest), F.col("n") - F.col("sequence").cast("long") * longest).cast("int").alias("n_tokens"),
            "_order",
        )
    )
    counts = dict(tuple(r) for r in sequences.where("n_tokens > 0").groupBy("n_tokens").count().collect())
    bounds = F.array(*map(F.lit, best_bounds(counts, buckets))).cast("array<int>")
    fitted = sequences.withColumn(
        "bucket_length", F.when(F.col("n_tokens") > 0, F.get(F.filter(bounds, lambda b: b >= F.col("n_tokens")), F.lit(0)))
    )
    own = [F.col("doc_id"), F.col("sequence")]
    if order is None:
        by, lane = [F.xxhash64(*own), *own], None
    else:
        by, lane = [F.col("_order"), *own], F.coalesce(F.floor(F.col("_order") / LANE), F.lit(-(2**63)))
    fit = F.floor(F.lit(batch_tokens) / F.col("bucket_length"))
    rows = F.when(fit.isNotNull(), F.greatest(fit, F.lit(1)))
    return (
        numbered(fitted, ["bucket_length"], by, "_number", lane=lane)
        .withColumn("batch", F.floor(F.col("_number") / rows))
        .withColumn("place", F.col("_number") % rows)
        .drop("_number", "_order")
    )
