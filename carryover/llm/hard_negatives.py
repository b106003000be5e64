"""Hard negatives: rows of another label that are nearly as close to an anchor as its positives.

Each positive opens a window of scores just below its own, and every window
wants its best ``k`` rows of another label.  The windows overlap, so the
positives' scores, which are the windows' upper limits, cut the scores into
slots that do not.  Each task keeps the best ``k`` rows per slot, the tasks'
lists are merged, and a window's answer is the best of its own slot and all
lower ones.

Anchors are taken in blocks of bounded size.  A block goes to every task, which
scores its rows by matrix products, so no pair of rows is ever shuffled.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..workspace import saved, shared_root

#: Anchors scored together; a block with its vectors stays below 10 MB at 512 components.
BLOCK = 4096
FOUND = "anchor int, slot int, score long, vec_id long"


def whole_vectors(column: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Vectors as rows of ``floor(256 * x)``, and which of them have finite components only.

    Shorter vectors are filled up with zeros.
    """
    flat = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    sizes = np.diff(column.offsets.to_numpy())
    width = int(sizes.max(initial=0))
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = np.floor(256 * flat)
    return rows, np.isfinite(rows).all(axis=1)


def products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products, exact below 2**53, in the narrowest type that keeps them exact."""
    width = min(rows.shape[1], anchors.shape[1])
    bound = np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * width
    kind = np.float32 if bound < 2**24 else np.float64
    return rows[:, :width].astype(kind) @ anchors[:, :width].astype(kind).T


class Best:
    """The best ``k`` entries of every cell: higher scores first, then smaller ids."""

    def __init__(self, cells: int, k: int):
        self.k, self.least = k, np.full(cells, -np.inf)
        self.cell, self.score, self.id = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)

    def add(self, cell: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        near = score >= self.least[cell]
        cell = np.concatenate([self.cell, cell[near]])
        score = np.concatenate([self.score, score[near]])
        ids = np.concatenate([self.id, ids[near]])
        order = np.lexsort((ids, -score, cell))
        cell = cell[order]
        place = np.arange(len(cell)) - np.searchsorted(cell, cell)
        kept = place < self.k
        self.cell, self.score, self.id = cell[kept], score[order][kept], ids[order][kept]
        full = place == self.k - 1
        self.least[cell[full]] = score[order][full]


def _scored(rows: DataFrame, k: int, slots: int, anchors: int, entries: Callable) -> DataFrame:
    """The best ``k`` rows per anchor and slot over all rows.

    ``entries(ids, labels, vectors)`` gives the anchor, slot, score and row of
    everything worth keeping in some rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, step = Best(anchors * slots, k), 32
        for batch in batches:
            vectors, finite = whole_vectors(batch["embedding"])
            ids, labels = (batch[c].to_numpy()[finite] for c in ("vec_id", "label"))
            vectors, at = vectors[finite], 0
            while at < len(ids):
                # Slices grow as the limits of the cells rise, so that few entries are ever sorted.
                part = slice(at, at + step)
                anchor, slot, score, row = entries(ids[part], labels[part], vectors[part])
                best.add(anchor * slots + slot, score.astype(np.float64), ids[part][row])
                at, step = at + step, min(2 * step, 1024)
        yield pa.RecordBatch.from_pydict(
            {
                "anchor": pa.array(best.cell // slots, pa.int32()),
                "slot": pa.array(best.cell % slots, pa.int32()),
                "score": pa.array(np.clip(best.score, -(2.0**62), 2.0**62).astype(np.int64)),
                "vec_id": pa.array(best.id),
            }
        )

    own = Window.partitionBy("anchor", "slot").orderBy(F.desc("score"), "vec_id")
    return rows.mapInArrow(run, FOUND).withColumn("place", F.row_number().over(own)).where(F.col("place") <= k)


def _mine_block(rows: DataFrame, block: pa.Table, k: int, percent: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    found = block.combine_chunks()
    vectors, finite = whole_vectors(found["embedding"].combine_chunks())
    own, labels = (found[c].to_numpy()[finite] for c in ("vec_id", "label"))
    vectors, n = vectors[finite], int(finite.sum())

    def positives(ids, row_labels, row_vectors):
        parts = []
        for label in np.intersect1d(row_labels, labels):
            r, a = np.flatnonzero(row_labels == label), np.flatnonzero(labels == label)
            score = products(row_vectors[r], vectors[a])
            i, j = np.nonzero(ids[r][:, None] != own[a])
            parts.append((a[j], np.zeros(len(j), np.int64), score[i, j], r[i]))
        empty = np.zeros(0, np.int64)
        return tuple(map(np.concatenate, zip(*parts))) if parts else (empty, empty, empty, empty)

    closest = saved(_scored(rows, k, 1, n, positives))
    limits = np.full((n, k), -np.inf)
    for p in closest.select("anchor", "place", "score").toLocalIterator():
        if p.score >= 0:  # below zero a window's lower limit lies above its upper one
            limits[p.anchor, p.place - 1] = p.score
    top = limits.max(axis=1)
    lowest = np.ceil(np.where(np.isfinite(limits), limits, np.inf).min(axis=1) * percent / 100)

    def negatives(ids, row_labels, row_vectors):
        score = products(row_vectors, vectors)
        i, j = np.nonzero((score <= top) & (score >= lowest) & (row_labels[:, None] != labels))
        score = score[i, j]
        return j, (limits[j] >= score[:, None]).sum(axis=1) - 1, score, i

    by_score = F.sort_array(F.collect_list(F.struct((-F.col("score")).alias("s"), "vec_id")))
    slots = _scored(rows, k, k, n, negatives).groupBy("anchor").agg(by_score.alias("below"))
    # Slots lie below one another, so the best rows of a slot and all lower ones stand together.
    upto = F.slice(F.filter("below", lambda c: -c["s"] <= F.col("score")), 1, k)
    inside = F.filter(upto, lambda c: -100 * c["s"] >= percent * F.col("score"))
    names = rows.sparkSession.createDataFrame(list(enumerate(own.tolist())), "anchor int, anchor_id long")
    return (
        closest.withColumnRenamed("vec_id", "positive_id")
        .join(slots, "anchor")
        .join(names, "anchor")
        .select("anchor_id", "positive_id", F.col("score").alias("positive_score"), F.posexplode(inside).alias("at", "found"))
        .select(
            "anchor_id",
            "positive_id",
            (F.col("at") + 1).alias("rank"),
            F.col("found.vec_id").alias("negative_id"),
            "positive_score",
            (-F.col("found.s")).alias("negative_score"),
        )
    )


def mine(embeddings: DataFrame, is_anchor: Column, k: int = 5, percent: int = 80) -> DataFrame:
    """Hard negatives of every anchor and positive: ``anchor_id, positive_id, rank, negative_id`` and both scores.

    ``embeddings`` has ``vec_id``, ``label`` and ``embedding``.  A score is the
    inner product of two vectors whose components are ``floor(256 * x)``; higher
    scores come first, then smaller ids.  An anchor's positives are its first
    ``k`` other rows of the same label.  Each positive gets the first ``k`` rows
    of another label whose score is at least ``percent`` hundredths of its own
    and no higher.

    Rows with a NULL id, label or vector, or a component that is NULL or not
    finite, take no part.  Repeated rows count one by one, but a row with the
    anchor's id is never its positive.  Shorter vectors count as filled up
    with zeros.  Scores from 2**53 on are rounded.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    rows = embeddings.select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>")
    ).dropna()
    anchors = saved(embeddings.where(is_anchor).select(*(F.col(c).cast(t) for c, t in rows.dtypes)).dropna())
    blocks = 1 + anchors.count() // BLOCK
    numbered = anchors.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)))
    place = f"{shared_root(spark)}/hard-negatives-{uuid.uuid4().hex}"
    for b in range(blocks):
        block = numbered.where(F.col("block") == b).drop("block").toArrow()
        _mine_block(rows, block, k, percent).write.parquet(f"{place}/{b}")
    return spark.read.parquet(*(f"{place}/{b}" for b in range(blocks)))
