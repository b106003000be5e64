"""Removal of long passages that repeat across documents, wherever they stand in a text.

A paragraph here is any run of 50 words, so a passage is found even in the
middle of unrelated text.  Every run is represented by its least five-word
shingle (a MinHash of one value over a sliding run, about two for each 50
words).  Two texts that share a run share its least shingle; runs that meet
there are compared block by block, and count as the same passage from a
Jaccard similarity of 0.8.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.components import components
from ..workspace import saved
from .common import by_batch, utf8

RUN = 50
SHINGLE = 5
#: Words on either side of the shared shingle that a run around it can reach.
SIDE = RUN - SHINGLE
WIDTH = 2 * SIDE + SHINGLE
#: Shingles two runs must share: 41 of 51 different ones are a Jaccard similarity of 0.80, 40 of 52 are 0.77.
ENOUGH = 41
#: Distinct surroundings of a key that are compared in one go; more are dealt out in pairs of blocks.
BLOCK = 4096
#: From this many surroundings on, a key is compared on its own, one earlier row against all later ones at a time.
LARGE = 512
#: Weights that make one hash of the words around a shingle.
POWERS = np.cumprod(np.full(WIDTH, 0x9E3779B97F4A7C15, np.uint64))
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbours, by doubling the width covered."""
    covered = 1
    while 2 * covered <= width:
        values = np.minimum(values[:-covered], values[covered:])
        covered *= 2
    rest = width - covered
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def hashed(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of a text and of its shingles."""
    words = text.lower().split()
    h = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    count = max(len(words) - SHINGLE + 1, 0)
    shingles = np.zeros(count, np.uint64)
    for k in range(SHINGLE):
        shingles = shingles * np.uint64(0x9E3779B97F4A7C15) + h[k : k + count]
    shingles ^= shingles >> np.uint64(29)
    shingles *= np.uint64(0xBF58476D1CE4E5B9)
    return h, shingles ^ (shingles >> np.uint64(32))


def keys_at(shingles: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The keys of shingles; one more word on either side makes chance meetings in common phrases rarer."""
    before, after = np.maximum(at - 1, 0), np.minimum(at + 1, len(shingles) - 1)
    return (shingles[before] * np.uint64(31) + shingles[after]).view(np.int64)


def around(h: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The word hashes from ``SIDE`` words before each shingle to as many after it, 0 outside the text."""
    padded = np.concatenate([np.zeros(SIDE, np.uint64), h, np.zeros(SIDE, np.uint64)])
    return np.lib.stride_tricks.sliding_window_view(padded, WIDTH)[at]


def marks(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray] | None:
    """Keys, word positions, surroundings (as one hash) and text length for the shingles that stand for the runs."""
    h, shingles = hashed(text)
    if len(h) < RUN:
        return None
    low = np.uint64(0xFFFFFFFF)
    ranked = (shingles & ~low) | np.arange(len(shingles), dtype=np.uint64)
    at = (np.unique(sliding_min(ranked, RUN - SHINGLE + 1)) & low).astype(np.int64)
    near = around(h, at) @ POWERS
    return keys_at(shingles, at), at, (near ^ (near >> np.uint64(31))).view(np.int64), np.full(len(at), len(h))


def marked(documents: DataFrame) -> DataFrame:
    """One row for each shingle that stands for a run: ``key, doc_id, at, near, words``."""
    schema = pa.schema(
        [("key", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32()), ("near", pa.int64()), ("words", pa.int32())]
    )

    def make(batch: pa.RecordBatch) -> dict:
        ids, found = [], []
        for doc, text in zip(batch["doc_id"].to_pylist(), utf8(batch["text"])):
            if (m := marks(text)) is not None:
                found.append(m)
                ids.append(np.full(len(m[0]), doc))
        if not found:
            return {f.name: [] for f in schema}
        keys, at, near, words = (np.concatenate(x) for x in zip(*found))
        return {"key": keys, "doc_id": np.concatenate(ids), "at": at.astype(np.int32), "near": near, "words": words.astype(np.int32)}

    return documents.where("doc_id is not null and text is not null").select("doc_id", "text").mapInArrow(
        by_batch(make, schema), "key long, doc_id long, at int, near long, words int"
    )


def same_passage(own: np.ndarray, other: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which rows hold the same passage, and its first word and the word after it in ``own``.

    Each row has the words around a shared shingle.  Of the runs of 50 words
    that contain it, those at the same place are compared by the shingles
    they share.  With so few different ones, words inserted or deleted move
    a shared shingle by one place at most.
    """
    def shingled(words: np.ndarray) -> np.ndarray:
        count = words.shape[1] - SHINGLE + 1
        out, inside = np.zeros((len(words), count), np.uint64), np.ones((len(words), count), bool)
        for k in range(SHINGLE):
            part = words[:, k : k + count]
            out = out * np.uint64(0x9E3779B97F4A7C15) + part
            inside &= part != 0
        return np.where(inside, out | np.uint64(1), 0)

    a, b = shingled(own), np.pad(shingled(other), ((0, 0), (1, 1)))
    earlier, level, later = ((a == b[:, s : s + a.shape[1]]) & (a != 0) for s in range(3))
    equal = earlier | level | later
    width = RUN - SHINGLE + 1
    sums = np.cumsum(np.pad(equal, ((0, 0), (1, 0))), axis=1, dtype=np.int16)
    shared = sums[:, width:] - sums[:, :-width]
    # A shingle moved across the edge of the other run isn't in it.
    shared -= (earlier & ~level & ~later)[:, : 1 - width]
    shared -= (later & ~level & ~earlier)[:, width - 1 :]
    good = shared >= ENOUGH
    place = np.arange(equal.shape[1])
    first = np.argmax(good, axis=1)[:, None]
    last = (good.shape[1] - 1 - np.argmax(good[:, ::-1], axis=1) + width - 1)[:, None]
    covered = equal & (place >= first) & (place <= last)
    return good.any(axis=1), np.argmax(covered, axis=1), WIDTH - np.argmax(covered[:, ::-1], axis=1)


def may_share_run(own: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether rows have enough equal shingles within a run to be worth a close look.

    Shingles stand in columns, one row of the array for each place, so that
    many rows are counted at once; ``other`` has one more place on either side.
    """
    equal = (own == other[:-2]) | (own == other[1:-1]) | (own == other[2:])
    equal &= own != 0
    # The sums over a run, put together from those over 1, 2, 4 ... places.
    width, covered, at, shared = RUN - SHINGLE + 1, 1, 0, 0
    runs, sums = len(own) - width + 1, equal.view(np.uint8)
    while covered <= width:
        if width & covered:
            shared = shared + sums[at : at + runs]
            at += covered
        if 2 * covered <= width:
            sums = sums[:-covered] + sums[covered:]
        covered *= 2
    return shared.max(axis=0) >= ENOUGH


def compared_large(doc: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """The same as :func:`compared` for a single large group.

    Most rows of such a group agree near the shared shingle without sharing a
    whole run, so equal shingles are counted before any close look.
    """
    n, pad, places = len(doc), SHINGLE + 1, WIDTH - SHINGLE + 1
    wide = np.pad(words, ((0, 0), (pad, pad + 1))).astype(np.int64)
    pairs = (wide[:, :-1] << 16) | wide[:, 1:]
    shingles, inside = np.zeros((places + 2, n), np.uint32), np.ones((places, n), bool)
    for k in range(SHINGLE):
        part = words[:, k : k + places].T
        shingles[1:-1] = shingles[1:-1] * np.uint32(0x9E3779B1) + part
        inside &= part != 0
    shingles[1:-1] = np.where(inside, shingles[1:-1] | np.uint32(1), 0)
    first, end = np.full(n, SIDE), np.full(n, SIDE + SHINGLE)
    spots, values = np.zeros((4, n), np.int64), np.zeros((4, n), np.int64)

    def look(rows: np.ndarray) -> None:
        at = np.stack((end[rows], end[rows] + 3, first[rows] - 2, first[rows] - 5)) + pad
        value = pairs[rows, at]
        spots[:, rows], values[:, rows] = at - 1, np.where(value, value, -1)

    look(np.arange(n))
    out = []
    for t, start in enumerate(np.searchsorted(doc, doc, side="right")):
        at, value = spots[:, start:], values[:, start:]
        near = pairs[t].take(at) == value
        near |= pairs[t, 1:].take(at) == value
        near |= pairs[t, 2:].take(at) == value
        rows = np.flatnonzero(near.any(axis=0)) + start
        if len(rows):
            rows = rows[may_share_run(shingles[1:-1].take(rows, axis=1), shingles[:, t, None])]
        if not len(rows):
            continue
        same, a, b = same_passage(words[rows], words[t : t + 1])
        same &= (a < first[rows]) | (b > end[rows])
        rows, a, b = rows[same], a[same], b[same]
        first[rows], end[rows] = np.minimum(first[rows], a), np.maximum(end[rows], b)
        look(rows)
        out.append((rows, a, b, np.full(len(rows), t)))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 4


def compared(group: np.ndarray, doc: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hold every row against all rows of its group from earlier documents.

    Rows are sorted by group and document.  Returns the row, its first equal
    word, the word after the last, and the earlier row.  What a row shares
    always contains the middle shingle, so it is one stretch, and only an
    earlier row that can make it longer by a shingle is looked at closely:
    with one difference in a run, one of the next two pairs of words agrees.
    """
    n, pad = len(doc), SHINGLE + 1
    wide = np.pad(words, ((0, 0), (pad, pad + 1))).astype(np.uint32)
    pairs = (wide[:, :-1] << np.uint32(16)) | wide[:, 1:]
    width = pairs.shape[1]
    pairs = pairs.ravel()
    new = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    start = np.repeat(new, np.diff(np.r_[new, n]))
    number = np.arange(n) - start
    order = np.argsort(-number, kind="stable")
    left = n - np.cumsum(np.bincount(number))
    first, end = np.full(n, SIDE), np.full(n, SIDE + SHINGLE)
    # Where the next two pairs of words stand on either side, and what they are.
    spots, values = np.zeros((4, n), np.int64), np.zeros((4, n), np.uint32)

    def look(rows: np.ndarray) -> None:
        for k, at in enumerate((end[rows], end[rows] + 3, first[rows] - 2, first[rows] - 5)):
            spots[k, rows] = at + pad
            values[k, rows] = pairs[rows * width + at + pad]

    look(np.arange(n))
    out = []
    for t, count in enumerate(left[:-1]):
        rows = order[:count]
        other = start[rows] + t
        near = np.zeros(count, bool)
        for k in range(4):
            value, at = values[k, rows], other * width + spots[k, rows]
            found = (pairs[at - 1] == value) | (pairs[at] == value) | (pairs[at + 1] == value)
            near |= found & (value != 0)
        near &= doc[other] < doc[rows]
        rows, other = rows[near], other[near]
        if not len(rows):
            continue
        same, a, b = same_passage(words[rows], words[other])
        same &= (a < first[rows]) | (b > end[rows])
        rows, other, a, b = rows[same], other[same], a[same], b[same]
        first[rows], end[rows] = np.minimum(first[rows], a), np.maximum(end[rows], b)
        look(rows)
        out.append((rows, a, b, other))
    return tuple(np.concatenate(x) for x in zip(*out)) if out else (np.zeros(0, np.int64),) * 4


def surroundings(documents: DataFrame, chosen: DataFrame) -> DataFrame:
    """The words around chosen shingles (``key, doc_id, at``), as two bytes each."""
    spots = chosen.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_list(F.struct("key", "at")).alias("spots"))
    schema = pa.schema([("key", pa.int64()), ("doc_id", pa.int64()), ("at", pa.int32()), ("around", pa.binary())])

    def make(batch: pa.RecordBatch) -> dict:
        out = {f.name: [] for f in schema}
        lists = batch["spots"]
        bounds, flat = lists.offsets.to_numpy(), lists.values
        keys, places = flat.field("key").to_numpy(), flat.field("at").to_numpy()
        for i, (doc, text) in enumerate(zip(batch["doc_id"].to_pylist(), utf8(batch["text"]))):
            h, shingles = hashed(text)
            key, at = keys[bounds[i] : bounds[i + 1]], places[bounds[i] : bounds[i + 1]]
            # Another text may have the same doc_id.
            key, at = key[at < len(shingles)], at[at < len(shingles)]
            if len(at):
                own = keys_at(shingles, at) == key
                key, at = key[own], at[own]
            if len(at):
                words = around(h, at)
                short = np.where(words != 0, np.maximum(words >> np.uint64(48), 1), 0).astype(np.uint16)
                out["key"].extend(key.tolist())
                out["doc_id"].extend([doc] * len(at))
                out["at"].extend(at.tolist())
                out["around"].extend(row.tobytes() for row in short)
        return out

    texts = documents.where("text is not null").select("doc_id", "text")
    return texts.join(spots, F.col("doc_id") == F.col("_id")).select("doc_id", "text", "spots").mapInArrow(
        by_batch(make, schema), "key long, doc_id long, at int, around binary"
    )


def compared_by_size(group: np.ndarray, doc: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, ...]:
    """:func:`compared` for all small groups together, and for each large one on its own."""
    starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
    sizes = np.diff(np.r_[starts, len(group)])
    small = np.flatnonzero(np.repeat(sizes < LARGE, sizes))
    parts = []
    if len(small):
        row, first, end, other = compared(group[small], doc[small], words[small])
        parts.append((small[row], first, end, small[other]))
    for start, size in zip(starts[sizes >= LARGE], sizes[sizes >= LARGE]):
        row, first, end, other = compared_large(doc[start : start + size], words[start : start + size])
        parts.append((row + start, first, end, other + start))
    return tuple(np.concatenate(x) for x in zip(*parts))


def repeats(documents: DataFrame) -> DataFrame:
    """Passages that an earlier document holds too: ``doc_id, first_word, end_word, earlier_id``.

    Shingles with the same surroundings are copies of the first of them.
    The first ones of a key are compared with each other; a key with many is
    dealt out, so that every two of its blocks meet in some task.
    ``documents`` is read again for each step, which costs less than keeping
    all marks.
    """
    rows = marked(documents)
    shared = saved(
        rows.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select(F.col("key").alias("_key"))
    )
    met = saved(rows.join(shared, F.col("key") == F.col("_key")).drop("_key"))
    firsts = saved(met.groupBy("key", "near").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.max("doc_id").alias("last_id")))
    copied = firsts.where("first.doc_id < last_id").select(
        F.col("key").alias("_key"), F.col("near").alias("_near"), F.col("first.doc_id").alias("earlier_id")
    )
    copies = met.join(copied, (F.col("key") == F.col("_key")) & (F.col("near") == F.col("_near"))).where("doc_id > earlier_id").select(
        "doc_id",
        F.greatest(F.col("at") - SIDE, F.lit(0)).alias("first_word"),
        F.least(F.col("at") + SHINGLE + SIDE, F.col("words")).alias("end_word"),
        "earlier_id",
    )

    sizes = firsts.groupBy(F.col("key").alias("_key")).count().where("count > 1")
    several = saved(
        firsts.join(sizes, F.col("key") == F.col("_key")).select("key", "first.*", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    )
    counts = several.where("blocks > 1").select(F.col("key").alias("_key"), "blocks").distinct()
    own = F.pmod(F.xxhash64("doc_id", "at"), F.col("blocks")).cast("int")
    dealt = (
        surroundings(documents, several.select("key", "doc_id", "at"))
        .join(F.broadcast(counts), F.col("key") == F.col("_key"), "left")
        .withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("key", F.least("own", "other").alias("a"), F.greatest("own", "other").alias("b"), "doc_id", "at", "around")
        .repartition("key", "a", "b")
        .sortWithinPartitions("key", "a", "b", "doc_id", "at")
    )
    schema = pa.schema([("doc_id", pa.int64()), ("first_word", pa.int32()), ("end_word", pa.int32()), ("earlier_id", pa.int64())])

    def compare(table: pa.Table, changes: np.ndarray) -> pa.RecordBatch:
        doc, at = table["doc_id"].to_numpy(), table["at"].to_numpy()
        words = np.frombuffer(b"".join(table["around"].to_pylist()), np.uint16).reshape(-1, WIDTH)
        row, first, end, other = compared_by_size(np.cumsum(changes), doc, words)
        start = at[row] - SIDE
        columns = doc[row], (start + first).astype(np.int32), (start + end).astype(np.int32), doc[other]
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = table if held is None else pa.concat_tables([held, table])
            if not len(table):
                continue
            ids = np.column_stack([table[c].to_numpy() for c in ("key", "a", "b")])
            changes = np.r_[True, (ids[1:] != ids[:-1]).any(axis=1)]
            # The last group may go on in the next batch.
            whole = int(np.flatnonzero(changes)[-1])
            if whole:
                yield compare(table.slice(0, whole), changes[:whole])
            held = table.slice(whole)
        if held is not None and len(held):
            yield compare(held, np.arange(len(held)) == 0)

    return copies.unionByName(dealt.mapInArrow(make, "doc_id long, first_word int, end_word int, earlier_id long"))


def merged(spans: list[tuple[int, int]], words: int) -> list[tuple[int, int]]:
    """Overlapping and touching spans as one, in order.

    Shingles are compared whole, so up to four words at the end of a passage
    may not be seen as part of it.  If less than a shingle would be left of the
    whole text, it is taken for a copy and goes entirely.
    """
    out: list[tuple[int, int]] = []
    for first, end in sorted(spans):
        if out and first <= out[-1][1]:
            out[-1] = (out[-1][0], max(out[-1][1], end))
        else:
            out.append((first, end))
    return [(0, words)] if words - sum(end - first for first, end in out) < SHINGLE else out


def without(text: bytes, starts: list[int], spans: list[tuple[int, int]]) -> bytes:
    """The text without the words of the given spans and the white space after them."""
    kept, at = [], 0
    for first, end in spans:
        kept.append(text[at : starts[first]])
        at = starts[end]
    kept.append(text[at:])
    return b"".join(kept)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """Remove every passage of about 50 words or more that an earlier document holds too.

    Returns one row per input row: ``row`` (the input row), ``text`` (what
    remains; NULL stays NULL), ``removed`` (spans of word numbers, each with
    its first word and the word after it), ``n_removed`` (words) and
    ``component_id``, the least ``doc_id`` among the documents that removed
    passages connect, NULL for a document that shares none.

    Documents are ordered by ``doc_id``; the first that holds a passage keeps
    it.  Up to four words at either end of a removed passage can stay; a text
    of which fewer than five words would be left becomes empty.  Texts
    under 50 words, passages that repeat only within one document and rows
    without ``doc_id`` stay as they are.
    """
    source = documents.select(
        F.struct("*").alias("row"), F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")
    )
    found = saved(repeats(source))
    led = components(found.select("doc_id", "earlier_id"))
    classes = led.unionByName(led.select(F.col("component").alias("node"), "component").distinct())
    spans = found.groupBy("doc_id").agg(F.collect_set(F.struct("first_word", "end_word")).alias("spans"))
    cuts = saved(
        classes.join(spans, classes["node"] == spans["doc_id"], "left").select(
            F.col("node").alias("_id"), F.col("component").alias("component_id"), "spans"
        )
    )
    joined = source.join(cuts, F.col("doc_id") == F.col("_id"), "left").select("row", "component_id", "text", "spans")

    span = "array<struct<first_word: int, end_word: int>>"

    def cut(batches):
        for batch in batches:
            texts, removed = batch["text"].cast(pa.binary()).to_pylist(), []
            for i, spans in enumerate(batch["spans"].to_pylist()):
                own = []
                if spans and texts[i]:
                    starts = [m.start() for m in WORD.finditer(texts[i])] + [len(texts[i])]
                    own = merged([(s["first_word"], s["end_word"]) for s in spans], len(starts) - 1)
                    texts[i] = without(texts[i], starts, own)
                removed.append([{"first_word": a, "end_word": b} for a, b in own])
            kind = pa.list_(pa.struct([("first_word", pa.int32()), ("end_word", pa.int32())]))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["row"],
                    batch["component_id"],
                    pa.array(texts, pa.binary()).cast(pa.string()),
                    pa.array(removed, kind),
                    pa.array([sum(s["end_word"] - s["first_word"] for s in r) for r in removed], pa.int64()),
                ],
                ["row", "component_id", "text", "removed", "n_removed"],
            )

    kind = joined.schema["row"].dataType.simpleString()
    return joined.mapInArrow(cut, f"row {kind}, component_id long, text string, removed {span}, n_removed long")
