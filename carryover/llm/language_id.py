"""Language identification by cross-parsing against labelled text.

A text is cut into phrases, each the longest string that occurs somewhere in
a language's sample.  A text in that language needs few, long phrases.  A
suffix automaton of the sample finds the phrases in one pass, and many texts
are parsed side by side, one letter at a time.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import by_batch

#: Letter classes: text end, anything but a letter, letters that no sample has; the samples' letters follow.
END, OTHER, UNSEEN, FIRST = 0, 1, 2, 3
#: Texts are parsed in stretches of so many letters; each stretch starts a new phrase, in every language alike.
STRETCH = 512


def suffix_automaton(codes: list[int]) -> list[dict[int, int]]:
    """The transitions of the smallest automaton that reads every substring; state 0 is the start."""
    moves, link, length, last = [{}], [-1], [0], 0
    for c in codes:
        new = len(moves)
        moves.append({})
        link.append(0)
        length.append(length[last] + 1)
        p = last
        while p != -1 and c not in moves[p]:
            moves[p][c] = new
            p = link[p]
        if p != -1:
            q = moves[p][c]
            if length[p] + 1 != length[q]:
                twin = len(moves)
                moves.append(dict(moves[q]))
                link.append(link[q])
                length.append(length[p] + 1)
                while p != -1 and moves[p].get(c) == q:
                    moves[p][c] = twin
                    p = link[p]
                link[q] = q = twin
            link[new] = q
        last = new
    return moves


class Parser:
    """Counts the phrases of many texts under every language at once."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [lang for lang, _ in samples]
        letters = sorted({c for _, text in samples for c in text.lower() if c.isalpha()})
        self.classes = np.full(0x110000, OTHER, np.uint8)
        for point in range(0x110000):
            if chr(point).isalpha():
                self.classes[point] = UNSEEN
        # Rare letters beyond what a byte can number stay unseen.
        for i, c in enumerate(letters[: 256 - FIRST]):
            for form in (c, c.upper()):
                if len(form) == 1:
                    self.classes[ord(form)] = FIRST + i
        self.width = FIRST + min(len(letters), 256 - FIRST)
        tables, self.roots, states = [], [], 0
        for _, text in samples:
            moves = suffix_automaton(self.coded(text).tolist())
            # Each entry holds the next state and, in its lowest bit, whether a phrase starts there.
            table = np.empty((len(moves), self.width), np.int32)
            again = [2 * (states + moves[0].get(c, 0)) + 1 for c in range(self.width)]
            table[:] = again
            for state, own in enumerate(moves[1:], 1):
                for c, to in own.items():
                    table[state, c] = 2 * (states + to)
            table[:, END] = 2 * (states + np.arange(len(moves)))
            tables.append(table)
            self.roots.append(states)
            states += len(moves)
        self.table = np.concatenate(tables).ravel() if tables else np.empty(0, np.int32)

    def coded(self, text: str) -> np.ndarray:
        return self.classes[np.frombuffer(text.encode("utf-32-le"), np.uint32)]

    def phrases(self, texts: list[np.ndarray]) -> np.ndarray:
        """Phrases by text and language."""
        stretches = np.array([-(-len(t) // STRETCH) for t in texts])
        letters = np.zeros((stretches.sum(), STRETCH), np.uint8)
        first = np.cumsum(stretches) - stretches
        flat = letters.ravel()
        for at, t in zip(first * STRETCH, texts):
            flat[at : at + len(t)] = t
        state = np.repeat(np.array(self.roots, np.int32)[:, None], len(letters), axis=1)
        found = np.zeros(state.shape, np.int32)
        for column in np.ascontiguousarray(letters.T):
            step = self.table[state * self.width + column]
            found += step & 1
            state = step >> 1
        total = np.zeros((len(texts), len(self.roots)), np.int64)
        np.add.at(total, np.repeat(np.arange(len(texts)), stretches), found.T)
        return total

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float]]:
        langs, scores = ["und"] * len(texts), [0.0] * len(texts)
        queue: list[tuple[int, np.ndarray]] = []

        def flush() -> None:
            for (i, _), counts in zip(queue, self.phrases([t for _, t in queue])):
                best, *rest = np.argsort(counts, kind="stable")
                langs[i] = self.languages[best]
                scores[i] = float(1 - counts[best] / counts[rest[0]]) if rest else 1.0
            queue.clear()

        waiting = 0
        for i, text in enumerate(texts):
            codes = self.coded(text or "")
            if self.languages and (codes >= UNSEEN).any():
                queue.append((i, codes))
                waiting += len(codes)
                if waiting > 4_000_000:
                    flush()
                    waiting = 0
        if queue:
            flush()
        return langs, scores


@lru_cache(maxsize=2)
def parser(samples: tuple[tuple[str, str], ...]) -> Parser:
    return Parser(samples)


def language_samples(labelled: DataFrame, texts: int, letters: int) -> tuple[tuple[str, str], ...]:
    """Up to ``letters`` letters from each of ``texts`` texts for each language, picked by a hash of ``doc_id``."""
    usable = labelled.where("lang is not null and text is not null and doc_id is not null")
    sizes = dict(tuple(r) for r in usable.groupBy("lang").count().collect())
    if not sizes:
        return ()
    # Twice as many texts as needed pass the hash, on average; the least hashes are taken from them.
    parts = F.create_map(*(F.lit(x) for lang, n in sizes.items() for x in (lang, min(1.0, 2 * texts / n))))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30))
    picked = usable.where(place <= parts[F.col("lang")] * (1 << 30))
    rows = picked.select("lang", place.alias("place"), "doc_id", F.substring("text", 1, letters).alias("text")).collect()
    samples: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r["place"], r["doc_id"], r["text"])):
        own = samples.setdefault(r["lang"], [])
        if len(own) < texts:
            own.append(r["text"])
    return tuple((lang, "\n".join(own)) for lang, own in sorted(samples.items()))


def identify(documents: DataFrame, held_out: Column, texts: int = 40, letters: int = 500) -> DataFrame:
    """Predict the language of every text, learning from the labelled texts that are not held out.

    Returns one row per input row: ``doc_id``, ``held_out``, ``lang_pred``
    and ``score``, the share of phrases saved against the second-best
    language.  Texts that are NULL or without a letter get ``und`` and 0, and
    so does every text if nothing is labelled; on a tie the language first in
    the alphabet wins.  At most ``texts`` texts with ``letters`` letters each
    are learnt for a language; predictions read whole texts.
    """
    rows = documents.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("text").cast("string").alias("text"),
        F.col("lang").cast("string").alias("lang"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    samples = language_samples(rows.where(~F.col("held_out")), texts, letters)
    schema = pa.schema([("doc_id", pa.int64()), ("held_out", pa.bool_()), ("lang_pred", pa.string()), ("score", pa.float64())])

    def make(batch: pa.RecordBatch) -> dict:
        langs, scores = parser(samples).predict(batch["text"].to_pylist())
        return {"doc_id": batch["doc_id"], "held_out": batch["held_out"], "lang_pred": langs, "score": scores}

    return rows.select("doc_id", "text", "held_out").mapInArrow(
        by_batch(make, schema), "doc_id long, held_out boolean, lang_pred string, score double"
    )
