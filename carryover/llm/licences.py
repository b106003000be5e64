"""Licence notices inside documents, found by MinHash over overlapping windows."""

from __future__ import annotations

import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from .common import by_batch, utf8

#: Notices that licences ask for, with the licence's SPDX name where it has one.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0"),
    (
        "Apache-2.0",
        'you may not use this file except in compliance with the License. You may obtain a copy of the License at '
        "http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in writing, software "
        'distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, '
        "either express or implied.",
    ),
    ("MIT", "Released under the MIT License"),
    ("MIT", "Licensed under the MIT License"),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
        "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby "
        "granted, provided that the above copyright notice and this permission notice appear in all copies",
    ),
    ("GPL", "licensed under the GNU General Public License"),
    (
        "GPL",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
        "Public License as published by the Free Software Foundation",
    ),
    ("LGPL", "under the terms of the GNU Lesser General Public License"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("CC-BY-4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC-BY-4.0", "Licensed under CC BY 4.0"),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0"),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0"),
    ("Unlicense", "This is free and unencumbered software released into the public domain"),
    ("all-rights-reserved", "All rights reserved"),
]

SHINGLE = 5
#: Letters, digits and anything beyond ASCII; a notice matches whatever its punctuation.
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")


def shingles(text: bytes, size: int) -> np.ndarray:
    """A 32-bit hash for every run of ``size`` words."""
    return of_words(word_hashes(text), size)


def word_hashes(text: bytes) -> np.ndarray:
    words = WORD.findall(text.lower())
    return np.fromiter(map(xxhash.xxh32_intdigest, words), np.uint32, len(words))


def of_words(hashes: np.ndarray, size: int) -> np.ndarray:
    n = max(0, len(hashes) - size + 1)
    out = np.zeros(n, np.uint32)
    for k in range(size):
        out = out * np.uint32(0x9E3779B1) + hashes[k : k + n]
        out ^= out >> np.uint32(15)
    return out


class NoticeIndex:
    """Finds the notices that a batch of texts contains.

    Windows are twice as long as a notice and start at every notice length,
    so each occurrence lies whole in some window.  A notice of which the
    given share is left then has a Jaccard similarity of at least
    ``share / (3 - share)`` to the window; each band holds one MinHash, and
    there are enough bands to miss such a window less often than ``miss``.
    """

    def __init__(self, notices: list[tuple[str, str]], share: float, miss: float):
        self.share = share
        similar = share / (3 - share)
        bands = int(np.ceil(np.log(miss) / np.log(1 - similar)))
        self.mixers = (np.random.default_rng(7).integers(0, 1 << 31, bands, np.uint32) << np.uint32(1)) | np.uint32(1)
        self.names = [name for name, _ in notices]
        self.sets: list[set[int]] = []
        #: Notices by the words of their shingles and by their length.
        self.kinds: dict[int, dict[int, list[int]]] = defaultdict(lambda: defaultdict(list))
        for i, (_, text) in enumerate(notices):
            size = min(SHINGLE, len(word_hashes(text.encode())))
            own = shingles(text.encode(), size)
            self.sets.append(set(own.tolist()))
            self.kinds[size][len(own)].append(i)

    def least(self, values: np.ndarray, mixer: np.uint32) -> np.ndarray:
        mixed = values * mixer
        return (mixed ^ (mixed >> np.uint32(16))) * np.uint32(0x85EBCA6B)

    def find(self, texts: list[bytes]) -> list[dict[str, tuple[float, int]]]:
        """For each text the share found of each licence's notice, and the word where its window starts."""
        found: list[dict[str, tuple[float, int]]] = [{} for _ in texts]
        words = [word_hashes(t) for t in texts]
        for size, by_length in self.kinds.items():
            own = [of_words(w, size) for w in words]
            docs = np.array([i for i, s in enumerate(own) if len(s)], np.int64)
            if not len(docs):
                continue
            values = np.concatenate([own[i] for i in docs])
            sizes = np.array([len(own[i]) for i in docs])
            begins = np.cumsum(sizes) - sizes
            candidates: set[tuple[int, int, int]] = set()
            cuts = {}
            for length in by_length:
                blocks = -(-sizes // length)
                of = np.repeat(np.arange(len(docs)), blocks)
                nth = np.arange(len(of)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
                cuts[length] = (begins[of] + nth * length, of, nth)
            for mixer in self.mixers:
                hashed = self.least(values, mixer)
                for length, notices in by_length.items():
                    starts, of, nth = cuts[length]
                    least = np.minimum.reduceat(hashed, starts)
                    # A block and the next one of the same text are a window.
                    follows = np.append(of[1:] == of[:-1], False)
                    least = np.where(follows, np.minimum(least, np.roll(least, -1)), least)
                    for i in notices:
                        key = self.least(np.fromiter(self.sets[i], np.uint32), mixer).min()
                        candidates.update((int(of[w]), int(nth[w]) * length, i) for w in np.flatnonzero(least == key))
            for doc, at, i in candidates:
                length = len(self.sets[i])
                window = own[docs[doc]][at : at + 2 * max(length, 1)]
                held = len(self.sets[i].intersection(window.tolist())) / length
                best = found[docs[doc]].get(self.names[i], (0.0, 0))
                if held >= self.share and (-held, at) < (-best[0], best[1]):
                    found[docs[doc]][self.names[i]] = (held, at)
        return found


def scan(
    documents: DataFrame, notices: list[tuple[str, str]] = NOTICES, share: float = 0.8, miss: float = 1e-4
) -> DataFrame:
    """Find the licence notices that each text contains.

    MinHash bands over overlapping windows of the whole text pick the notices
    to look at; each is then confirmed by the exact share of its word
    shingles that the window holds, ``share`` at least.  ``miss`` bounds the
    chance that the bands overlook a notice.

    Returns one row per input row: ``doc_id`` and ``licences``, an array of
    ``licence, share, near_word`` sorted by name and empty if none is found.
    NULL counts as empty text.  Notices of fewer than five words are one
    shingle.  Columns other than ``doc_id, text`` are ignored.
    """
    kind = pa.list_(pa.struct([("licence", pa.string()), ("share", pa.float64()), ("near_word", pa.int32())]))
    schema = pa.schema([("doc_id", pa.int64()), ("licences", kind)])
    index = NoticeIndex(notices, share, miss)
    index.kinds = {size: dict(own) for size, own in index.kinds.items()}

    def make(batch: pa.RecordBatch) -> dict:
        texts, rows = utf8(batch["text"]), []
        for i in range(0, len(texts), 1000):
            for found in index.find(texts[i : i + 1000]):
                rows.append([{"licence": n, "share": s, "near_word": at} for n, (s, at) in sorted(found.items())])
        return {"doc_id": batch["doc_id"], "licences": rows}

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(
        by_batch(make, schema), "doc_id long, licences array<struct<licence: string, share: double, near_word: int>>"
    )
