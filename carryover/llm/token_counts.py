"""Token counts under a byte-level BPE vocabulary, without making token ids."""

from __future__ import annotations

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .common import by_batch, utf8

#: How byte-level vocabularies cut a text before merging.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte, mapped back to the byte.

    Printable Latin-1 letters stand for themselves; the other bytes take the
    letters from code point 256 on, in order.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PairMerger(dict):
    """Tokens per piece of text; counts that were asked for are remembered, up to a bound."""

    def __init__(self, merges: list[tuple[str, str]], specials: list[str], remember: int = 400_000):
        super().__init__()
        symbols = dict(byte_letters())
        self.pairs: dict[tuple[int, int], tuple[int, int]] = {}
        for rank, (left, right) in enumerate(merges):
            merged = symbols.setdefault(left + right, 256 + rank)
            self.pairs[symbols[left], symbols[right]] = (rank, merged)
        self.remember = remember
        self.pieces = regex.compile(PIECES).findall
        self.specials = regex.compile("|".join(map(regex.escape, sorted(specials, key=len, reverse=True)))) if specials else None

    def __missing__(self, piece: str) -> int:
        if len(self) >= self.remember:
            self.clear()
        self[piece] = n = self.merge(piece.encode())
        return n

    def merge(self, symbols: bytes) -> int:
        """Initial symbols less merges: the adjacent pair of lowest rank merges first, leftmost on ties."""
        ids, end, pairs = list(symbols), len(symbols), self.pairs
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        heap = [(pairs[p][0], i) for i, p in enumerate(zip(ids, ids[1:])) if p in pairs]
        heapify(heap)
        merges = 0
        while heap:
            rank, i = heappop(heap)
            j = after[i]
            found = pairs.get((ids[i], ids[j])) if j < end else None
            if found is None or found[0] != rank:
                continue  # one of the two has merged with another symbol since
            ids[i], ids[j] = found[1], -1
            after[i] = k = after[j]
            merges += 1
            if k < end:
                before[k] = i
                if (new := pairs.get((ids[i], ids[k]))) is not None:
                    heappush(heap, (new[0], i))
            if (h := before[i]) >= 0 and (new := pairs.get((ids[h], ids[i]))) is not None:
                heappush(heap, (new[0], h))
        return end - merges

    def count(self, text: str) -> int:
        """Tokens of a whole text; a special token's string inside it is one token."""
        if self.specials is None or not self.specials.search(text):
            return sum(map(self.__getitem__, self.pieces(text)))
        parts = self.specials.split(text)
        return len(parts) - 1 + sum(self[p] for part in parts for p in self.pieces(part))


@lru_cache(maxsize=2)
def merger(vocabulary: str) -> PairMerger:
    spec = json.loads(vocabulary)
    merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["merges"]]
    return PairMerger(merges, spec["specials"])


def read_vocabulary(path: str) -> str:
    """The merges and special tokens of a ``tokenizers`` file; its size is fixed, so it can go with the tasks."""
    with open(path, encoding="utf-8") as f:
        spec = json.load(f)
    return json.dumps({"merges": spec["model"]["merges"], "specials": [t["content"] for t in spec["added_tokens"]]})


def count_tokens(documents: DataFrame, vocabulary_path: str, limit: int = 512) -> DataFrame:
    """Count the tokens of every text under a byte-level BPE vocabulary.

    Returns ``doc_id, n_bytes, n_tokens, over_limit`` (more than ``limit``
    tokens), one row per input row.  A NULL text counts as empty: no bytes,
    no tokens.  Other columns of ``documents`` are ignored.
    """
    vocabulary = read_vocabulary(vocabulary_path)
    schema = pa.schema(
        [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_tokens", pa.int64()), ("over_limit", pa.bool_())]
    )

    def make(batch: pa.RecordBatch) -> dict:
        texts, count = utf8(batch["text"]), merger(vocabulary).count
        tokens = [count(t.decode()) for t in texts]
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": [len(t) for t in texts],
            "n_tokens": tokens,
            "over_limit": [n > limit for n in tokens],
        }

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(
        by_batch(make, schema), "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
    )
