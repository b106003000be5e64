"""SentencePiece encoding and decoding of whole texts, token ids equal to the library's.

Merging pairs one by one looks at most symbols many times.  Here a text is
read from left to right instead: an Aho-Corasick automaton gives the pieces
that start at each character, the longest is tried first, and a piece may
follow another only if merging the two texts together gives exactly these two
pieces.  A position from which no piece leads on is marked as failed and the
last piece is taken back.  What stands before a position can be encoded in one
way only, so a failed position never needs a second try.
"""

from __future__ import annotations

import codecs
import json
import re
from array import array
from collections.abc import Callable, Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .common import by_batch

#: How the vocabulary writes a blank.
BLANK = "▁"
#: What the library writes for the unknown token.
UNKNOWN = " ⁇ "
#: Characters whose matches are looked up at a time, so that very long words need little memory.
WINDOW = 4096
#: Texts that are encoded or decoded before their results are handed on.
TEXTS = 1000


def _mark_each_byte(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("mark_each_byte", _mark_each_byte)


def merge(text: str, ranks: dict[str, int]) -> tuple[list[str], int]:
    """The pieces of a short text by merging, and where the last merge joined its two parts.

    The pair whose joined text has the lowest rank merges first, the leftmost on ties.
    """
    parts, joint = list(text), 0
    while True:
        pairs = [(ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in ranks]
        if not pairs:
            return parts, joint
        _, i = min(pairs)
        joint = len(parts[i])
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


def alphabets_of(pieces: Iterable[str]) -> list[set[str]]:
    """Groups of characters that occur together in pieces, the largest first."""
    groups: dict[str, set[str]] = {}
    for piece in pieces:
        if piece:
            joined = set(piece).union(*(groups[c] for c in piece if c in groups))
            groups.update(dict.fromkeys(joined, joined))
    return sorted({id(g): g for g in groups.values()}.values(), key=len, reverse=True)


class PieceCodec(dict):
    """Token ids per run of characters that merge with each other.

    Up to ``remember`` runs are held in each of two generations: when the
    young one is full the old one goes, so frequent words stay.
    """

    def __init__(self, spec: dict, remember: int = 150_000):
        super().__init__()
        self.remember = remember
        self.old: dict[str, bytes] = {}
        self.fitting: dict[tuple[str, str], bool] = {}
        self.ids, self.ranks = spec["ids"], spec["ranks"]
        self.bytes = spec["bytes"]
        # The two parts that each longer piece was last merged from.
        self.halves = {p: (p[:n], p[n:]) for p, n in spec["joints"].items()}
        self.longest = max(map(len, self.ranks), default=1)
        self.matches = ahocorasick.Automaton()
        for piece in self.halves or [BLANK * 2]:
            self.matches.add_word(piece, len(piece))
        self.matches.make_automaton()

        # Where no piece goes on from a letter to a blank, words never merge with each
        # other, nor do characters whose alphabets no piece mixes, such as letters and dots.
        crossing = any(BLANK in p.lstrip(BLANK) for p in self.ranks)
        alphabets = alphabets_of(self.ranks if crossing else [p.lstrip(BLANK) for p in self.ranks])
        runs = [f"[{''.join(map(re.escape, sorted(a)))}]+" for a in alphabets]
        runs = runs if crossing else [f"{BLANK}*{run}" for run in runs] + [f"{BLANK}+"]
        self.runs = re.compile("|".join([*runs, "."]), re.DOTALL).findall

    def fits(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left`` as a piece of its own.

        Both are merged again, looked at backwards: of the two parts that met
        at the border at any time, none may have joined across it before it
        joined the rest of its own piece.
        """
        ranks, halves = self.ranks, self.halves
        left_until = right_until = len(ranks)
        while True:
            across = ranks.get(left + right)
            if across is not None and across < left_until and across <= right_until:
                return False
            made_left, made_right = ranks.get(left, -1), ranks.get(right, -1)
            if made_left > made_right:
                left_until, left = made_left, halves[left][1]
            elif made_right >= 0:
                right_until, right = made_right, halves[right][0]
            else:
                return True

    def lengths(self, text: str, first: int, end: int) -> list[list[int]]:
        """Per character from ``first`` to ``end`` the lengths of the longer pieces that start there, shortest first."""
        found: list[list[int]] = [[] for _ in range(first, end)]
        for last, n in self.matches.iter(text, first, min(len(text), end + self.longest)):
            if (start := last - n + 1) < end:
                found[start - first].append(n)
        return found

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text, found from left to right with backtracking."""
        end, known = len(text), self.fitting
        if end == 1 or text in self.halves:
            return [text]  # merging a piece's own text gives the piece
        failed = bytearray(end + 1)
        first, upto, found = 0, 0, []
        taken = [""]
        last, at, below = "", 0, end + 1
        while at < end:
            if not first <= at < upto:
                first = at - at % WINDOW
                upto = min(end, first + WINDOW)
                found = self.lengths(text, first, upto)
            for n in (*reversed(found[at - first]), 1):
                if n < below and not failed[at + n]:
                    piece = text[at : at + n]
                    pair = last, piece
                    fits = known.get(pair)
                    if fits is None:
                        if len(known) >= self.remember:
                            known.clear()
                        fits = known[pair] = not last or self.fits(last, piece)
                    if fits:
                        taken.append(piece)
                        last, at, below = piece, at + n, end + 1
                        break
            else:
                failed[at] = 1
                below = len(taken.pop())
                last, at = taken[-1], at - below
        return taken[1:]

    def __missing__(self, run: str) -> bytes:
        coded = self.old.get(run)
        if coded is None:
            ids = array("i")
            for piece in self.pieces(run):
                if piece in self.ids:
                    ids.append(self.ids[piece])
                else:  # a character outside the vocabulary is written byte by byte
                    ids.extend(self.bytes[b] for b in piece.encode())
            coded = ids.tobytes()
        if len(run) <= 64:
            if len(self) >= self.remember:
                self.old = dict(self)
                self.clear()
            self[run] = coded
        return coded

    def encode(self, text: str) -> bytes:
        """Token ids of a whole text as 32-bit integers, one after another; an empty text has none."""
        return b"".join(map(self.__getitem__, self.runs(BLANK + text.replace(" ", BLANK)))) if text else b""


class PieceReader:
    """Turns token ids back into text."""

    def __init__(self, spec: dict):
        self.spelled = [s.encode() for s in spec["spelled"]]
        for b, i in enumerate(spec["bytes"]):
            self.spelled[i] = bytes([b])
        self.blank_first = {i for p, i in spec["ids"].items() if p.startswith(BLANK)}

    def decode(self, ids: list[int]) -> str:
        """The text of token ids without the blank put first; bytes that form no character are marked one by one."""
        text = b"".join(map(self.spelled.__getitem__, ids)).decode("utf-8", "mark_each_byte")
        first = next((i for i in ids if self.spelled[i]), None)
        return text[1:] if first in self.blank_first else text


@lru_cache(maxsize=1)
def codec(vocabulary: str) -> PieceCodec:
    return PieceCodec(json.loads(vocabulary))


@lru_cache(maxsize=1)
def reader(vocabulary: str) -> PieceReader:
    return PieceReader(json.loads(vocabulary))


def read_vocabulary(path: str) -> str:
    """What a SentencePiece BPE model holds, as text; its size is fixed, so it can go with the tasks.

    The model must leave texts as they are but for a blank put first, and
    write unknown characters as bytes.  Others are refused.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    tokens = range(model.get_piece_size())
    names = [model.id_to_piece(i) for i in tokens]
    of_bytes = {names[i]: i for i in tokens if model.is_byte(i)}
    probe = " ﬁ  Ａ\n "
    if model.normalize(probe) != BLANK + probe.replace(" ", BLANK) or len(of_bytes) != 256:
        raise ValueError(f"{path} rewrites texts or has no byte tokens")
    plain = [i for i in tokens if not (model.is_byte(i) or model.is_unknown(i) or model.is_control(i) or model.is_unused(i))]
    scores = sorted({model.get_score(i) for i in plain}, reverse=True)
    place = {score: r for r, score in enumerate(scores)}
    ranks = {names[i]: place[model.get_score(i)] for i in plain if len(names[i]) > 1}
    joints = {}
    for piece in ranks:
        parts, joint = merge(piece, ranks)
        if len(parts) == 1:  # other pieces can never come about
            joints[piece] = joint
    spelled = ["" if model.is_control(i) else UNKNOWN if model.is_unknown(i) else names[i].replace(BLANK, " ") for i in tokens]
    return json.dumps(
        {
            "ids": {names[i]: i for i in plain},
            "ranks": ranks,
            "joints": joints,
            "bytes": [of_bytes[f"<0x{b:02X}>"] for b in range(256)],
            "spelled": spelled,
        }
    )


def _lists(parts: list[bytes]) -> pa.Array:
    ends = np.cumsum([0, *(len(p) // 4 for p in parts)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(parts), np.int32)))


def _in_parts(run: Callable) -> Callable:
    """The same function for ``mapInArrow`` on fewer texts at a time, as ids take more room than their text."""
    return lambda batches: run(b.slice(at, TEXTS) for b in batches for at in range(0, b.num_rows, TEXTS))


def encode(documents: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id`` and ``ids``, the token ids of every text, one row per input row.

    A NULL or empty text has no ids.  Begin, end and special tokens are never
    added, and their strings inside a text are ordinary text.  ``vocabulary``
    comes from :func:`read_vocabulary`.  Other columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32()))])

    def make(batch: pa.RecordBatch) -> dict:
        one = codec(vocabulary).encode
        return {"doc_id": batch["doc_id"], "ids": _lists([one(t or "") for t in batch["text"].to_pylist()])}

    return documents.selectExpr("cast(doc_id as bigint) doc_id", "cast(text as string) text").mapInArrow(
        _in_parts(by_batch(make, schema)), "doc_id long, ids array<int>"
    )


def decode(encoded: DataFrame, vocabulary: str) -> DataFrame:
    """``doc_id``, ``ids`` and ``text``, the text that the ids stand for; NULL or no ids give an empty text."""
    schema = pa.schema([("doc_id", pa.int64()), ("ids", pa.list_(pa.int32())), ("text", pa.string())])

    def make(batch: pa.RecordBatch) -> dict:
        # One text's ids at a time: Python numbers take many times the room of the column.
        one, ids = reader(vocabulary).decode, batch["ids"].fill_null([])
        ends, numbers = ids.offsets.to_pylist(), ids.values.to_numpy()
        texts = [one(numbers[a:b].tolist()) for a, b in zip(ends, ends[1:])]
        return {"doc_id": batch["doc_id"], "ids": batch["ids"], "text": texts}

    return encoded.select("doc_id", "ids").mapInArrow(
        _in_parts(by_batch(make, schema)), "doc_id long, ids array<int>, text string"
    )
