"""Repair of chat conversations with the fewest edits, in one pass over sorted turns.

A sound conversation is empty, or has an optional system turn followed by
pairs of a user's and an assistant's turn.  A turn can be kept, given another
role or deleted, and empty turns can be inserted; the cheapest edits win, and
of equally cheap ones the first in the alphabet.

The search remembers the best edits that lead to each state of a
conversation.  They form a tree of steps that point back to the step before,
and as soon as all of them share a step, everything up to it is final and
leaves memory.  So a conversation of any length streams through its task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from .common import SPACE

KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a truncated turn costs unless it is deleted.
TRUNCATED = 3
#: Initials of the roles that may come next, and the state each leads to.
NEXT = {"start": {"s": "system", "u": "asked"}, "system": {"u": "asked"}, "asked": {"a": "answered"}, "answered": {"u": "asked"}}
WHOLE = ("start", "answered")
ROLE = {"u": "user", "a": "assistant"}
#: A state this much dearer than the best one can't win any more: from any state a system
#: turn can be deleted and a pair of turns inserted to go on as from any other.
HOPELESS = COST[DELETE] + 2 * COST[INSERT]

EDITS = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("place", pa.int64()),
        ("edit", pa.string()),
        ("turn", pa.int64()),
        ("fault", pa.string()),
        ("illegal", pa.bool_()),
        ("role", pa.string()),
        ("text", pa.string()),
    ]
)
REPORT = pa.schema(
    [
        ("conv_id", pa.int64()),
        *((c, pa.int64()) for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")),
        ("audit", pa.string()),
        ("repaired_sha256", pa.string()),
    ]
)


class Turn(NamedTuple):
    conv_id: int
    turn: int | None
    role: str
    text: str
    fault: str | None


class Step:
    """One edit of a conversation, pointing back to the edit before it."""

    __slots__ = ("before", "edit", "role", "turn", "users")

    def __init__(self, before: Step | None, edit: str, role: str | None, turn: Turn | None):
        self.before, self.edit, self.role, self.turn, self.users = before, edit, role, turn, 0
        if before is not None:
            before.users += 1


class Path(NamedTuple):
    """The best edits that lead to a state; ``order`` is their place in the alphabet among all paths."""

    cost: int
    order: int
    last: Step


def _inserted(state: str) -> Iterator[tuple[str, str]]:
    """The states that up to two inserted turns lead to, with their roles' initials."""
    roles = ""
    yield state, roles
    for _ in range(2):
        role = "a" if "a" in NEXT[state] else "u"
        state, roles = NEXT[state][role], roles + role
        yield state, roles


@lru_cache(maxsize=None)
def _moves(state: str, initial: str, deleted: bool, truncated: bool) -> list[tuple[str, int, str, str]]:
    """Ways over one turn: the next state, the cost, the edits' initials and the roles' initials."""
    moves = []
    for between, roles in _inserted(state):
        cost, edits = COST[INSERT] * len(roles), INSERT * len(roles)
        moves.append((between, cost + COST[DELETE], edits + DELETE, roles + " "))
        if not deleted:
            extra = TRUNCATED if truncated else 0
            for role, after in NEXT[between].items():
                if role == initial:
                    moves.append((after, cost + COST[KEEP] + extra, edits + KEEP, roles + role))
                elif role in ROLE:
                    moves.append((after, cost + COST[REROLE] + extra, edits + REROLE, roles + role))
    return moves


def _extend(step: Step, edits: str, roles: str, turn: Turn | None) -> Step:
    for edit, role in zip(edits, roles):
        name = turn.role if edit == KEEP else ROLE.get(role)
        step = Step(step, edit, name, None if edit == INSERT else turn)
    return step


def _release(step: Step | None) -> None:
    """Forget the steps that only a path given up led through."""
    while step is not None and step.users == 0:
        step, gone = step.before, step
        gone.before = None
        if step is not None:
            step.users -= 1


def _settled(root: Step, last: Step) -> tuple[list[Step], Step]:
    """The steps after ``root`` that all paths share, and the last of these as the new root."""
    chain = []
    while last is not root:
        chain.append(last)
        last = last.before
    shared = []
    # A path that ends at a step uses it like a step that follows, so two users mean a fork.
    while chain and root.users == 1:
        root = chain.pop()
        root.before = None
        shared.append(root)
    return shared, root


def repaired(turns: Iterable[Turn]) -> Iterator[Step]:
    """The cheapest edits that make one conversation sound, each as soon as it is certain."""
    root = Step(None, "", None, None)
    root.users = 1
    paths = {"start": Path(0, 0, root)}
    for turn in turns:
        found: dict[str, tuple] = {}
        deleted = turn.fault in ("blank", "duplicate")
        for state, path in paths.items():
            for after, cost, edits, roles in _moves(state, turn.role[:1], deleted, turn.fault == "truncated"):
                # All paths end with the same turn, so none is the beginning of another
                # and their order decides before what follows does.
                way = path.cost + cost, path.order, edits, roles, path.last
                if after not in found or way[:3] < found[after][:3]:
                    found[after] = way
        least = min(way[0] for way in found.values())
        kept = sorted((way[1:3], state) for state, way in found.items() if way[0] <= least + HOPELESS)
        new = {}
        for order, (_, state) in enumerate(kept):
            cost, _, edits, roles, last = found[state]
            new[state] = Path(cost, order, _extend(last, edits, roles, turn))
            new[state].last.users += 1
        for path in paths.values():
            path.last.users -= 1
            _release(path.last)
        paths = new
        shared, root = _settled(root, next(iter(paths.values())).last)
        yield from shared
    ends = [
        (path.cost + COST[INSERT] * len(roles), path.order, INSERT * len(roles), roles, path.last)
        for state, path in paths.items()
        for after, roles in _inserted(state)
        if after in WHOLE
    ]
    _, _, edits, roles, last = min(ends, key=itemgetter(0, 1, 2))
    last, rest = _extend(last, edits, roles, None), []
    while last is not root:
        rest.append(last)
        last = last.before
    yield from reversed(rest)


def _turns(batches: Iterable[pa.RecordBatch]) -> Iterator[Turn]:
    for batch in batches:
        yield from map(Turn, *(batch[c].to_pylist() for c in Turn._fields))


def _edit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv_id, turns in groupby(_turns(batches), itemgetter(0)):
        before = None
        for place, step in enumerate(repaired(turns)):
            turn, illegal = step.turn, False
            if turn is not None:
                illegal = before is not None and before + turn.role[:1] not in ("su", "ua", "au")
                before = turn.role[:1]
            text = turn.text if turn else ""
            yield conv_id, place, step.edit, turn and turn.turn, turn and turn.fault, illegal, step.role, text


def _edit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows, size = [], 0
    for row in _edit_rows(batches):
        rows.append(row)
        size += len(row[-1])
        if len(rows) == 4096 or size > 1 << 24:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), EDITS)], schema=EDITS)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), EDITS)], schema=EDITS)


def _report_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    out = []
    for conv_id, rows in groupby(_edit_rows(batches), itemgetter(0)):
        count = dict.fromkeys(("blank", "duplicate", "truncated", "illegal"), 0)
        first = last = None
        distinct = cost = 0
        audit, digest, separator = bytearray(), hashlib.sha256(), b""
        for _, _, edit, turn, fault, illegal, role, text in rows:
            audit += edit.encode()
            cost += COST[edit] + (TRUNCATED if fault == "truncated" and edit != DELETE else 0)
            count["illegal"] += illegal
            if fault:
                count[fault] += 1
            if turn is not None:
                first = turn if first is None else first
                distinct += turn != last
                last = turn
            if edit != DELETE:
                digest.update(separator + f"{role}:{text}".encode())
                separator = b"\n"
        gaps = 0 if first is None else last - first + 1 - distinct
        out.append((conv_id, gaps, *count.values(), cost, audit.decode(), digest.hexdigest()))
        if len(out) == 4096:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), REPORT)], schema=REPORT)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*out), REPORT)], schema=REPORT)


def checked_turns(conversations: DataFrame) -> DataFrame:
    """Turns in order, each with its first fault: ``blank``, ``duplicate``, ``truncated`` or NULL.

    A duplicate has the role and text of an earlier turn.  Conversations are
    shuffled once; both sorts stay within their partitions.
    """
    rows = conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        *(F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")),
    ).repartition("conv_id")
    rows = rows.withColumn("digest", F.sha2(F.concat_ws("\n", "role", "text"), 256))
    equal = Window.partitionBy("conv_id", "digest").orderBy("turn")
    repeated = F.row_number().over(equal) > 1
    fault = (
        F.when(~F.col("text").rlike(f"[^{SPACE[1:]}"), "blank")
        .when(repeated, "duplicate")
        .when(~F.col("text").rlike(f"[.!?]{SPACE}*\\z"), "truncated")
    )
    return (
        rows.withColumn("fault", fault)
        .select(*Turn._fields)
        .sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault").isNotNull())
    )


def repair(conversations: DataFrame) -> DataFrame:
    """The repaired turns of every conversation and how each came about.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  The
    result has one row per turn and per inserted turn: ``conv_id``, ``place``
    (from 0), ``edit`` (K kept, R given another role, D deleted, I inserted),
    the original ``turn``, its first ``fault``, ``illegal`` (its role can't
    follow the one before it), and ``role`` and ``text`` after the repair.

    Turns are taken by their number, NULL first, then by role and text.  A
    NULL role or text counts as one blank.  Blank and repeated turns are always
    deleted.  An empty table gives an empty result, and other columns are
    ignored.
    """
    return checked_turns(conversations).mapInArrow(
        _edit_batches,
        "conv_id long, place long, edit string, turn long, fault string, illegal boolean, role string, text string",
    )


def report(conversations: DataFrame) -> DataFrame:
    """One row per conversation: its faults, what the repair costs, the edits and a digest of the result.

    ``gaps`` counts the missing turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the turns by their first fault, and ``illegal`` the
    neighbours whose roles can't follow one another.  ``audit`` strings the
    edits' initials together, and ``repaired_sha256`` is the digest of the
    repaired turns as lines of ``role:text``.  Rules are those of :func:`repair`.
    """
    return checked_turns(conversations).mapInArrow(
        _report_batches,
        "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
        "audit string, repaired_sha256 string",
    )
