"""Conversation repair against a trial of all edits.  The turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from carryover.llm import conversations
from carryover.llm.conversations import Turn, repaired

SOUND = re.compile(r"(s?(ua)+)?\Z")
COST = {"K": 0, "R": 3, "D": 4, "I": 3}


def cheapest(turns):
    """The least cost and its first audit string over all ways to edit the turns."""
    best = None
    for edits in itertools.product("KRD", repeat=len(turns)):
        if any(t.fault in ("blank", "duplicate") and e != "D" for t, e in zip(turns, edits)):
            continue
        for gaps in itertools.product(range(3), repeat=len(turns) + 1):
            audit = "I" * gaps[0] + "".join(e + "I" * g for e, g in zip(edits, gaps[1:]))
            cost = sum(COST[e] for e in audit)
            cost += sum(3 for t, e in zip(turns, edits) if e != "D" and t.fault == "truncated")
            if best is not None and (cost, audit) >= best:
                continue
            kept = iter(zip(turns, edits))
            choices = []
            for e in audit:
                turn = next(kept)[0] if e != "I" else None
                choices.append({"K": turn and (turn.role[:1] or "?"), "D": ""}.get(e, "ua"))
            options = [[c] if e in "KD" else list(c) for c, e in zip(choices, audit)]
            if any(SOUND.match("".join(roles)) for roles in itertools.product(*options)):
                best = cost, audit
    return best


def cost_of(turns, steps):
    return sum(COST[s.edit] + (3 if s.edit in "KR" and s.turn.fault == "truncated" else 0) for s in steps)


def test_cheapest_edits():
    rng = random.Random(5)
    roles, faults = ["user", "assistant", "system", "tool", ""], [None, None, None, "blank", "duplicate", "truncated"]
    for _ in range(400):
        turns = [Turn(1, i, rng.choice(roles), f"t{i}", rng.choice(faults)) for i in range(rng.randrange(4))]
        steps = list(repaired(turns))
        assert (cost_of(turns, steps), "".join(s.edit for s in steps)) == cheapest(turns), turns
        assert [s.turn for s in steps if s.edit != "I"] == turns
        assert SOUND.match("".join(s.role[:1] for s in steps if s.edit != "D"))


def test_edits_leave_as_soon_as_they_are_certain():
    read = 0

    def turns():
        nonlocal read
        for i in range(20_000):
            read = i
            yield Turn(1, i, "user" if i % 2 == 0 else "assistant", "x.", None)

    behind = max(read - done for done, _ in enumerate(repaired(turns())))
    assert behind < 10


def test_report_and_edits(spark):
    rows = [
        (1, 0, "user", "Hello.", 0),
        (1, 1, "assistant", "Hi!", 0),
        (1, 3, "user", "And now", 0),  # number 2 is missing, and the sentence breaks off
        (1, 4, "assistant", "Well.", 0),
        (2, None, None, None, 0),
        (3, 5, "user", "Twice.", 0),
        (3, 5, "user", "Twice.", 0),
        (3, 6, "assistant", " \t", 0),
        (None, 1, "system", "Alone?\n", 0),
    ]
    made = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault int").repartition(3)
    found = {r.conv_id: tuple(r)[1:] for r in conversations.report(made).collect()}

    def sha(text):
        return hashlib.sha256(text.encode()).hexdigest()

    assert found == {
        1: (1, 0, 0, 1, 0, 3, "KKKK", sha("user:Hello.\nassistant:Hi!\nuser:And now\nassistant:Well.")),
        2: (0, 1, 0, 0, 0, 4, "D", sha("")),
        3: (0, 1, 1, 0, 1, 11, "KDDI", sha("user:Twice.\nassistant:")),
        None: (0, 0, 0, 0, 0, 4, "D", sha("")),
    }
    edits = conversations.repair(made).where("conv_id = 3").orderBy("place").collect()
    assert [(e.edit, e.turn, e.fault, e.role, e.text) for e in edits] == [
        ("K", 5, None, "user", "Twice."),
        ("D", 5, "duplicate", None, "Twice."),
        ("D", 6, "blank", None, " \t"),
        ("I", None, None, "assistant", ""),
    ]


def test_long_conversation_and_empty_table(spark):
    schema = "conv_id long, turn long, role string, text string"
    one = spark.range(30_000).selectExpr("7L conv_id", "id turn", "if(id % 2 = 0, 'user', 'assistant') role", "concat(id, '.') text")
    (row,) = conversations.report(one).collect()
    assert row.audit == "K" * 30_000 and row.cost == 0
    assert conversations.report(spark.createDataFrame([], schema)).collect() == []
