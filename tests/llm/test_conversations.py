"""Repair of conversations against a plain search over all edits.

All chat turns here are made up for the tests, faults included.
"""

from __future__ import annotations

import random
from functools import lru_cache

from pyspark.sql import functions as F

from signupflow.llm import conversations

WHITE = " \t\n\x0b\x0c\r"
TURNS = "conv_id long, turn int, role string, text string"


def faults_of(rows):
    seen, out = set(), []
    for role, text in rows:
        visible = text.rstrip(WHITE)
        out.append("blank" if not visible else "duplicate" if (role, text) in seen else "" if visible[-1] in ".!?" else "truncated")
        seen.add((role, text))
    return out


def plain_repair(rows):
    """(cost, audit, repaired rows) of the cheapest edits, tried one after the other."""
    faults = faults_of(rows)

    def allowed(last, role):
        return role[:1] in {"": "su", "s": "u", "u": "a", "a": "u"}[last]

    @lru_cache(maxsize=None)
    def rest(i, last, inserted):
        found = []
        if i == len(rows):
            if last in ("", "a"):
                found.append((0, "", ()))
        else:
            role, text = rows[i]
            found.append(with_edit(2, "D", (), rest(i + 1, last, 0)))
            if faults[i] in ("", "truncated"):
                extra = 5 * (faults[i] == "truncated")
                if role[:1] and allowed(last, role):
                    found.append(with_edit(extra, "K", ((role, text),), rest(i + 1, role[0], 0)))
                for new in ("user", "assistant"):
                    if allowed(last, new):
                        found.append(with_edit(1 + extra, "R", ((new, text),), rest(i + 1, new[0], 0)))
        if inserted < 3:
            for new in ("user", "assistant"):
                if allowed(last, new):
                    found.append(with_edit(5, "I", ((new, ""),), rest(i, new[0], inserted + 1)))
        return min((f for f in found if f), default=None)

    def with_edit(cost, edit, left, after):
        return after and (cost + after[0], edit + after[1], left + after[2])

    return rest(0, "", 0)


def by_conversation(spark, turns):
    fixed = conversations.repair(turns)
    left = {}
    for r in sorted(fixed.turns.collect(), key=lambda r: r.position):
        left.setdefault(r.conv_id, []).append((r.role, r.text))
    return {r.conv_id: (r, tuple(left.get(r.conv_id, ()))) for r in fixed.conversations.collect()}


def test_repairs_equal_a_plain_search(spark):
    rng = random.Random(3)
    talks = {None: [("user", "No id?"), ("assistant", "None.")]}
    for i in range(300):
        roles = rng.choices(["system", "user", "assistant", "tool", ""], [1, 6, 6, 1, 1], k=rng.randint(1, 9))
        talks[i] = [(r, rng.choice(["", " \n", "Same.", f"Text {rng.random()}.", f"Why {rng.random()}?\t ", f"cut {rng.random()}"])) for r in roles]
    rows = [(i, n, *turn) for i, talk in talks.items() for n, turn in enumerate(talk)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, TURNS).withColumn("place", F.lit("clash")).withColumn("cost", F.lit(7))
    found = by_conversation(spark, turns)
    assert found.keys() == talks.keys()
    for i, talk in talks.items():
        row, left = found[i]
        assert (row.cost, row.audit, left) == plain_repair(talk), talk
        faults = faults_of(talk)
        assert (row.blank, row.duplicate, row.truncated) == tuple(map(faults.count, ("blank", "duplicate", "truncated")))
        initials = [r[:1] or "?" for r, _ in talk]
        assert row.illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])) and row.gaps == 0


def test_a_long_conversation_is_repaired_in_segments(spark):
    rng = random.Random(4)
    talk = [(rng.choice(["user", "assistant"]), f"Turn {n}{rng.choice('.!?,')}") for n in range(700)]
    row, left = by_conversation(spark, spark.createDataFrame([(1, n, *t) for n, t in enumerate(talk)], TURNS))[1]
    codes = [conversations.turn(chr(ord("A") + 4 * (t[1][-1] == ",") + "sua".index(t[0][0]))) for t in talk]
    assert (row.cost, row.audit) == next(w for k, state, w in conversations.derivations(codes, 0) if k == 700 and state in (0, 3))
    assert len(left) == len(row.audit) - row.audit.count("D") and [r for r, _ in left] == ["user", "assistant"] * (len(left) // 2)


def test_odd_turns(spark):
    rows = [
        (1, None, "user", "First?"),
        (1, 3, "assistant", "Third."),
        (1, 3, "assistant", "Third."),
        (1, 9, None, "No role."),
        (1, 10, "assistant", None),
        (2, None, None, None),
    ]
    found = by_conversation(spark, spark.createDataFrame(rows, TURNS))
    row, left = found[1]
    assert (row.gaps, row.blank, row.duplicate, row.audit) == (5, 1, 1, "KKDDD") and left == (("user", "First?"), ("assistant", "Third."))
    assert found[2][0].gaps == 0 and found[2][0].audit == "D" and found[2][1] == ()
    nothing = conversations.repair(spark.createDataFrame([], TURNS))
    assert nothing.conversations.count() == 0 and nothing.turns.count() == 0
