"""Repairing the structure of chat conversations at the lowest cost.

A sound conversation is an optional system turn followed by pairs of a user and an assistant
turn, or nothing. Damaged ones are repaired by keeping, relabelling, deleting and inserting
turns. The cheapest repair is the lightest derivation of a weighted deduction system: the item
[k, state] says that the first k parts are repaired and what the last turn left is; an item and
an edit of part k + 1 prove [k + 1, state']. Weights are pairs (cost, audit), the audit being the
edits' initials. An edit only ever raises the cost and lengthens the audit, so items leave the
agenda in order of weight and each is final when it leaves.

A part is a turn, or a whole segment of turns already solved for every state it may begin in.
That is how a very long conversation is repaired: tasks solve its segments apart, and only the
solutions come together. Texts are never gathered; they join the repaired turns at the end.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache, reduce
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signupflow.llm.common import staged

#: What was left last: nothing, a system turn, a user turn, an assistant turn.
EMPTY, SYSTEM, USER, ASSISTANT = range(4)
#: The state that a turn with this role initial leads to, from each state that allows it.
FOLLOWS = {"s": {EMPTY: SYSTEM}, "u": {EMPTY: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: States in which a conversation may end.
SOUND = (EMPTY, ASSISTANT)

#: Costs of the edits. A truncated turn that stays costs extra.
RELABEL, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5

#: First fault of a turn, in the order they are looked for.
FAULTS = ("none", "truncated", "blank", "duplicate")
ROLES = "sua?"
WHITE = " \t\n\x0b\x0c\r"

#: Bits of a place that tell rows of one segment apart.
SEGMENT_BITS = 8
#: Solved parts that are merged into one at a time.
FAN_IN = 16

Weight = tuple[int, str]
#: For every state before a part, the states after it with the weight of getting there.
Part = dict[int, dict[int, Weight]]


def insertions(state: int) -> dict[int, Weight]:
    return {after: (INSERT, "I") for role in "ua" if (after := FOLLOWS[role].get(state))}


@lru_cache(maxsize=None)
def turn(code: str) -> Part:
    """The edits of one turn; its code tells role and fault, see `turn_code`."""
    fault, role = divmod(ord(code) - ord("A"), len(ROLES))
    part: Part = {}
    for state in range(4):
        part[state] = {state: (DELETE, "D")}
        if fault < 2:
            extra = TRUNCATED * fault
            for other in "ua":
                if state in FOLLOWS[other]:
                    part[state][FOLLOWS[other][state]] = (RELABEL + extra, "R")
            if state in FOLLOWS.get(ROLES[role], {}):
                part[state][FOLLOWS[ROLES[role]][state]] = (extra, "K")
    return part


def derivations(parts: list[Part], start: int) -> Iterator[tuple[int, int, Weight]]:
    """Items (parts repaired, state) with their weight, lightest first, each once."""
    agenda, final = [(0, "", 0, start)], set()
    while agenda:
        cost, audit, k, state = heappop(agenda)
        if (k, state) in final:
            continue
        final.add((k, state))
        yield k, state, (cost, audit)
        for after, (more, edits) in insertions(state).items():
            heappush(agenda, (cost + more, audit + edits, k, after))
        if k < len(parts):
            for after, (more, edits) in parts[k].get(state, {}).items():
                heappush(agenda, (cost + more, audit + edits, k + 1, after))


def solved(parts: list[Part]) -> Part:
    """Several parts as one."""
    return {start: {state: weight for k, state, weight in derivations(parts, start) if k == len(parts)} for start in range(4)}


def cheapest(parts: list[Part]) -> Weight:
    """Weight of the cheapest repair of a whole conversation; of equal ones, the least audit."""
    while len(parts) > FAN_IN:
        parts = [solved(parts[i : i + FAN_IN]) for i in range(0, len(parts), FAN_IN)]
    return next(weight for k, state, weight in derivations(parts, EMPTY) if k == len(parts) and state in SOUND)


def repaired_turns(audit: str, codes: str) -> Iterator[tuple[int | None, str | None]]:
    """For every turn left, its number before the repair (None: inserted) and its new role (None: as it was)."""
    state, number = EMPTY, 0
    for edit in audit:
        if edit == "K":
            state = FOLLOWS[ROLES[(ord(codes[number]) - ord("A")) % len(ROLES)]][state]
            yield number, None
        elif edit != "D":
            role = "assistant" if state == USER else "user"
            state = FOLLOWS[role[0]][state]
            yield (number if edit == "R" else None), role
        number += edit != "I"


def turn_code(role: Column, fault: Column) -> Column:
    """One letter for the role's initial and the number of the fault."""
    kind = F.coalesce(F.nullif(F.instr(F.lit(ROLES[:3]), F.substring(role, 1, 1)), F.lit(0)), F.lit(len(ROLES))) - 1
    kind = F.when(F.length(role) > 0, kind).otherwise(len(ROLES) - 1)
    return F.char(F.lit(ord("A")) + fault * len(ROLES) + kind)


class Repair(NamedTuple):
    """`conversations`: one row each, with its faults and the repair. `turns`: the repaired turns."""

    conversations: DataFrame
    turns: DataFrame


#: What a turn is known by apart from its text.
TURN = ["conv_id", "turn", "role", "digest"]


def _same(other: DataFrame, columns: list[str]) -> tuple[DataFrame, Column]:
    """`other` and a condition to join it on `columns`, where NULL equals NULL."""
    names = {c: f"_{c}" for c in columns}
    return other.withColumnsRenamed(names), reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(n)) for c, n in names.items()])


def _described(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, digest and last visible character of the text."""
    text = F.coalesce("text", F.lit(""))
    last = F.right(F.rtrim(text, F.lit(WHITE)), F.lit(1))
    return turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.md5(text).alias("digest"), last.alias("last"))


def _coded(turns: DataFrame) -> DataFrame:
    """The turns in order, without their texts: `TURN`, place (rising in each conversation) and code."""
    ordered = _described(turns).repartitionByRange(*TURN).sortWithinPartitions(*TURN)
    ordered = staged(ordered.withColumn("place", F.monotonically_increasing_id()), "ordered_turns")
    again = ordered.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    joined = ordered.join(*_same(again, ["conv_id", "role", "digest"]), "left")
    fault = (
        F.when(F.col("last") == "", 2)
        .when(F.col("place") > F.col("first"), 3)
        .when(~F.col("last").isin(".", "!", "?"), 1)
        .otherwise(0)
    )
    return staged(joined.select(*TURN, "place", turn_code(F.col("role"), fault).alias("code")), "coded_turns")


WAYS = "array<struct<before: int, after: int, cost: long, audit: string>>"
SEGMENT = f"first long, codes string, ways {WAYS}"
RESULT = (
    "blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
    "left array<struct<place: long, role: string>>"
)


def _solve_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Segments with all ways through them."""

    @lru_cache(maxsize=50_000)
    def ways(codes: str) -> list[dict]:
        part = solved([turn(c) for c in codes])
        return [{"before": p, "after": q, "cost": c, "audit": a} for p, ends in part.items() for q, (c, a) in ends.items()]

    kind = pa.list_(pa.struct([("before", pa.int32()), ("after", pa.int32()), ("cost", pa.int64()), ("audit", pa.string())]))
    for batch in batches:
        found = pa.array([ways(c.as_py()) for c in batch.column("codes")], kind)
        yield pa.RecordBatch.from_arrays([*batch.columns, found], names=[*batch.schema.names, "ways"])


def _solve_conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Conversations with their faults and cheapest repair, from their solved segments."""
    legal = {"su", "ua", "au"}
    left_type = pa.list_(pa.struct([("place", pa.int64()), ("role", pa.string())]))
    for whole in batches:
        for batch in (whole.slice(at, 1024) for at in range(0, whole.num_rows, 1024)):
            rows = []
            for segments in batch.column("segments").to_pylist():
                codes = "".join(s["codes"] for s in segments)
                places = np.concatenate([s["first"] + np.arange(len(s["codes"])) for s in segments])
                parts: list[Part] = []
                for s in segments:
                    parts.append({})
                    for w in s["ways"]:
                        parts[-1].setdefault(w["before"], {})[w["after"]] = (w["cost"], w["audit"])
                cost, audit = cheapest(parts)
                number = np.frombuffer(codes.encode(), np.uint8) - ord("A")
                faults = np.bincount(number // len(ROLES), minlength=len(FAULTS)).tolist()
                roles = "".join(ROLES[n] for n in (number % len(ROLES)).tolist())
                illegal = sum(a + b not in legal for a, b in zip(roles, roles[1:]))
                left = [{"place": None if n is None else int(places[n]), "role": role} for n, role in repaired_turns(audit, codes)]
                rows.append((faults[2], faults[3], faults[1], illegal, cost, audit, left))
            kinds = [pa.int64()] * 5 + [pa.string(), left_type]
            names = ["blank", "duplicate", "truncated", "illegal", "cost", "audit", "left"]
            columns = [pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)]
            yield pa.RecordBatch.from_arrays([batch.column("conv_id"), *columns], names=["conv_id", *names])


def repair(turns: DataFrame) -> Repair:
    """The cheapest repair of every conversation in `turns(conv_id, turn, role, text)`.

    Turns are taken in the order of `turn`, NULL first, ties in a fixed order. Each has at most
    one fault, the first of: blank (no visible character), duplicate (role and text stood
    earlier in the conversation), truncated (the last visible character is not `.`, `!` or `?`).
    Blank and duplicate turns are always deleted.

    `conversations` holds conv_id, gaps (turn numbers missing between the first and the last),
    blank, duplicate, truncated, illegal (neighbours whose roles may not follow each other),
    cost and audit (K kept, R relabelled, D deleted, I inserted, in order). `turns` holds
    conv_id, position (from 0), turn, role and text of the repaired turns; inserted ones have
    an empty text and no turn number. A NULL role must be relabelled; rows without a conv_id
    form one conversation; other columns are left out.
    """
    coded = _coded(turns)
    segments = coded.groupBy("conv_id", F.shiftright("place", SEGMENT_BITS).alias("segment")).agg(
        F.min("place").alias("first"), F.array_join(F.array_sort(F.collect_list(F.struct("place", "code"))).getField("code"), "").alias("codes")
    )
    key = f"conv_id {turns.schema['conv_id'].dataType.simpleString()}"
    segments = segments.select("conv_id", "first", "codes").mapInArrow(_solve_segments, f"{key}, {SEGMENT}")
    together = segments.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "codes", "ways"))).alias("segments"))
    solutions = staged(together.mapInArrow(_solve_conversations, f"{key}, {RESULT}"), "repaired_conversations")

    spans = coded.groupBy("conv_id").agg((F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")).alias("gaps"))
    conversations = solutions.join(*_same(spans, ["conv_id"])).select(
        "conv_id", F.coalesce("gaps", F.lit(0)).cast("long").alias("gaps"), "blank", "duplicate", "truncated", "illegal", "cost", "audit"
    )

    left = solutions.select("conv_id", F.posexplode("left").alias("position", "new"))
    left = left.select("conv_id", "position", F.col("new.place").alias("place"), F.col("new.role").alias("new_role"))
    kept = left.where("place is not null").drop("conv_id").join(coded.drop("code"), "place")
    kept = kept.withColumn("new_role", F.coalesce("new_role", "role")).drop("place")
    texts = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    texts = texts.withColumn("digest", F.md5("text")).join(*_same(kept, TURN))
    # Rows equal in all of these are copies, of which one is left.
    kept = texts.select("conv_id", "position", "turn", F.col("new_role").alias("role"), "text").dropDuplicates(["conv_id", "position"])
    inserted = left.where("place is null").select(
        "conv_id", "position", F.lit(None).cast(turns.schema["turn"].dataType).alias("turn"), F.col("new_role").alias("role"), F.lit("").alias("text")
    )
    return Repair(conversations, kept.union(inserted))
