"""Mixing sources to target weights by proportionate-fair scheduling.

Time is cut into slots of one block. A source whose share of a cycle is m of M slots gives
its i-th block the release slot floor(i*M/m) and the deadline ceil((i+1)*M/m); every slot
goes to the released block with the earliest deadline. At any slot a source is then less
than one block away from its target share, and every block of every source is placed.

A cycle repeats, so only one cycle has to be scheduled for all of the data. When a source
runs out, the others share its slots in their own proportions, and that new cycle is
scheduled too: at most two extra cycles per source.

Sources without a share of their own split the rest evenly: they take turns, one block each
a round, in the slots of the group "other". Each of their blocks so lies between the release
and the deadline that its source's equal share gives it, and the same bound holds for all
sources. What one of them leaves when it runs out goes to those still taking turns.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signupflow.llm.common import making_room, numbered, prefix_bits, staged

OTHER = "other"


def cycle_plan(spark, blocks: dict[str, int], parts: dict[str, int]) -> tuple[DataFrame, list[int]]:
    """The schedule of every distinct cycle, and the cycle numbers at which the schedule changes.

    Columns: first_cycle, mix_group, turn (the group's block within the cycle), release,
    deadline, place (slot within the cycle), cycle_slots, slots_before (the first cycle).
    Its size depends on `parts` alone.
    """
    names = list(parts)
    changes = sorted({0} | {c for g in names for c in (blocks[g] // parts[g], blocks[g] // parts[g] + 1)})
    rows = [
        (c, [max(0, min(parts[g], blocks[g] - c * parts[g])) for g in names], sum(min(blocks[g], c * parts[g]) for g in names))
        for c in changes
    ]
    cycles = spark.createDataFrame(rows, "first_cycle long, share array<long>, slots_before long")
    cycles = cycles.withColumn("cycle_slots", F.expr("aggregate(share, 0L, (a, m) -> a + m)")).where("cycle_slots > 0")
    earliest = """
        array_min(filter(transform(share, (m, g) -> if(
            done[g] < m AND done[g] * cycle_slots DIV m <= slot,
            named_struct('deadline', ((done[g] + 1) * cycle_slots + m - 1) DIV m, 'g', g,
                         'turn', done[g], 'release', done[g] * cycle_slots DIV m),
            null)), x -> x IS NOT NULL))"""
    step = earliest.replace("done", "state.done")
    schedule = f"""
        aggregate(sequence(0L, cycle_slots - 1),
            named_struct('done', transform(share, m -> 0L),
                         'picks', cast(array() as array<struct<deadline: bigint, g: int, turn: bigint, release: bigint>>)),
            (state, slot) -> named_struct(
                'done', transform(state.done, (d, g) -> if(g = {step}.g, d + 1, d)),
                'picks', array_append(state.picks, {step})),
            state -> state.picks)"""
    group = F.element_at(F.array(*map(F.lit, names)), F.col("pick.g") + 1)
    plan = cycles.select("first_cycle", "cycle_slots", "slots_before", F.posexplode(F.expr(schedule)).alias("place", "pick"))
    return (
        plan.select("first_cycle", group.alias("mix_group"), "pick.turn", "pick.release", "pick.deadline", "place", "cycle_slots", "slots_before"),
        changes,
    )


def _group() -> Column:
    return F.coalesce(F.col("source").cast("string"), F.lit(OTHER))


def _turns(spark, blocks: dict[str, int], parts: dict[str, int]) -> DataFrame:
    """Per source, the group of `parts` whose slots it uses, its turn there, and the group's rounds.

    A round entry holds from which block of a source on it is valid, the group's blocks before
    that, and how many sources still take turns. The longest source has the first turn, so
    those that are left always have the first turns.
    """
    sharing = sorted((g for g in blocks if g == OTHER or g not in parts), key=lambda g: (-blocks[g], g))
    ends = Counter(blocks[g] for g in sharing)
    rounds, since, before, left = [], 0, 0, len(sharing)
    for end in sorted(ends):
        rounds.append((since, before, left))
        since, before, left = end, before + (end - since) * left, left - ends[end]
    rows = [(g, g, 0, [(0, 0, 1)]) for g in parts if g != OTHER]
    rows += [(g, OTHER, turn, [r for r in rounds if r[0] < blocks[g]]) for turn, g in enumerate(sharing)]
    return spark.createDataFrame(rows or [(OTHER, OTHER, 0, [(0, 0, 1)])], "_source string, _lane string, _place long, _rounds array<struct<since: long, before: long, left: long>>")


def _scheduled(rows: DataFrame, found: dict[str, int], parts: dict[str, int], block_rows: int) -> DataFrame:
    """Rows with a `mix_group` and their number `_row` in it, of `found` rows a group, with their place in the mix."""
    blocks = {g: -(-n // block_rows) for g, n in found.items()}
    turns = _turns(rows.sparkSession, blocks, parts)
    named = {g: blocks.get(g, 0) for g in parts if g != OTHER}
    plan, changes = cycle_plan(rows.sparkSession, {**named, OTHER: sum(blocks.values()) - sum(named.values())}, parts)
    share = F.element_at(F.create_map(*[F.lit(x) for p in parts.items() for x in p]), F.col("_lane")).cast("long")
    rows = rows.withColumn("mix_block", F.floor(F.col("_row") / block_rows)).withColumn("mix_row", F.col("_row") % block_rows)
    # One row a source.
    rows = rows.join(F.broadcast(turns), F.col("mix_group") == F.col("_source"))
    rows = rows.withColumn("_round", F.element_at(F.filter("_rounds", lambda r: r["since"] <= F.col("mix_block")), -1))
    rows = rows.withColumn("_block", F.col("_round.before") + (F.col("mix_block") - F.col("_round.since")) * F.col("_round.left") + F.col("_place"))
    rows = rows.withColumn("_cycle", F.floor(F.col("_block") / share)).withColumn("_turn", F.col("_block") % share)
    since = F.array_max(F.filter(F.array(*[F.lit(c).cast("long") for c in changes]), lambda c: c <= F.col("_cycle")))
    plan = plan.select(*[F.col(c).alias(f"_plan_{c}") for c in plan.columns])
    start = F.col("_plan_slots_before") + (F.col("_cycle") - F.col("_plan_first_cycle")) * F.col("_plan_cycle_slots")
    # The plan has at most (2 * groups + 1) cycles of sum(parts) rows, whatever the data.
    return (
        rows.withColumn("_since", since)
        .join(F.broadcast(plan), (F.col("_since") == F.col("_plan_first_cycle")) & (F.col("_lane") == F.col("_plan_mix_group")) & (F.col("_turn") == F.col("_plan_turn")))
        .withColumn("mix_slot", start + F.col("_plan_place"))
        .withColumn("release", start + F.col("_plan_release"))
        .withColumn("deadline", start + F.col("_plan_deadline"))
        .drop("_row", "_block", "_round", "_cycle", "_turn", "_since", *turns.columns, *plan.columns)
    )


def _checked(parts: dict[str, int], other_parts: int, block_rows: int = 1) -> dict[str, int]:
    parts = {**parts, OTHER: other_parts}
    if min(parts.values()) < 1 or block_rows < 1:
        raise ValueError("parts and block_rows must be positive")
    return parts


def _sizes(grouped: DataFrame) -> dict[str, int]:
    return {r[0]: r[1] for r in grouped.groupBy("mix_group").count().collect()}


def mix_sources(docs: DataFrame, parts: dict[str, int], other_parts: int, block_rows: int = 1, key: str = "doc_id") -> DataFrame:
    """Every row of `docs` with its place in the mix; ordering by (mix_slot, mix_row) gives the mixed corpus.

    `parts` gives the slots per cycle of named sources; all further sources share
    `other_parts` evenly, and rows without one count as a source "other". All parts are positive whole numbers. Blocks hold
    `block_rows` rows of one group in a hash order of `key`; a group's last block may be
    shorter. Added columns: mix_group, mix_block, mix_slot, mix_row, release and deadline
    (slots). Repeated rows are placed one by one; an empty table gives an empty result. Columns
    of `docs` named like the new ones stay, with an underscore appended.
    """
    docs = making_room(docs, "mix_group", "mix_block", "mix_slot", "mix_row", "release", "deadline")
    parts = _checked(parts, other_parts, block_rows)
    grouped = docs.withColumn("mix_group", _group())
    return _scheduled(numbered(grouped, "mix_group", [key], "_row"), _sizes(grouped), parts, block_rows)


def mixed_order(docs: DataFrame, parts: dict[str, int], other_parts: int, key: str = "doc_id", place: str | None = None) -> DataFrame:
    """The rows and columns of `docs`, sorted by their place in the mix of `mix_sources`.

    With `place`, a last column of that name holds the place, for steps that deal the rows anew;
    a column of `docs` with the same name gets an underscore appended.

    The keys alone are placed first. That tells where in each group's hash order every
    stretch of the mix begins, so each whole row finds its stretch by its hash and is
    shuffled once, to be numbered and sorted there. Rows with equal keys stay in one stretch.
    """
    parts = _checked(parts, other_parts)
    spark = docs.sparkSession
    docs = making_room(docs, place) if place else docs
    placed = mix_sources(docs.select(key, "source"), parts, other_parts, key=key)
    placed = placed.groupBy("mix_group", F.xxhash64(key).alias("_order")).agg(
        F.min("mix_slot").alias("slot"), F.min("mix_block").alias("row"), F.count(F.lit(1)).alias("n")
    )
    placed = staged(placed, "mix_places")
    found = {r[0]: r[1] for r in placed.groupBy("mix_group").agg(F.sum("n")).collect()}
    rows = sum(found.values())
    length = max(1, -(-rows // int(spark.conf.get("spark.sql.shuffle.partitions"))))
    prefix = F.shiftright("_order", 64 - prefix_bits(rows))

    pieces = placed.groupBy("mix_group", prefix.alias("_prefix"), F.floor(F.col("slot") / length).alias("stretch")).agg(
        F.min("_order").alias("begin"), F.min("row").alias("row")
    )
    pieces = pieces.groupBy("mix_group", "_prefix").agg(F.array_sort(F.collect_list(F.struct("begin", "row", "stretch"))).alias("pieces"))
    pieces = staged(pieces, "mix_stretches")

    whole = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"), _group().alias("mix_group"), F.xxhash64(key).alias("_order"))
    own = F.element_at(F.filter("pieces", lambda p: p["begin"] <= F.col("_order")), -1)
    whole = whole.withColumn("_prefix", prefix).join(pieces, ["mix_group", "_prefix"]).withColumn("_piece", own)
    whole = whole.select("_doc", "mix_group", "_order", "_prefix", F.col("_piece.stretch").alias("_stretch"), F.col("_piece.row").alias("_first"))
    inside = Window.partitionBy("_stretch", "mix_group", "_prefix").orderBy("_order")
    whole = whole.repartitionByRange("_stretch").withColumn("_row", F.col("_first") + F.row_number().over(inside) - 1)
    return _scheduled(whole, found, parts, 1).sortWithinPartitions("mix_slot").select("_doc.*", *[F.col("mix_slot").alias(p) for p in [place] if p])
