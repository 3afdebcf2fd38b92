"""Placing documents on shards by a hierarchical weighted hash tree.

A document descends from region to rack to shard. At every level each child draws a hash
of (child path, key) and the smallest -ln(draw) / weight wins, so children get documents
in proportion to their weights, and changing one child's weight moves documents only into
or out of that child. A subtree whose weights stay the same keeps its documents' places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signupflow.llm.common import making_room, numbered

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]


def _weight(node) -> float:
    return sum(map(_weight, node.values())) if isinstance(node, dict) else float(node)


def _descend(key: Column, node: dict, path: str) -> Column:
    """The shard below `node` that wins the draws for `key`."""
    if len(node) == 1:
        name, child = next(iter(node.items()))
        return _descend(key, child, f"{path}/{name}") if isinstance(child, dict) else F.lit(name)

    def cost(name, child) -> Column:
        draw = F.xxhash64(F.lit(f"{path}/{name}"), key)
        share = (F.shiftrightunsigned(draw, 11) + F.lit(0.5)) / F.lit(float(2**53))
        return -F.log(share) / F.lit(_weight(child))

    children = [(n, c) for n, c in node.items() if _weight(c) > 0]
    winner = F.array_min(F.array(*[F.struct(cost(n, c).alias("cost"), F.lit(i).alias("i")) for i, (n, c) in enumerate(children)]))["i"]
    below = [_descend(key, c, f"{path}/{n}") if isinstance(c, dict) else F.lit(n) for n, c in children]
    return F.element_at(F.array(*below), winner + 1) if not isinstance(children[0][1], dict) else _case(winner, below)


def _case(winner: Column, below: list[Column]) -> Column:
    out = below[-1]
    for i in range(len(below) - 2, -1, -1):
        out = F.when(winner == i, below[i]).otherwise(out)
    return out


def shard_of(key: Column, tree: Tree) -> Column:
    """Shard number of a key: a function of the key and the tree alone. A NULL key has a fixed shard."""
    return _descend(F.coalesce(key.cast("string"), F.lit("")), tree, "").cast("int")


def with_region(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """`tree` grown by one shard as a region of its own, which takes documents only into itself."""
    return {**tree, f"region of {shard}": {"rack": {shard: weight}}}


def assign_shards(docs: DataFrame, tree: Tree, key: str = "doc_id", grown: Tree | None = None, order: str | None = None) -> DataFrame:
    """`docs` with `shard`, `slot` (gapless from 0 in each shard) and, with a `grown` tree, `grown_shard`.

    Every row is placed, rows with equal keys on the same shard. Rows are numbered in hash
    order of the key, so a shard's slots do not follow the order of ids. With `order`, a column
    of row numbers, each shard's slots follow that order instead. Columns of `docs` named like
    the new ones stay, with an underscore appended.
    """
    placed = making_room(docs, "shard", "slot", *["grown_shard"] * bool(grown)).withColumn("shard", shard_of(F.col(key), tree))
    if grown:
        placed = placed.withColumn("grown_shard", shard_of(F.col(key), grown))
    return numbered(placed, "shard", [key], "slot", order=order)
