"""Exact nearest vectors by tiled matrix products.

Queries and candidates are cut into tiles of bounded size. Every query tile meets every
candidate tile in one task, which multiplies them and keeps each query's best few; these
short lists are then merged in a tree, so no task sees all candidates of a query.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signupflow.llm.common import staged

SCALE = 1024
#: Queries of a tile multiplied at once, which bounds the matrix of scores.
STRIP = 512


def whole_components(vector: Column) -> Column:
    """floor(1024 * x) of every component; NULL for a vector that is NULL or has a NULL or non-finite component."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE))
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.when(usable, whole)


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows, short ones filled up with zeros."""
    vectors = vectors.combine_chunks()
    length = vectors.value_lengths().to_numpy()
    out = np.zeros((len(length), width), np.int64)
    out[np.arange(width) < length[:, None]] = vectors.flatten().to_numpy()
    return out


def _tile(k: int):
    def best(queries: pa.Table, candidates: pa.Table) -> pa.Table:
        ids = candidates["vec_id"].to_numpy()
        own, query = queries["query_id"].to_numpy(), queries["query"].to_numpy()
        found = []
        if len(ids) and len(own):
            width = max(1, *(v.combine_chunks().value_lengths().to_numpy().max() for v in (queries["asked"], candidates["vector"])))
            a, b = _matrix(queries["asked"], width), _matrix(candidates["vector"], width)
            # Doubles hold the products exactly, and multiply fast, as long as they stay below 2**53.
            exact = float(np.abs(a).max()) * float(np.abs(b).max()) * width < 2**53
            a, b = (a.astype(np.float64), b.astype(np.float64)) if exact else (a, b)
            for at in range(0, len(own), STRIP):
                for n, row in enumerate(a[at : at + STRIP] @ b.T, at):
                    other = np.flatnonzero(ids != own[n])
                    row = row[other].astype(np.int64)
                    if len(row) > k:
                        edge = np.partition(row, len(row) - k)[len(row) - k]
                        keep = row >= edge
                        row, other = row[keep], other[keep]
                    order = np.lexsort((ids[other], -row))[:k]
                    found.append((np.full(len(order), own[n]), np.full(len(order), query[n]), ids[other[order]], row[order]))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.zeros(0, np.int64)] * 4
        tile = candidates["tile"][0].as_py() if len(ids) else 0
        return pa.table([*columns, np.full(len(columns[0]), tile, np.int64)], names=["query_id", "query", "vec_id", "score", "tile"])

    return best


def nearest(vectors: DataFrame, is_query: Column, k: int = 10, tile_rows: int = 8192, fan_in: int = 16) -> DataFrame:
    """The `k` best candidates of every query: query_id, rank (from 1), vec_id, score.

    `vectors(vec_id, embedding)`; queries are the rows where `is_query` holds, candidates all
    rows with another vec_id. The score is the inner product of the whole-number
    components, ties go to the smaller vec_id, and vectors of unequal length are compared
    over their common components. Unusable vectors (see `whole_components`) and rows without
    an id take no part. Repeated rows of a query ask once, an id with several vectors asks with
    each; repeated candidates are found as often as they stand there. Scores must fit into 64 bits.
    """
    usable = vectors.select("vec_id", whole_components(F.col("embedding")).alias("vector"), is_query.alias("asks"))
    usable = staged(usable.where("vector is not null and vec_id is not null"), "whole_vectors")
    n_rows, n_queries = usable.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    tiles, blocks = max(1, -(-n_rows // tile_rows)), max(1, -(-n_queries // tile_rows))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    spread = F.xxhash64("vec_id")
    candidates = usable.withColumn("tile", F.pmod(spread, F.lit(tiles))).withColumn("block", every(blocks))
    queries = usable.where("asks").withColumn("query", F.xxhash64("vec_id", "vector")).dropDuplicates(["query"])
    queries = queries.withColumn("block", F.pmod(spread, F.lit(blocks))).withColumn("tile", every(tiles))
    queries = queries.select(F.col("vec_id").cast("long").alias("query_id"), "query", F.col("vector").alias("asked"), "block", F.col("tile").cast("long").alias("tile"))
    candidates = candidates.select(F.col("vec_id").cast("long").alias("vec_id"), "vector", F.col("block").cast("long").alias("block"), "tile")
    queries = queries.withColumn("block", F.col("block").cast("long"))
    best = (
        queries.groupBy("block", "tile")
        .cogroup(candidates.groupBy("block", "tile"))
        .applyInArrow(_tile(k), "query_id long, query long, vec_id long, score long, tile long")
    )
    while True:
        tiles = -(-tiles // fan_in)
        best = best.withColumn("tile", F.floor(F.col("tile") / fan_in))
        order = Window.partitionBy("query", "tile").orderBy(F.desc("score"), "vec_id")
        best = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        if tiles <= 1:
            return best.select("query_id", "rank", "vec_id", "score")
        best = best.drop("rank")
