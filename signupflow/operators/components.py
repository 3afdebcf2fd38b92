"""Connected components of an edge table by alternating star contraction.

Every round points each node at the smallest node it can see, first through its larger
neighbours and then through its smaller ones. Chains shorten by a factor each round, so
the number of rounds grows with the logarithm of the longest chain, and there is no
limit on it. A round's edges are written to the shared checkpoint folder: lineage stays
one round long and a lost executor repeats at most that round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signupflow.session import run_folder

log = logging.getLogger(__name__)


def _written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a table with about as many files as the cluster writes at once, however small its partitions."""
    spark = df.sparkSession
    path = run_folder(spark, name)
    df.coalesce(max(8, 2 * spark.sparkContext.defaultParallelism)).write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of every node `a`; written, so the joins on it can split a hot node."""
    return _written(edges.groupBy("a").agg(F.min("b").alias("m")), "smallest_neighbours")


def _stars(pairs: DataFrame) -> bool:
    """True when every node points at one other, and nothing points at a node that points on."""
    ends = pairs.select("a", F.lit(1).alias("out"), F.lit(0).alias("seen")).union(pairs.select("b", F.lit(0), F.lit(1)))
    nodes = ends.groupBy("a").agg(F.sum("out").alias("out"), F.max("seen").alias("seen"))
    return not nodes.where("out > 1 or (out = 1 and seen = 1)").limit(1).count()


def component_labels(edges: DataFrame) -> DataFrame:
    """`(node, component)` for every node of `edges(a, b)`: the smallest node reachable from it.

    The two columns share any orderable type. Rows with a NULL end and edges from a node to
    itself are ignored, repeated edges change nothing.
    """
    pairs = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs = _written(pairs, "component_edges")
    while not _stars(pairs):
        turned = pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))
        lowest = _smallest(pairs.union(turned)).select("a", F.least("a", "m").alias("m"))
        up = turned.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        up = _written(up.distinct(), "component_edges")
        lowest = _smallest(up)
        down = up.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        pairs = _written(down.union(lowest.select("a", F.col("m").alias("b"))).distinct(), "component_edges")
        log.info("a round of star contraction ended")
    return pairs.union(pairs.select("b", "b").distinct()).toDF("node", "component")
