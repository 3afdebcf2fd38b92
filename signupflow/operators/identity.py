"""Linking sign-up events into people: connected components over shared emails and phones.

Every id is linked to the smallest id that shares a key (normalized email, phone digits)
with it, so a key shared by a huge number of ids (a load-test account) adds one edge per
id instead of all pairs, and a key of a single id adds none. Components are found by star
contraction, whose rounds grow with the logarithm of the longest chain of links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signupflow.functions.text import normalized_email, phone_digits
from signupflow.operators.components import component_labels

NODE = "n:"


def link_edges(events: DataFrame, with_nodes: bool = False) -> DataFrame:
    """Distinct (id, key) edges: `e:<email>` for a non-empty normalized email, `p:<digits>` for a phone.

    With `with_nodes`, every id also gets the marker key `n:`, so one pass over the
    events yields both the nodes and the edges.
    """
    email = normalized_email(F.col("email"))
    phone = phone_digits(F.col("phone"))
    keys = [
        F.when(F.length(email) > 0, F.concat(F.lit("e:"), email)),
        F.when(phone.isNotNull(), F.concat(F.lit("p:"), phone)),
    ]
    if with_nodes:
        keys.append(F.lit(NODE))
    return (
        events.where(F.col("id").isNotNull())
        .select("id", F.explode(F.array(*keys)).alias("key"))
        .where(F.col("key").isNotNull())
        .distinct()
    )


def shared_links(edges: DataFrame) -> DataFrame:
    """`(a, b)` for every id `a` of the `(id, key)` edges and the smallest id `b` with the same key, if that is another."""
    shared = edges.groupBy("key").agg(F.min("id").alias("b"), F.max("id").alias("largest")).where("b <> largest")
    return edges.join(shared.select("key", "b"), "key").where("id <> b").select(F.col("id").alias("a"), "b")


def identity_groups(events: DataFrame) -> DataFrame:
    """One row per distinct non-NULL id: `group_id` (smallest id of its component) and `group_size`."""
    tagged = link_edges(events, with_nodes=True).persist()
    try:
        nodes = tagged.where(F.col("key") == NODE).select("id")
        edges = tagged.where(F.col("key") != NODE)
        labels = component_labels(shared_links(edges)).toDF("id", "label")
        labels = nodes.join(labels, "id", "left").select("id", F.coalesce("label", "id").alias("group_id"))
        sizes = labels.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
        return labels.join(sizes, "group_id").select("id", "group_id", "group_size")
    finally:
        tagged.unpersist()
