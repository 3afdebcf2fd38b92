"""Keeping each sign-up event id once, at its first position on the topic.

The first message per id is found with `min(struct(broker_time, partition, offset, ...))`
in a `groupBy`, not a window: the minimum is combined map-side, so an id delivered
many times never gathers its copies in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = ["broker_time", "partition", "offset"]


def message_key() -> Column:
    """`id:<id>` for a message with an id, else `pos:/<topic>/<partition>/<offset>`."""
    position = F.concat_ws(
        "/", F.lit("pos:"), F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string")
    )
    return F.coalesce(F.concat(F.lit("id:"), F.col("id")), position)


def first_per_id(messages: DataFrame, carry: Sequence[str]) -> DataFrame:
    """One row per non-NULL id (its earliest message) plus one row per position of the rest.

    `messages` holds decoded rows with `id`, `topic`, `broker_time`, `partition`,
    `offset` and the `carry` columns, copies of a message included; the result has
    `id`, the order columns and `carry`. A message without an id is keyed by its
    position, so one aggregate both merges copies and keeps the first of each id.
    """
    carry = [c for c in carry if c not in ORDER and c != "id"]
    return (
        messages.groupBy(message_key().alias("_key"))
        .agg(F.min(F.struct(*ORDER, "id", *carry)).alias("m"))
        .select(F.col("m").getField("id").alias("id"), *[F.col("m").getField(c).alias(c) for c in ORDER + carry])
    )
