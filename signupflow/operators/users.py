"""The user store: snapshots, merges with the topic, drift and JSON promotion.

"Latest version per id" is always `groupBy(id).agg(min(struct(order key, ...)))`:
the order key puts the newest event time first (NULL oldest), so the minimum is the
winner, and the aggregate is combined map-side however many versions an id has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signupflow.functions.text import promoted_json
from signupflow.schemas import EVENT_FIELDS, EVENT_TEXT_FIELDS

NEWEST_FIRST_NULL_LAST = 9_223_372_036_854_775_807

DRIFT_FIELDS = [f for f in EVENT_TEXT_FIELDS if f != "id"]


def newest_first(ts: Column) -> Column:
    """Sort key putting the latest timestamp first and NULL last."""
    return F.coalesce(-F.unix_micros(ts), F.lit(NEWEST_FIRST_NULL_LAST))


def latest_per_id(docs: DataFrame, columns: Sequence[str], tie_breakers: Sequence[str] = ()) -> DataFrame:
    """Per non-NULL id, the row with the latest `timestamp` (NULL oldest), ties by `tie_breakers`."""
    rest = [c for c in columns if c != "id" and c not in tie_breakers]
    return (
        docs.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min(F.struct(newest_first(F.col("timestamp")).alias("_k"), *tie_breakers, *rest)).alias("m"))
        .select(*[F.col("id") if c == "id" else F.col("m").getField(c).alias(c) for c in columns])
    )


def snapshot(user_docs: DataFrame) -> DataFrame:
    """One document per id: the latest, ties by smallest doc_id; documents with NULL id dropped."""
    cols = ["doc_id"] + EVENT_FIELDS
    return latest_per_id(user_docs, cols, tie_breakers=["doc_id"]).select(*cols)


def merge_users(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert incoming events into stored documents by id: newest wins, incoming wins a tie.

    Stored documents with a NULL id are kept as they are.
    """
    fields = EVENT_FIELDS
    s = stored.select(*fields, F.lit("store").alias("source"), F.lit(1).alias("_rank"))
    n = incoming.where(F.col("id").isNotNull()).select(*fields, F.lit("topic").alias("source"), F.lit(0).alias("_rank"))
    both = s.unionByName(n)
    cols = fields + ["source"]
    winners = latest_per_id(both, cols, tie_breakers=["_rank"])
    orphans = s.where(F.col("id").isNull()).select(*cols)
    return winners.unionByName(orphans)


def drift(stored_latest: DataFrame, topic_latest: DataFrame, fields: Sequence[str] = DRIFT_FIELDS) -> DataFrame:
    """Per id in both, one row per field whose stored and topic text differ (NULL equals NULL)."""
    s = stored_latest.select("id", *[F.col(f).alias(f"s_{f}") for f in fields])
    t = topic_latest.select("id", *[F.col(f).alias(f"t_{f}") for f in fields])
    pairs = F.array(
        *[
            F.struct(
                F.lit(f).alias("field"),
                F.col(f"s_{f}").alias("stored_value"),
                F.col(f"t_{f}").alias("topic_value"),
                (~F.col(f"s_{f}").eqNullSafe(F.col(f"t_{f}"))).alias("differs"),
            )
            for f in fields
        ]
    )
    return (
        s.join(t, "id")
        .select("id", F.inline(pairs))
        .where("differs")
        .select("id", "field", "stored_value", "topic_value")
    )


def promote_columns(users: DataFrame, columns: Sequence[str] = ("picture",)) -> DataFrame:
    """Store the named text columns as VARIANT: JSON objects and arrays parsed, other text as a JSON string."""
    return users.select(*[promoted_json(F.col(c)).alias(c) if c in columns else F.col(c) for c in users.columns])
