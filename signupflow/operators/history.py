"""Every version of a user's details, with the time it was valid.

The store keeps each version ever seen, also those that repeat the details before them: a late
version that arrives between two equal ones makes the second a change. Periods are derived
from the stored versions, so the order in which versions arrive doesn't matter.

A user may own a large part of all versions. Versions are compared inside one hour of a user,
and hours through their first and last version alone, so no task holds a whole user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signupflow.schemas import EVENT_TEXT_FIELDS

DETAILS = [f for f in EVENT_TEXT_FIELDS if f != "id"]

#: Which of several versions with one time counts: the smallest of these.
PRECEDENCE = "struct<source: int, partition: int, offset: bigint, doc_id: string>"


def _versions(events: DataFrame, precedence: Column) -> DataFrame:
    known = events.where("id is not null and timestamp is not null")
    return known.select("id", "timestamp", precedence.cast(PRECEDENCE).alias("precedence"), F.struct(*DETAILS).alias("details"))


def message_versions(events: DataFrame) -> DataFrame:
    """Versions from decoded messages with their partition and offset; the latest position counts."""
    return _versions(events, F.struct(F.lit(0), -F.col("partition"), -F.col("offset"), F.lit(None)))


def document_versions(docs: DataFrame) -> DataFrame:
    """Versions from stored documents, which give way to messages; the smallest doc_id counts."""
    return _versions(docs, F.struct(F.lit(1), F.lit(0), F.lit(0), F.col("doc_id")))


def merge_versions(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """One version per user and time out of both."""
    both = stored.unionByName(incoming)
    first = both.groupBy("id", "timestamp").agg(F.min(F.struct("precedence", "details")).alias("v"))
    return first.select("id", "timestamp", "v.precedence", "v.details")


def periods(versions: DataFrame) -> DataFrame:
    """Each change of a user's details with valid_from and valid_to, NULL for the details in force."""
    hour = ["id", "_hour"]
    inside = Window.partitionBy(*hour).orderBy("timestamp")
    hours = Window.partitionBy("id").orderBy("_hour")
    rows = versions.select("id", "timestamp", "details", F.date_trunc("hour", "timestamp").alias("_hour"))

    last = rows.groupBy(*hour).agg(F.max_by("details", "timestamp").alias("_last"))
    earlier = last.select(*hour, F.lag("_last").over(hours).alias("_earlier"))
    before = F.coalesce("_before", "_earlier")
    changes = rows.withColumn("_before", F.lag("details").over(inside)).join(earlier, hour).where(~before.eqNullSafe(F.col("details")))
    changes = changes.select(*hour, "timestamp", "details")

    first = changes.groupBy(*hour).agg(F.min("timestamp").alias("_first"))
    later = first.select(*hour, F.lead("_first").over(hours).alias("_later"))
    ended = changes.withColumn("_next", F.lead("timestamp").over(inside)).join(later, hour)
    return ended.select("id", F.col("timestamp").alias("valid_from"), F.coalesce("_next", "_later").alias("valid_to"), "details.*")
