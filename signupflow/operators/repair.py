"""Finding the messages behind stored documents that lost their id, user name and birth date."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signupflow.schemas import EVENT_FIELDS

#: Fields that an old decoder lost, and those that tell which message a document came from.
LOST = ["id", "username", "dob"]
SHARED = [f for f in EVENT_FIELDS if f not in (*LOST, "timestamp")]


def message_candidates(topic: DataFrame) -> DataFrame:
    """One row per combination of `SHARED` fields and event time, with the lost fields if all its messages agree on them.

    However many messages share a combination, a document meets one row, so the join with the
    documents multiplies nothing.
    """
    lost = F.struct(*LOST)
    known = topic.where("id is not null and timestamp is not null").groupBy(*SHARED, "timestamp")
    found = known.agg(F.min(lost).alias("found"), F.max(lost).alias("_other"))
    return found.withColumn("agree", F.col("found").eqNullSafe(F.col("_other"))).drop("_other")


def repaired_documents(stored: DataFrame, topic: DataFrame) -> DataFrame:
    """Every stored document with a `status`, and with its lost fields where the topic tells them.

    `kept`: the document has an id. `repaired`: all messages equal to it in event time and in the
    nine other fields agree in id, user name and birth date. `ambiguous`: they differ.
    `unmatched`: there are none. A status given by an earlier repair stays with a document that
    has an id, so repairing again changes nothing.
    """
    candidates = message_candidates(topic).withColumnsRenamed({c: f"_{c}" for c in (*SHARED, "timestamp")})
    # Documents with an id look for nothing.
    looks = F.col("id").isNull() & (F.col("timestamp") == F.col("_timestamp"))
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in SHARED], looks)
    earlier = F.col("status") if "status" in stored.columns else F.lit(None).cast("string")
    status = (
        F.when(F.col("id").isNotNull(), F.coalesce(earlier, F.lit("kept")))
        .when(F.col("agree"), "repaired")
        .when(~F.col("agree"), "ambiguous")
        .otherwise("unmatched")
    )
    new = {c: F.when(F.col("id").isNull() & F.col("agree"), F.col("found").getField(c)).otherwise(F.col(c)) for c in LOST}
    rest = [c for c in stored.columns if c != "status"]
    return stored.join(candidates, same, "left").select(*[new.get(c, F.col(c)).alias(c) for c in rest], status.alias("status"))
