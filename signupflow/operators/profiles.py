"""Preparing landed profile replies for publishing: reject, flatten, build events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signupflow.functions import profile as PF
from signupflow.functions.text import iso_text

# Flat column name for each required leaf path of a profile.
FLAT_NAMES = {
    "gender": "gender",
    "name.first": "first_name",
    "name.last": "last_name",
    "location.street.number": "street_number",
    "location.street.name": "street_name",
    "location.city": "city",
    "location.state": "state",
    "location.country": "country",
    "location.postcode": "post_code",
    "email": "email",
    "login.username": "username",
    "dob.date": "dob",
    "registered.date": "registered_date",
    "phone": "phone",
    "picture.medium": "picture",
}


def judged_replies(replies: DataFrame, merge_copies: bool = True) -> DataFrame:
    """One row per source_id (landed copies merged) with the parsed reply and its reject reason."""
    unique = replies.dropDuplicates(["source_id"]) if merge_copies else replies
    parsed = unique.withColumn("_v", PF.reply_variant(F.col("body")))
    # As generator output the reason is computed once; a filter on it cannot be pushed into the parse.
    return parsed.select("*", F.inline(F.array(F.struct(PF.reject_reason(F.col("_v")).alias("reason")))))


def rejected(judged: DataFrame) -> DataFrame:
    """Replies the publisher must reject, with the first reason that applies."""
    return judged.where(F.col("reason").isNotNull()).select("source_id", "fetched_at", "reason")


def flattened(judged: DataFrame) -> DataFrame:
    """Accepted replies as one flat row of leaf texts from the first result."""
    v = F.col("_v")
    leaves = [PF.leaf_text(v, path).alias(name) for path, name in FLAT_NAMES.items()]
    ignored = (PF.result_count(v) - 1).cast("int").alias("ignored_results")
    return judged.where(F.col("reason").isNull()).select("source_id", "fetched_at", *leaves, ignored)


def signup_events(flat: DataFrame, publish_time=None, event_id=None) -> DataFrame:
    """Flat sign-up events as the publisher sends them.

    `id` is a fresh random UUID unless an id column is given (a source-derived id makes a
    replay publish the same ids); `timestamp` is the publish time, by default the query's
    current time.
    """
    id_col = F.expr("uuid()") if event_id is None else event_id
    ts_col = F.current_timestamp() if publish_time is None else publish_time
    address = PF.format_address(
        F.col("street_number"), F.col("street_name"), F.col("city"), F.col("state"), F.col("country")
    )
    return flat.select(
        "source_id",
        id_col.alias("id"),
        "first_name",
        "last_name",
        "gender",
        address.alias("address"),
        "post_code",
        "email",
        "username",
        "dob",
        "registered_date",
        "phone",
        "picture",
        ts_col.alias("timestamp"),
    )


def encode_events(events: DataFrame) -> DataFrame:
    """Keyless topic messages: the thirteen event fields as UTF-8 JSON, null fields kept.

    The event time is written as ISO text without a zone, to the microsecond.
    """
    fields = [c for c in events.columns if c not in ("source_id", "timestamp")]
    payload = F.struct(*[F.col(c) for c in fields], iso_text(F.col("timestamp")).alias("timestamp"))
    return events.select(
        F.lit(None).cast("binary").alias("key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
    )
