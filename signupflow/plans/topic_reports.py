"""Batch reports over the whole landed topic.

Each function takes a session and the data folder holding the landed tables and
returns a lazy DataFrame. Decoding parses only the payload keys a report needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signupflow.operators import decode as D
from signupflow.operators import catalog, dedupe, demographics, emails, identity, name_gender, quality, volume
from signupflow.operators.decode import AS_WRITTEN, INTENDED
from signupflow.schemas import EVENT_FIELDS
from signupflow.session import checkpoint_root, prepare
from signupflow.sources.tables import read_messages

POSITION_KEEP = ("topic", "partition", "offset", "timestamp")


def decoded_topic(spark: SparkSession, data_dir: str, fields=None, keep=(), layout: str = INTENDED, digits: bool = True) -> DataFrame:
    """The landed topic decoded into the chosen fields, after the kept envelope columns."""
    prepare(spark)
    return D.decode_messages(read_messages(spark, data_dir), fields=fields, keep=keep, layout=layout, digits=digits)


def unique_messages(spark: SparkSession, data_dir: str, fields) -> DataFrame:
    """One decoded row per topic position, with `partition`, `offset` and `broker_time`."""
    rows = decoded_topic(spark, data_dir, fields=fields, keep=POSITION_KEEP)
    return D.distinct_positions(rows)


def ingest_users_as_written(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic decoded with the original consumer's schema: `_id`, user name as a time, no `dob`."""
    return decoded_topic(spark, data_dir, layout=AS_WRITTEN)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages that cannot be decoded or carry no usable event time, each with its reason."""
    prepare(spark)
    classified = D.classify_messages(read_messages(spark, data_dir), keep=("partition", "offset", "value"))
    return classified.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "value")


def decode_error_rate_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker hour: messages per quarantine reason (NULL for good ones) and their share."""
    prepare(spark)
    classified = D.classify_messages(read_messages(spark, data_dir), keep=("timestamp",))
    return quality.decode_error_rate(classified)


def field_completeness_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker hour and decoded field: messages, and those where the field has a value."""
    return quality.field_completeness(decoded_topic(spark, data_dir, keep=("timestamp",)))


def schema_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per intended field: how often it has a value and how often the as-written schema loses it."""
    prepare(spark)
    messages = read_messages(spark, data_dir)
    parsed = messages.select(D.P.payload_documents(F.col("value")).alias("_docs"), D.P.payload_seal(F.col("value")).alias("_seal"))
    raw = parsed.select(D.P.single_document(F.col("_docs"), F.col("_seal")).alias("_raw"))
    cols = []
    for f in EVENT_FIELDS:
        text = F.col("_raw").getField(f)
        cols.append((D.P.event_time(text) if f == "timestamp" else text).alias(f"i_{f}"))
    for f in ["_id", "username", "timestamp"]:
        text = F.col("_raw").getField(f)
        if f == "username":
            cols.append(D.P.username_as_time(text).alias("w_username"))
        elif f == "timestamp":
            cols.append(D.P.event_time(text).alias("w_timestamp"))
        else:
            cols.append(text.alias("w__id"))
    same = [f for f in EVENT_FIELDS if f not in ("id", "username", "dob", "timestamp")]
    cols += [F.col("_raw").getField(f).alias(f"w_{f}") for f in same]
    return quality.schema_loss(raw.select(*cols))


def event_lag_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker hour: exact count, min, mean and max of broker time minus event time."""
    return quality.lag_stats(unique_messages(spark, data_dir, ["timestamp"]))


def event_lag_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per broker hour: approximate p50, p95 and p99 of the event-to-broker lag."""
    return quality.lag_percentiles(unique_messages(spark, data_dir, ["timestamp"]))


def late_events_report(spark: SparkSession, data_dir: str, delay_seconds: float = 120.0) -> DataFrame:
    """Messages whose event time trails broker time by more than the watermark delay."""
    return quality.late_events(unique_messages(spark, data_dir, ["timestamp"]), delay_seconds)


def dedupe_redelivered_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sign-up id kept once, at its first position; messages without an id all kept."""
    rows = decoded_topic(spark, data_dir, fields=["id", "timestamp"], keep=POSITION_KEEP)
    first = dedupe.first_per_id(rows, carry=["timestamp"])
    return first.select("partition", "offset", "id", F.col("timestamp").alias("event_time"))


def repeat_signups_by_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per normalized email: sign-ups, distinct ids, first and last event time."""
    return emails.repeat_signups(unique_messages(spark, data_dir, ["id", "email", "timestamp"]))


def top_repeat_signup_emails(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The k emails with the most sign-ups, ranked."""
    return emails.top_emails(repeat_signups_by_email(spark, data_dir), k)


def distinct_emails_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per event-time hour: sign-ups and the exact number of distinct emails."""
    return emails.distinct_emails_per_hour(decoded_topic(spark, data_dir, fields=["email", "timestamp"]))


def distinct_emails_per_hour_approx(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per event-time hour: sign-ups and a HyperLogLog++ estimate of distinct emails."""
    return emails.distinct_emails_per_hour(decoded_topic(spark, data_dir, fields=["email", "timestamp"]), approx_rsd=rsd)


def heavy_hitter_emails_approx(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Emails holding at least `share` of all messages with an email, from bounded summaries."""
    rows = unique_messages(spark, data_dir, ["email"])
    normalized = rows.where(F.col("email").isNotNull()).select(
        emails.normalized_email(F.col("email")).alias("email")
    )
    return emails.heavy_hitters(normalized, share)


def link_user_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-up ids grouped into people by shared email or phone, directly or transitively."""
    checkpoint_root(spark)
    return identity.identity_groups(decoded_topic(spark, data_dir, fields=["id", "email", "phone"]))


def gender_from_first_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender predicted from the first name for every sign-up id, learned from labelled ids."""
    events = decoded_topic(spark, data_dir, fields=["id", "first_name", "gender"])
    return name_gender.gender_from_first_name(events)


def payload_schema_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key that producers send, with its JSON types and when each was seen."""
    prepare(spark)
    return catalog.payload_catalog(read_messages(spark, data_dir))


def signup_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male, female and total sign-ups by country and age group; repeated deliveries count once."""
    fields = ["gender", "address", "dob", "timestamp"]
    rows = decoded_topic(spark, data_dir, fields=["id", *fields], keep=POSITION_KEEP)
    return demographics.demographics(dedupe.first_per_id(rows, carry=fields).where("id is not null"))


def signup_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages per hour against the same hour of earlier days, with outages and floods marked."""
    prepare(spark)
    messages = read_messages(spark, data_dir).select(*D.POSITION, F.col("timestamp").alias("broker_time"))
    return volume.volume_alerts(D.distinct_positions(messages))
