"""Schemas of the sign-up stream: topic envelope, decoded events and count documents."""

from __future__ import annotations

from pyspark.sql import types as T

# Columns of a stream source's message envelope, in the order a Kafka source yields them.
ENVELOPE = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The thirteen keys the publisher writes for one sign-up event, in payload order.
EVENT_FIELDS = [
    "id",
    "first_name",
    "last_name",
    "gender",
    "address",
    "post_code",
    "email",
    "username",
    "dob",
    "registered_date",
    "phone",
    "picture",
    "timestamp",
]

# Text fields of an event (every field but the event time).
EVENT_TEXT_FIELDS = EVENT_FIELDS[:-1]

# The twelve columns the original consumer decodes: `_id` instead of `id`,
# `username` read as a time and `dob` not read at all.
AS_WRITTEN_FIELDS = [
    "_id",
    "first_name",
    "last_name",
    "gender",
    "address",
    "post_code",
    "email",
    "username",
    "registered_date",
    "phone",
    "picture",
    "timestamp",
]

# Every decoded event column is nullable; the event time is a TIMESTAMP, the rest text.
EVENT = T.StructType(
    [T.StructField(f, T.StringType()) for f in EVENT_TEXT_FIELDS]
    + [T.StructField("timestamp", T.TimestampType())]
)

AS_WRITTEN = T.StructType(
    [
        T.StructField(f, T.TimestampType() if f in ("username", "timestamp") else T.StringType())
        for f in AS_WRITTEN_FIELDS
    ]
)

# Payload keys read from the wire before typing: all as text, so that numbers keep
# their digits, objects keep their JSON text and the event time can be parsed strictly.
RAW_PAYLOAD_KEYS = ["_id"] + EVENT_FIELDS

# Leaf paths of a landed profile reply that the publisher requires, in the order of
# the event fields they feed.
PROFILE_PATHS = [
    "gender",
    "name.first",
    "name.last",
    "location.street.number",
    "location.street.name",
    "location.city",
    "location.state",
    "location.country",
    "location.postcode",
    "email",
    "login.username",
    "dob.date",
    "registered.date",
    "phone",
    "picture.medium",
]

WINDOW = T.StructType(
    [T.StructField("start", T.TimestampType()), T.StructField("end", T.TimestampType())]
)

# One document of the per-window count store.
COUNT_DOC = T.StructType(
    [
        T.StructField("window", WINDOW),
        T.StructField("male_count", T.LongType()),
        T.StructField("female_count", T.LongType()),
        T.StructField("total_count", T.LongType()),
    ]
)

TOPIC = "users_created"


def stored(rows: T.StructType) -> T.StructType:
    """Schema of a stream job's store: the rows and the batch, query and micro-batch that wrote them."""
    batch = [("batch_id", T.LongType()), ("run", T.StringType()), ("epoch", T.LongType())]
    return T.StructType([*rows.fields, *[T.StructField(n, t) for n, t in batch]])
