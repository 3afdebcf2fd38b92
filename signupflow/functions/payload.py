"""Column functions that turn topic payload bytes into typed sign-up fields.

All of them are built-in Spark expressions, so they stay inside whole-stage code
generation and work the same on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from signupflow.functions import json_text as J
from signupflow.schemas import RAW_PAYLOAD_KEYS

# Event time as ISO-8601 date and time: optional fraction of up to six digits and an
# optional `Z` or `+hh:mm` offset.
ISO_DATE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?\z"
ZONE_SUFFIX = r"(Z|[+-]\d{2}:\d{2})\z"

# A user name read as a time by the original consumer: a year, a month or a day.
YEAR_MONTH_DAY = r"^\d{4}(-\d{2}(-\d{2})?)?\z"

# Reasons a payload cannot be decoded, in the order they are checked.
REASON_NULL = "null_value"
REASON_EMPTY = "empty"
REASON_UTF8 = "invalid_utf8"
REASON_NOT_JSON = "not_json"
REASON_NOT_OBJECT = "not_object"
REASON_NO_TIME = "no_event_time"


def payload_text(value: Column) -> Column:
    """Payload bytes read as UTF-8 text; invalid bytes become replacement characters."""
    return value.cast("string")


def valid_utf8(value: Column) -> Column:
    """True for valid UTF-8 bytes, false otherwise, NULL for a NULL payload."""
    return F.call_function("is_valid_utf8", value)


def payload_reason(value: Column) -> Column:
    """Why a payload is not one decodable JSON object, or NULL when it is.
    """
    text = payload_text(value)
    return (
        F.when(value.isNull(), F.lit(REASON_NULL))
        .when(F.octet_length(value) == 0, F.lit(REASON_EMPTY))
        .when(~valid_utf8(value), F.lit(REASON_UTF8))
        .when(~J.is_document(text), F.lit(REASON_NOT_JSON))
        .when(~text.rlike(r"^\s*\{"), F.lit(REASON_NOT_OBJECT))
    )


def raw_schema(keys: Iterable[str]) -> str:
    """DDL of a payload schema reading each given key as text."""
    return ", ".join(f"`{k}` STRING" for k in keys)


def payload_documents(value: Column, keys: Iterable[str] = RAW_PAYLOAD_KEYS, digits: bool = True) -> Column:
    """The payload parsed once, strictly, with the given keys as text; `single_document` takes the object out.

    Keys match case-sensitively, unknown keys are skipped, an object or array keeps its JSON
    text, and invalid UTF-8 never reaches the parser. Read the fields through `field_text`.
    """
    return J.sealed_objects(F.call_function("try_validate_utf8", value), raw_schema(keys), digits)


def single_document(docs: Column, seal: Column) -> Column:
    """The one object of a parsed payload with this `payload_seal`, NULL unless the payload is exactly that object."""
    return J.sealed_object(docs, seal)


def payload_seal(value: Column) -> Column:
    return J.seal(payload_text(value))


def field_text(raw: Column, key: str) -> Column:
    """Text of a payload key; a JSON number gives its digits as sent."""
    return J.unmarked(raw.getField(key))


def event_time(text: Column) -> Column:
    """Strict ISO-8601 event time; text without a zone is read as UTC, other text is NULL."""
    zoned = F.when(text.rlike(ZONE_SUFFIX), text).otherwise(F.concat(text, F.lit("Z")))
    return F.when(text.rlike(ISO_DATE_TIME), zoned.try_cast("timestamp"))


def username_as_time(text: Column) -> Column:
    """A user name typed as a time: `YYYY`, `YYYY-MM` or `YYYY-MM-DD` at midnight UTC."""
    padded = (
        F.when(F.length(text) == 4, F.concat(text, F.lit("-01-01")))
        .when(F.length(text) == 7, F.concat(text, F.lit("-01")))
        .otherwise(text)
    )
    return F.when(
        text.rlike(YEAR_MONTH_DAY), F.concat(padded, F.lit("T00:00:00Z")).try_cast("timestamp")
    )
