"""Column functions for comparing and rendering sign-up text fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from signupflow.functions.json_text import is_document


def normalized_email(email: Column) -> Column:
    """Email as compared across sign-ups: outer white space removed, lower-cased."""
    return F.lower(F.regexp_replace(email, r"^\s+|\s+$", ""))


def phone_digits(phone: Column, min_digits: int = 7) -> Column:
    """Digits of a phone number, or NULL when fewer than `min_digits` remain."""
    digits = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


def iso_text(ts: Column) -> Column:
    """Timestamp as ISO text without a zone, always to the microsecond (session zone UTC)."""
    return F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def json_kind(text: Column) -> Column:
    """'object' or 'array' when text is one complete JSON object or array, 'null' for NULL, else 'string'."""
    one_doc = is_document(text)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(one_doc & text.rlike(r"^\s*\{"), F.lit("object"))
        .when(one_doc & text.rlike(r"^\s*\["), F.lit("array"))
        .otherwise(F.lit("string"))
    )


def promoted_json(text: Column) -> Column:
    """A text field as a VARIANT: the parsed object or array, else the text as a JSON string.

    Of a repeated key the last value is kept, as `session.prepare` tells Spark.
    """
    kind = json_kind(text)
    parsed = F.call_function("try_parse_json", text)
    return F.when(kind.isin("object", "array") & parsed.isNotNull(), parsed).otherwise(text.cast("variant"))
