"""A catalogue of the keys that producers send, whatever the decoder expects."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signupflow.functions import json_text as J
from signupflow.functions.payload import payload_text
from signupflow.operators.decode import POSITION
from signupflow.schemas import EVENT_FIELDS

#: JSON type for the first word of a variant's schema; all that are not listed are numbers.
JSON_TYPES = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}


def payload_keys(value: Column) -> Column:
    """Every top-level key of a payload with its JSON type, each pair once; NULL unless it is one JSON object.

    The object is read as a map of variants, which keeps each value of a repeated key.
    """
    text = F.call_function("try_validate_utf8", value)
    seal = J.seal(payload_text(value))
    sealed = F.concat(F.lit("["), text, F.lit(f',{{"{J.SEAL}":"'), seal, F.lit('"}]'))
    objects = F.from_json(sealed, "ARRAY<MAP<STRING, VARIANT>>", J.STRICT_JSON)
    whole = F.get(objects, F.lit(1))
    is_object = text.rlike(r"^\s*\{") & F.map_contains_key(whole, J.SEAL) & (F.element_at(whole, J.SEAL).try_cast("string") == seal)
    return F.when(is_object, F.array_distinct(F.transform(F.map_entries(F.get(objects, F.lit(0))), _typed)))


def _typed(entry: Column) -> Column:
    shape = F.regexp_extract(F.call_function("schema_of_variant", entry["value"]), "^[A-Z]+", 0)
    names = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    kind = F.when(entry["value"].isNull(), "null").otherwise(F.coalesce(F.try_element_at(names, shape), F.lit("number")))
    return F.struct(entry["key"].alias("field"), kind.alias("json_type"))


def payload_catalog(messages: DataFrame) -> DataFrame:
    """One row per key and JSON type: messages holding it, their share, first and last broker time, and whether it is decoded.

    Copies of a message count once. Payloads that are not one JSON object take no part. Only
    keys and types move between machines, counted where they were read.
    """
    unique = messages.select(*POSITION, "timestamp", "value").distinct()
    # Through a generator, so that a filter on the keys does not parse the payload again.
    read = unique.select("timestamp", F.inline(F.array(F.struct(payload_keys(F.col("value")).alias("keys")))))
    # The entry without a name stands for the message itself and yields the number of all messages.
    itself = F.struct(F.lit(None).cast("string").alias("field"), F.lit("message").alias("json_type"))
    entries = read.where("keys is not null").select("timestamp", F.inline(F.array_append("keys", itself)))
    counted = entries.groupBy("field", "json_type").agg(
        F.count(F.lit(1)).alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    )
    every_message = counted.where("field is null").select("messages").scalar()
    return counted.where("field is not null").select(
        "field",
        "json_type",
        "messages",
        (F.col("messages") / every_message).alias("share"),
        "first_seen",
        "last_seen",
        F.col("field").isin(EVENT_FIELDS).alias("decoded"),
    )
