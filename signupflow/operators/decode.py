"""Decoding the sign-up topic into typed event rows.

`decode_messages` is the one place the payload is parsed. Callers name the event
fields they need, so a count job parses two keys rather than thirteen, and the
envelope columns they keep (the envelope `timestamp` comes back as `broker_time`).

The decoded fields leave through `inline(array(struct(...)))`. Catalyst pushes a filter
through a projection by substituting the projected expressions, so a later
`timestamp IS NOT NULL` (or the null check `window()` adds) would otherwise be
rewritten into a second and third parse of every payload below the projection. A
filter cannot move below the generator, so each payload is parsed once; filters on
envelope columns still reach the Parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signupflow.functions import payload as P
from signupflow.schemas import AS_WRITTEN_FIELDS, EVENT_FIELDS

INTENDED = "intended"
AS_WRITTEN = "as_written"

POSITION = ["topic", "partition", "offset"]


def position_text() -> Column:
    """A message's position as `<topic>/<partition>/<offset>`, different for every message of a topic."""
    return F.concat_ws("/", *POSITION)


def _envelope(keep: Sequence[str]) -> list[Column]:
    return [F.col(c).alias("broker_time") if c == "timestamp" else F.col(c) for c in keep]


def decode_messages(
    messages: DataFrame,
    fields: Sequence[str] | None = None,
    keep: Sequence[str] = (),
    layout: str = INTENDED,
    digits: bool = True,
) -> DataFrame:
    """One row per message with the chosen decoded fields after the kept envelope columns.

    `layout="intended"` reads the thirteen keys the publisher writes. `layout="as_written"`
    reproduces the original consumer: `_id` instead of `id`, `username` typed as a time
    and no `dob`. A payload that is NULL, empty, not UTF-8 or not one JSON object gives
    NULL in every field. Jobs that read no numbers may give up their exact `digits` for speed.
    """
    if fields is None:
        fields = EVENT_FIELDS if layout == INTENDED else AS_WRITTEN_FIELDS
    fields = list(fields)
    kept = ["broker_time" if c == "timestamp" else c for c in keep]
    parsed = messages.select(*_envelope(keep), P.payload_documents(F.col("value"), fields, digits).alias("_docs"), P.payload_seal(F.col("value")).alias("_seal"))
    raw = parsed.select(*kept, P.single_document(F.col("_docs"), F.col("_seal")).alias("_raw"))
    out = []
    for f in fields:
        text = P.field_text(F.col("_raw"), f)
        if f == "timestamp":
            out.append(P.event_time(text).alias(f))
        elif layout == AS_WRITTEN and f == "username":
            out.append(P.username_as_time(text).alias(f))
        else:
            out.append(text.alias(f))
    return raw.select(*kept, _once(out))


def _once(columns: list[Column]) -> Column:
    """The columns as generator output, so filters on them stay above their computation."""
    return F.inline(F.array(F.struct(*columns)))


def classify_messages(messages: DataFrame, keep: Sequence[str] = ("partition", "offset", "value")) -> DataFrame:
    """Every message with the reason it must be quarantined, NULL for a good one.

    Reasons, first that applies: null_value, empty, invalid_utf8, not_json, not_object,
    no_event_time (the `timestamp` key missing, null or not ISO date and time).
    """
    value = F.col("value")
    payload_reason = P.payload_reason(value)
    time_text = F.from_json(P.payload_text(value), P.raw_schema(["timestamp"])).getField("timestamp")
    reason = F.coalesce(
        payload_reason,
        F.when(P.event_time(time_text).isNull(), F.lit(P.REASON_NO_TIME)),
    )
    return messages.select(*_envelope(keep), _once([reason.alias("reason")]))


def distinct_positions(df: DataFrame, position: Sequence[str] = POSITION) -> DataFrame:
    """Keep one row per topic position; rows sharing a position are copies of one message.

    Copies are equal in every column, and `df` holds the position plus values computed
    from the message alone, so a plain `distinct()` removes them. It is planned as a
    hash aggregate with no buffers, where `dropDuplicates` on the position would need a
    sort-based aggregate to carry the string columns.
    """
    missing = [c for c in position if c not in df.columns]
    if missing:
        raise ValueError(f"distinct_positions needs the position columns, missing {missing}")
    return df.distinct()
