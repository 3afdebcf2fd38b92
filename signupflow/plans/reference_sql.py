"""Reference SQL for DuckDB over the landed tables, registered as views under their names.

Each constant states, independently of the Spark code, what one job returns: the
payload is decoded with DuckDB's own JSON functions and the same strict event-time
rule. Tests run both and compare the rows.
"""

from __future__ import annotations

from signupflow.schemas import EVENT_FIELDS

_ISO = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})?$"
_ZONE = r"(Z|[+-]\d{2}:\d{2})$"


def _event_time(text: str) -> str:
    return (
        f"CASE WHEN regexp_matches({text}, '{_ISO}') THEN try_cast(CASE WHEN regexp_matches({text}, '{_ZONE}') "
        f"THEN {text} ELSE {text} || 'Z' END AS TIMESTAMPTZ) END"
    )


def _field(name: str) -> str:
    text = f"json_extract_string(doc, '$.{name}')"
    value = _event_time(text) if name == "timestamp" else text
    return f'CASE WHEN reason IS NULL THEN {value} END AS "{name}"'


# Common table expressions: `classified` (every message with its quarantine reason before
# the event-time check) and `events` (the thirteen decoded fields after the envelope).
DECODED_EVENTS = f"""
texts AS (
  SELECT *, try(decode(value)) AS txt FROM signup_messages
),
docs AS (
  SELECT *, CASE WHEN coalesce(json_valid(txt), false) THEN txt END AS json_doc FROM texts
),
classified AS (
  SELECT topic, "partition", "offset", "timestamp" AS broker_time, value,
    CASE WHEN json_type(json_doc) = 'OBJECT' THEN json_doc END AS doc,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN octet_length(value) = 0 THEN 'empty'
         WHEN txt IS NULL THEN 'invalid_utf8'
         WHEN json_doc IS NULL THEN 'not_json'
         WHEN json_type(json_doc) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM docs
),
events AS (
  SELECT topic, "partition", "offset", broker_time, reason,
    {", ".join(_field(f) for f in EVENT_FIELDS)}
  FROM classified
)
"""

_MINUTE = "to_timestamp(floor(epoch_us(\"timestamp\") / 60000000) * 60)"
_HOUR = "to_timestamp(floor(epoch_us(\"timestamp\") / 3600000000) * 3600)"
_BROKER_HOUR = "to_timestamp(floor(epoch_us(broker_time) / 3600000000) * 3600)"


def _window_counts(bucket: str, width: str) -> str:
    return f"""
WITH {DECODED_EVENTS}
SELECT {bucket} AS window_start, {bucket} + INTERVAL {width} AS window_end,
       count(*) FILTER (WHERE gender = 'male') AS male_count,
       count(*) FILTER (WHERE gender = 'female') AS female_count,
       count(*) AS total_count
FROM events WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2
"""


# Male, female and total sign-ups per one-minute event-time window.
GENDER_WINDOW_COUNTS = _window_counts(_MINUTE, "1 MINUTE")

# The same per one-hour window.
GENDER_HOURLY_COUNTS = _window_counts(_HOUR, "1 HOUR")

# Sign-ups per one-minute window and gender value as sent.
CATEGORY_WINDOW_COUNTS = f"""
WITH {DECODED_EVENTS}
SELECT {_MINUTE} AS window_start, {_MINUTE} + INTERVAL 1 MINUTE AS window_end, gender,
       count(*) AS signups
FROM events WHERE "timestamp" IS NOT NULL
GROUP BY 1, 2, 3
"""

# Messages quarantined with their reason, event-time check included.
QUARANTINE_BAD_MESSAGES = f"""
WITH {DECODED_EVENTS}
SELECT "partition", "offset",
       coalesce(c.reason, CASE WHEN {_event_time("json_extract_string(doc, '$.timestamp')")} IS NULL
                              THEN 'no_event_time' END) AS reason,
       value
FROM classified c
WHERE coalesce(c.reason, CASE WHEN {_event_time("json_extract_string(doc, '$.timestamp')")} IS NULL
                              THEN 'no_event_time' END) IS NOT NULL
"""

_UNIQUE = """
unique_events AS (
  SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY topic, "partition", "offset") = 1
)
"""

# Per broker hour: exact lag statistics over distinct positions with an event time.
EVENT_LAG_STATS = f"""
WITH {DECODED_EVENTS}, {_UNIQUE}
SELECT {_BROKER_HOUR} AS hour_start, count(*) AS messages,
       min(lag) AS min_lag, avg(lag) AS avg_lag, max(lag) AS max_lag
FROM (SELECT broker_time, (epoch_us(broker_time) - epoch_us("timestamp")) / 1000000.0 AS lag
      FROM unique_events WHERE "timestamp" IS NOT NULL)
GROUP BY 1
"""

# Messages whose event time trails broker time by more than two minutes.
LATE_EVENTS_REPORT = f"""
WITH {DECODED_EVENTS}, {_UNIQUE}
SELECT "partition", "offset", "timestamp" AS event_time, broker_time,
       (epoch_us(broker_time) - epoch_us("timestamp")) / 1000000.0 AS lateness_seconds
FROM unique_events
WHERE "timestamp" IS NOT NULL AND (epoch_us(broker_time) - epoch_us("timestamp")) > 120000000
"""

_EMAIL = r"lower(regexp_replace(email, '^\s+|\s+$', '', 'g'))"

# Per normalized email: messages, distinct ids, first and last event time.
REPEAT_SIGNUPS_BY_EMAIL = f"""
WITH {DECODED_EVENTS}, {_UNIQUE}
SELECT {_EMAIL} AS email, count(*) AS signups, count(DISTINCT id) AS distinct_ids,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM unique_events WHERE email IS NOT NULL
GROUP BY 1
"""

# Per event-time hour: sign-ups and exact distinct normalized emails.
DISTINCT_EMAILS_PER_HOUR = f"""
WITH {DECODED_EVENTS}
SELECT {_HOUR} AS hour_start, count(*) AS signups, count(DISTINCT {_EMAIL}) AS distinct_emails
FROM events WHERE "timestamp" IS NOT NULL AND email IS NOT NULL
GROUP BY 1
"""

# One final count per window from the stored partial documents.
COMPACT_PARTIAL_COUNTS = """
SELECT "window"."start" AS window_start, max("window"."end") AS window_end,
       coalesce(sum(male_count), 0) AS male_count, coalesce(sum(female_count), 0) AS female_count,
       coalesce(sum(total_count), 0) AS total_count, count(*) AS documents,
       count(*) FILTER (WHERE male_count IS NULL OR female_count IS NULL) AS incomplete
FROM gender_count_docs
GROUP BY 1
"""

# Daily totals of the stored count documents.
ROLLUP_COUNTS_DAILY = """
SELECT CAST(to_timestamp(floor(epoch_us("window"."start") / 86400000000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       coalesce(sum(male_count), 0) AS male_count, coalesce(sum(female_count), 0) AS female_count,
       coalesce(sum(total_count), 0) AS total_count, count(DISTINCT "window"."start") AS windows
FROM gender_count_docs
GROUP BY 1
"""

# Delivered reports per topic partition and failed ones per topic.
PUBLISH_AUDIT = """
SELECT topic, CASE WHEN error IS NULL THEN "partition" END AS "partition",
       count(*) FILTER (WHERE error IS NULL) AS delivered,
       count(*) FILTER (WHERE error IS NOT NULL) AS failed,
       min("offset") FILTER (WHERE error IS NULL) AS min_offset,
       max("offset") FILTER (WHERE error IS NULL) AS max_offset
FROM delivery_reports
GROUP BY 1, 2
"""

# The latest document per id (NULL time oldest, ties by smallest doc_id).
LATEST_USER_SNAPSHOT = """
SELECT doc_id, id, first_name, last_name, gender, address, post_code, email, username, dob,
       registered_date, phone, picture, "timestamp"
FROM user_docs WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY "timestamp" DESC NULLS LAST, doc_id) = 1
"""

_BATCH = "CAST(floor((epoch_us(broker_time) - epoch_us(TIMESTAMPTZ '2026-03-02 00:00:00+00')) / 60000000) AS BIGINT)"

# Each id kept once at its first position; messages without an id all kept.
DEDUPE_REDELIVERED_MESSAGES = f"""
WITH {DECODED_EVENTS}, {_UNIQUE}
SELECT "partition", "offset", id, "timestamp" AS event_time FROM unique_events WHERE id IS NULL
UNION ALL
SELECT "partition", "offset", id, "timestamp" AS event_time FROM unique_events WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY broker_time, "partition", "offset") = 1
"""

# The ten emails with the most sign-ups, ties by email.
TOP_REPEAT_SIGNUP_EMAILS = f"""
WITH {DECODED_EVENTS}, {_UNIQUE},
per_email AS (
  SELECT {_EMAIL} AS email, count(*) AS signups, count(DISTINCT id) AS distinct_ids
  FROM unique_events WHERE email IS NOT NULL GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY signups DESC, email) AS INTEGER) AS rank, email, signups, distinct_ids
FROM per_email ORDER BY signups DESC, email LIMIT 10
"""

_REASON = f"""coalesce(reason, CASE WHEN {_event_time("json_extract_string(doc, '$.timestamp')")} IS NULL
                                THEN 'no_event_time' END)"""

# Quarantine reasons (NULL for good rows) per broker hour with their share.
DECODE_ERROR_RATE_PER_HOUR = f"""
WITH {DECODED_EVENTS},
per_reason AS (
  SELECT {_BROKER_HOUR} AS hour_start, {_REASON} AS reason, count(*) AS messages FROM classified GROUP BY 1, 2
)
SELECT hour_start, reason, messages, messages / sum(messages) OVER (PARTITION BY hour_start) AS share FROM per_reason
"""

# Per broker hour and decoded field: messages and those carrying a value.
FIELD_COMPLETENESS_PER_HOUR = f"""
WITH {DECODED_EVENTS},
wide AS (
  SELECT {_BROKER_HOUR} AS hour_start, count(*) AS messages,
         {", ".join(f'count("{f}") AS "{f}"' for f in EVENT_FIELDS)}
  FROM events GROUP BY 1
)
{" UNION ALL ".join(f"SELECT hour_start, '{f}' AS field, messages, \"{f}\" AS filled FROM wide" for f in EVENT_FIELDS)}
"""

# Runs of missing offsets inside each topic partition.
OFFSET_GAP_REPORT = """
WITH pos AS (SELECT DISTINCT topic, "partition", "offset" FROM signup_messages),
nxt AS (SELECT topic, "partition", "offset", lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS next_offset FROM pos)
SELECT topic, "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end, next_offset - "offset" - 1 AS missing
FROM nxt WHERE next_offset - "offset" > 1
"""

# Topic positions matched against delivered reports.
RECONCILE_DELIVERIES = """
WITH delivered AS (
  SELECT topic, "partition", "offset", min(reported_at) AS reported_at FROM delivery_reports
  WHERE error IS NULL AND "partition" IS NOT NULL AND "offset" IS NOT NULL GROUP BY 1, 2, 3
), on_topic AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS broker_time FROM signup_messages
)
SELECT coalesce(d.topic, t.topic) AS topic, coalesce(d."partition", t."partition") AS "partition",
       coalesce(d."offset", t."offset") AS "offset",
       CASE WHEN d.topic IS NOT NULL AND t.topic IS NOT NULL THEN 'matched'
            WHEN t.topic IS NOT NULL THEN 'unreported' ELSE 'missing' END AS status,
       d.reported_at, t.broker_time
FROM delivered d FULL OUTER JOIN on_topic t
  ON d.topic = t.topic AND d."partition" = t."partition" AND d."offset" = t."offset"
"""

_RECOUNT = f"""
recount AS (
  SELECT {_MINUTE} AS window_start,
         count(*) FILTER (WHERE gender = 'male') AS male_count,
         count(*) FILTER (WHERE gender = 'female') AS female_count, count(*) AS total_count
  FROM events WHERE "timestamp" IS NOT NULL GROUP BY 1
), stored AS (
  SELECT "window"."start" AS window_start, coalesce(sum(male_count), 0) AS male_count,
         coalesce(sum(female_count), 0) AS female_count, coalesce(sum(total_count), 0) AS total_count
  FROM gender_count_docs GROUP BY 1
)
"""

# Windows where the compacted count store and a recount of the topic disagree.
RECONCILE_WINDOW_COUNTS = f"""
WITH {DECODED_EVENTS}, {_RECOUNT}
SELECT coalesce(s.window_start, r.window_start) AS window_start,
       coalesce(s.male_count, 0) AS stored_male, coalesce(s.female_count, 0) AS stored_female,
       coalesce(s.total_count, 0) AS stored_total, coalesce(r.male_count, 0) AS recomputed_male,
       coalesce(r.female_count, 0) AS recomputed_female, coalesce(r.total_count, 0) AS recomputed_total,
       coalesce(s.total_count, 0) - coalesce(r.total_count, 0) AS total_diff
FROM stored s FULL OUTER JOIN recount r ON s.window_start = r.window_start
WHERE coalesce(s.male_count, 0) <> coalesce(r.male_count, 0) OR coalesce(s.female_count, 0) <> coalesce(r.female_count, 0)
   OR coalesce(s.total_count, 0) <> coalesce(r.total_count, 0)
"""

# The count store after upserting the topic's per-minute counts by window.
UPSERT_WINDOW_COUNTS = f"""
WITH {DECODED_EVENTS}, {_RECOUNT}
SELECT coalesce(r.window_start, s.window_start) AS window_start,
       coalesce(r.window_start, s.window_start) + INTERVAL 1 MINUTE AS window_end,
       CASE WHEN r.window_start IS NOT NULL THEN r.male_count ELSE s.male_count END AS male_count,
       CASE WHEN r.window_start IS NOT NULL THEN r.female_count ELSE s.female_count END AS female_count,
       CASE WHEN r.window_start IS NOT NULL THEN r.total_count ELSE s.total_count END AS total_count,
       CASE WHEN r.window_start IS NOT NULL THEN 'topic' ELSE 'store' END AS source
FROM stored s FULL OUTER JOIN recount r ON s.window_start = r.window_start
"""

_PER_BATCH = f"""
per_batch AS (
  SELECT {_BATCH} AS batch_id, {_MINUTE} AS window_start, {_MINUTE} + INTERVAL 1 MINUTE AS window_end,
         count(*) FILTER (WHERE gender = 'male') AS male_count,
         count(*) FILTER (WHERE gender = 'female') AS female_count, count(*) AS total_count
  FROM events
  WHERE "timestamp" IS NOT NULL AND broker_time >= TIMESTAMPTZ '2026-03-02 00:00:00+00'
  GROUP BY 1, 2, 3
)
"""

# Counts per replayed one-minute batch and window, each batch alone.
COUNT_SIGNUPS_PER_BATCH = f"""
WITH {DECODED_EVENTS}, {_PER_BATCH}
SELECT * FROM per_batch
"""

# The 20 earliest windows of each batch, ranked.
PREVIEW_WINDOWS = f"""
WITH {DECODED_EVENTS}, {_PER_BATCH}
SELECT batch_id, CAST(row_number() OVER (PARTITION BY batch_id ORDER BY window_start) AS INTEGER) AS rank,
       window_start, window_end, male_count, female_count, total_count
FROM per_batch
QUALIFY rank <= 20
"""

_JUDGED = f"""
batch_windows AS (
  SELECT {_BATCH} AS batch_id, {_MINUTE} AS window_start,
         count(*) FILTER (WHERE gender = 'male') AS male_count,
         count(*) FILTER (WHERE gender = 'female') AS female_count, count(*) AS total_count,
         max("timestamp") AS max_event_time
  FROM events WHERE "timestamp" IS NOT NULL GROUP BY 1, 2
), marks AS (
  SELECT batch_id, max(max_event_time) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - INTERVAL 2 MINUTE AS watermark
  FROM (SELECT batch_id, max(max_event_time) AS max_event_time FROM batch_windows GROUP BY 1)
), judged AS (
  SELECT b.*, m.watermark, coalesce(b.window_start + INTERVAL 1 MINUTE <= m.watermark, false) AS late
  FROM batch_windows b JOIN marks m USING (batch_id)
), kept AS (
  SELECT window_start, window_start + INTERVAL 1 MINUTE AS window_end, sum(male_count)::BIGINT AS male_count,
         sum(female_count)::BIGINT AS female_count, sum(total_count)::BIGINT AS total_count
  FROM judged WHERE NOT late GROUP BY 1, 2
)
"""

# Per batch: the watermark in force and the rows it drops as late.
WATERMARK_DROPPED_ROWS = f"""
WITH {DECODED_EVENTS}, {_JUDGED}
SELECT batch_id, max(watermark) AS watermark, sum(total_count)::BIGINT AS dropped FROM judged WHERE late GROUP BY 1
"""

# Final counts per window of the watermarked update-mode count.
COUNT_SIGNUPS_UPDATE = f"""
WITH {DECODED_EVENTS}, {_JUDGED}
SELECT * FROM kept
"""

# Windows the watermarked append-mode count has closed.
COUNT_SIGNUPS_APPEND = f"""
WITH {DECODED_EVENTS}, {_JUDGED}
SELECT * FROM kept WHERE window_end <= (SELECT max(max_event_time) - INTERVAL 2 MINUTE FROM batch_windows)
"""

_USERNAME = "json_extract_string(doc, '$.username')"
_USERNAME_TIME = (
    f"CASE WHEN regexp_matches({_USERNAME}, '^\\d{{4}}(-\\d{{2}}(-\\d{{2}})?)?$') THEN try_cast("
    f"CASE length({_USERNAME}) WHEN 4 THEN {_USERNAME} || '-01-01' WHEN 7 THEN {_USERNAME} || '-01' "
    f"ELSE {_USERNAME} END || 'T00:00:00Z' AS TIMESTAMPTZ) END"
)

# Per intended field: rows with a value and those the original consumer schema loses.
SCHEMA_MISMATCH_REPORT = f"""
WITH {DECODED_EVENTS},
both_schemas AS (
  SELECT {", ".join(_field(f) for f in EVENT_FIELDS)},
         CASE WHEN reason IS NULL THEN json_extract_string(doc, '$._id') END AS w_id,
         CASE WHEN reason IS NULL THEN {_USERNAME_TIME} END AS w_username
  FROM classified
),
wide AS (
  SELECT {", ".join(f'count("{f}") AS "{f}_filled"' for f in EVENT_FIELDS)},
         count(*) FILTER (WHERE id IS NOT NULL AND w_id IS NULL) AS id_lost,
         count(*) FILTER (WHERE username IS NOT NULL AND w_username IS NULL) AS username_lost
  FROM both_schemas
)
{" UNION ALL ".join(
    f"SELECT '{f}' AS field, \"{f}_filled\" AS intended_filled, "
    + ("id_lost" if f == "id" else "username_lost" if f == "username" else f'"{f}_filled"' if f == "dob" else "0")
    + " AS lost FROM wide"
    for f in EVENT_FIELDS
)}
"""
