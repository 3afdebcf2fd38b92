"""Decoding edge cases on hand-built messages (all payloads here are made up for the test)."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from signupflow.operators import decode as D
from signupflow.schemas import ENVELOPE, EVENT_FIELDS

BASE = {
    "id": "0d1f5a8e-0000-4000-8000-000000000001",
    "first_name": "Zoë",
    "last_name": "Ünal",
    "gender": "female",
    "address": "12 Oak St, Alton, Kent, UK",
    "post_code": "00123",
    "email": "zoe@example.com",
    "username": "bluecat1",
    "dob": "1990-01-02T03:04:05.678Z",
    "registered_date": "2010-01-02T03:04:05.678Z",
    "phone": "555-0100",
    "picture": "https://example.com/p.jpg",
    "timestamp": "2024-01-01T00:00:05.123456",
}


def payload(**changes) -> bytes:
    body = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            body.pop(k, None)
        else:
            body[k] = v
    return json.dumps(body).encode()


def messages(spark, values):
    rows = [(None, v, "users_created", 0, i, dt.datetime(2024, 1, 1), 0) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def decode_one(spark, value, layout=D.INTENDED):
    return D.decode_messages(messages(spark, [value]), layout=layout).collect()[0].asDict()


@pytest.mark.parametrize(
    "value",
    [None, b"", b"junk", b'{"id": "x", "first_', b'[{"id": "x"}]', b'"text"', b"123", b"null", b'{"id": "x"} trailing',
     b"A\xff", b"{'id': 'x'}", b'{"id": NaN}', b'{"id": "a"}, {"id": "b"}', b'{"id": "a"}{"id": "b"}', b"   "],
    ids=["null", "empty", "junk", "cut_short", "array", "string", "number", "json_null", "trailing_text", "invalid_utf8",
         "single_quotes", "nan", "two_documents", "two_documents_joined", "blank"],
)
def test_undecodable_payload_gives_all_null_row(spark, value):
    row = decode_one(spark, value)
    assert set(row) == set(EVENT_FIELDS)
    assert all(v is None for v in row.values())


def test_empty_object_gives_all_null_row_and_is_not_quarantined_as_malformed(spark):
    row = decode_one(spark, b"{}")
    assert all(v is None for v in row.values())
    reason = D.classify_messages(messages(spark, [b"{}"])).collect()[0].reason
    assert reason == "no_event_time"


def test_fields_kept_exactly(spark):
    row = decode_one(spark, payload(gender=" Male ", first_name="Дарья"))
    assert row["gender"] == " Male "
    assert row["first_name"] == "Дарья"
    assert row["post_code"] == "00123"
    assert row["timestamp"] == dt.datetime(2024, 1, 1, 0, 0, 5, 123456)


def test_number_object_and_case_rules(spark):
    row = decode_one(spark, payload(post_code=12345, picture={"medium": "m.jpg"}, Gender="male", gender=..., cell="x"))
    assert row["post_code"] == "12345"
    assert json.loads(row["picture"]) == {"medium": "m.jpg"}
    assert row["gender"] is None
    assert row["id"] == BASE["id"]


def test_escaped_unicode_decodes(spark):
    raw = b'{"first_name": "Z\\u00f6e", "timestamp": "2024-01-01T00:00:05"}'
    row = decode_one(spark, raw)
    assert row["first_name"] == "Zöe"


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-01-01T00:00:05.123456", dt.datetime(2024, 1, 1, 0, 0, 5, 123456)),
        ("2024-01-01T00:00:05", dt.datetime(2024, 1, 1, 0, 0, 5)),
        ("2024-01-01T02:00:05+02:00", dt.datetime(2024, 1, 1, 0, 0, 5)),
        ("2024-01-01T00:00:05Z", dt.datetime(2024, 1, 1, 0, 0, 5)),
        ("2024-01-01", None),
        ("2024-01-01 00:00:05", None),
        ("1704067205", None),
        ("yesterday", None),
        ("", None),
        ("2024-01-01T00:00:05.1234567", None),
        ("2024-02-30T00:00:05", None),
    ],
)
def test_event_time_is_strict_iso(spark, text, expected):
    assert decode_one(spark, payload(timestamp=text))["timestamp"] == expected


def test_missing_or_null_event_time(spark):
    assert decode_one(spark, payload(timestamp=...))["timestamp"] is None
    assert decode_one(spark, payload(timestamp=None))["timestamp"] is None


@pytest.mark.parametrize(
    "username,expected",
    [
        ("word1", None),
        ("2024", dt.datetime(2024, 1, 1)),
        ("1987", dt.datetime(1987, 1, 1)),
        ("2024-03", dt.datetime(2024, 3, 1)),
        ("2024-03-04", dt.datetime(2024, 3, 4)),
        ("2024-13", None),
        ("20245", None),
    ],
)
def test_as_written_username_is_a_time(spark, username, expected):
    row = decode_one(spark, payload(username=username), layout=D.AS_WRITTEN)
    assert row["username"] == expected
    assert row["first_name"] == "Zoë"
    assert row["_id"] is None
    assert "dob" not in row


def test_as_written_reads_underscore_id(spark):
    row = decode_one(spark, payload(_id="abc"), layout=D.AS_WRITTEN)
    assert row["_id"] == "abc"


def test_quarantine_reasons_in_order(spark):
    values = [None, b"", b"A\xff", b"<html>502</html>", b'{"a": 1', b"[1, 2]", b'{"a": 1} x', payload(timestamp="bad"), payload(timestamp=...), payload()]
    got = [r.reason for r in D.classify_messages(messages(spark, values)).orderBy("offset").collect()]
    assert got == ["null_value", "empty", "invalid_utf8", "not_json", "not_json", "not_object", "not_json", "no_event_time", "no_event_time", None]


def test_decode_plan_parses_each_payload_once(spark):
    from signupflow.operators.counts import window_counts

    counts = window_counts(D.decode_messages(messages(spark, [payload()]), fields=["gender", "timestamp"]))
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert "HashAggregate" in plan and "partial_count" in plan


# Payloads made up for these tests: damaged documents, and numbers written in unusual ways.
STRAY = ['{"id": "1"}] x', '{"id": "1"}} x', '{"id": "1"}]', '{"id": "1"},', "{'id': '1'}", '{"id": "a\tb"}', '{"id": 012}']


@pytest.mark.parametrize("text", STRAY)
def test_text_that_is_not_exactly_one_document_is_refused_everywhere(spark, text):
    from signupflow.functions import profile, text as T

    rows = messages(spark, [text.encode()])
    assert set(D.decode_messages(rows).first()) == {None}
    assert D.classify_messages(rows).first().reason == "not_json"
    value = F.lit(text)
    seen = spark.range(1).select(T.json_kind(value), F.to_json(T.promoted_json(value)), profile.reply_variant(value)).first()
    assert seen[0] == "string" and json.loads(seen[1]) == text and seen[2] is None


def test_numbers_keep_their_digits(spark):
    long = "1234567890" * 4 + "12"
    text = '{"id": 12.50, "post_code": 1e3, "phone": %s, "dob": -0.10, "email": ":1.50,", "picture": {"a": [1.50, "2.0"], "b": 7}}' % long
    got = decode_one(spark, text.encode())
    assert [got[f] for f in ("id", "post_code", "phone", "dob", "email")] == ["12.50", "1e3", long, "-0.10", ":1.50,"]
    assert got["picture"] == '{"a":[1.50,"2.0"],"b":7}'


def test_replies_keep_digits_and_may_repeat_a_key(spark):
    from signupflow.functions import profile
    from signupflow.session import prepare

    prepare(spark)
    body = '{"x": 1, "x": 2, "results": [{"phone": 1.50, "email": "1.50", "location": {"postcode": %s}}]}' % ("9" * 42)
    reply = spark.createDataFrame([(body,)], "body string").select(profile.reply_variant(F.col("body")).alias("v"))
    got = reply.select(*[profile.leaf_text(F.col("v"), p) for p in ("phone", "email", "location.postcode")]).first()
    assert list(got) == ["1.50", "1.50", "9" * 42]


def test_results_are_counted_without_writing_them_back_to_json(spark):
    from signupflow.functions import profile

    # Made up for the test: replies whose results are missing, no array, or not all objects.
    want = {
        '{"results": []}': 0, '{"results": [null]}': 1, '{"results": [1, 2.50, [3, 4]]}': 3, '{"results": null}': None,
        '{"results": "[1, 2]"}': None, '{"results": {"0": 1}}': None, '{"results": 5}': None, "[1]": None, "null": None, "": None,
    }
    replies = spark.createDataFrame([(b,) for b in want], "body string")
    counted = replies.select("body", profile.result_count(profile.reply_variant(F.col("body"))).alias("n"))
    assert {r.body: r.n for r in counted.collect()} == want
    assert "to_json" not in counted._jdf.queryExecution().analyzed().toString()
