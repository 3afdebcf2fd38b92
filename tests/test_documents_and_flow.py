"""Document delivery, landed topic positions, the whole flow, and reports over keys and people.

All messages, names and replies here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest
from pyspark.sql import functions as F

from signupflow.functions import profile
from signupflow.operators import catalog, demographics, repair
from signupflow.plans import store_jobs, topic_reports
from signupflow.schemas import ENVELOPE, EVENT, EVENT_FIELDS
from signupflow.sinks.stores import MongoStore
from signupflow.sources.tables import read_messages
from signupflow.streaming import delivery
from signupflow.streaming import jobs as J
from signupflow.streaming.flow import SignupFlow
from signupflow.streaming.topic_files import land_messages

NOON = dt.datetime(2024, 1, 1, 12)


def messages(spark, values, first=0):
    rows = [(None, v, "t", k % 2, first + k, NOON + dt.timedelta(seconds=k), 0) for k, v in enumerate(values)]
    return spark.createDataFrame(rows, ENVELOPE)


def event(name, second, gender="male"):
    return json.dumps({"id": name, "gender": gender, "timestamp": f"2024-01-01T11:00:{second:02}"}).encode()


def contents(df):
    return sorted(map(repr, df.collect()))


def test_delivering_again_changes_nothing(spark, scratch):
    sent = [event("a", 1), event("a", 1), event(None, 2, "female"), event(None, 2, "female"), b"junk", None, event("b", 3)]
    rows = messages(spark, sent)
    rows.union(rows.limit(3)).coalesce(1).write.parquet(f"{scratch}/topic")

    def deliver(run, **source):
        delivery.deliver_documents(
            spark, J.StreamSource(path=f"{scratch}/topic", **source), f"{scratch}/db", f"{scratch}/{run}", trigger="available_now"
        )
        read = [spark.read.parquet(delivery.collection_path(f"{scratch}/db", "UserData", c)) for c in ("User", "GenderCounts")]
        return [contents(df.drop("run", "epoch")) for df in read], read

    first, (users, counts) = deliver("one")
    assert users.count() == len(sent) == users.select("_id").where("_id is not null").distinct().count()
    assert sorted(r.id for r in users.where("id is not null").collect()) == ["a", "a", "b"]
    assert [(r.window.start, r.male_count, r.female_count, r.total_count) for r in counts.collect()] == [(dt.datetime(2024, 1, 1, 11), 3, 2, 5)]
    assert deliver("one")[0] == first
    messages(spark, [event("c", 4)], first=100).union(rows).coalesce(1).write.mode("append").parquet(f"{scratch}/topic")
    again, (users, counts) = deliver("two", max_per_trigger=1)
    assert users.count() == len(sent) + 1 and set(first[0]) < set(again[0])
    assert counts.agg(F.sum("total_count")).first()[0] == 6
    with pytest.raises(ValueError):
        delivery.deliver_documents(spark, J.StreamSource(path=scratch), scratch, scratch, store_format="csv")


def test_mongo_documents_are_replaced_by_their_id():
    options = MongoStore("mongodb://host", "db", "users").options()
    assert (options["operationType"], options["idFieldList"], options["upsertDocument"]) == ("replace", "_id", "true")


def test_landed_positions_are_never_used_twice(spark, scratch):
    spark.sparkContext.setCheckpointDir(f"{scratch}/checkpoints")

    def land(values, **batch):
        frame = spark.createDataFrame([(None, v) for v in values], "key binary, value binary").repartition(7)
        land_messages(frame.checkpoint(), f"{scratch}/topic", **batch)

    for run in ("first", "second"):
        for batch_id in (0, 1):
            land([f"{run} {batch_id} {i}".encode() for i in range(40)], run=run, batch_id=batch_id)
    land([f"second 1 {i}".encode() for i in range(40)], run="second", batch_id=1)
    landed = spark.read.schema(ENVELOPE).parquet(f"{scratch}/topic").collect()
    assert len({bytes(r.value) for r in landed}) == 160 == len(landed)
    for partition in {r.partition for r in landed}:
        offsets = sorted(r.offset for r in landed if r.partition == partition)
        assert offsets == list(range(len(offsets)))


def reply(name, gender="female"):
    leaves = dict.fromkeys(["city", "state", "country", "postcode"], "X")
    found = {
        "gender": gender, "name": {"first": name, "last": "Doe"}, "location": {**leaves, "street": {"number": 1, "name": "Oak"}},
        "email": f"{name}@example.com", "login": {"username": name}, "dob": {"date": "1990-01-01T00:00:00Z"},
        "registered": {"date": "2010-01-01T00:00:00Z"}, "phone": "555-0100", "picture": {"medium": "https://example.com/m.jpg"},
    }
    return json.dumps({"results": [found]})


def test_the_flow_counts_each_reply_once(spark, scratch):
    def land(*replies):
        spark.createDataFrame(replies, J.REPLY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/replies")

    land((1, NOON, reply("ann")), (1, NOON, reply("ann")), (2, NOON, reply("bob", None)), (3, NOON, "{}"))
    flow = SignupFlow(f"{scratch}/replies", f"{scratch}/flow")
    for _ in range(2):
        flow.run(spark)
        assert [tuple(r)[2:] for r in flow.windows(spark).collect()] == [(0, 1, 2, 2)]
    land((1, NOON, reply("ann")), (4, NOON, reply("cat")), (5, NOON + dt.timedelta(minutes=1), reply("dan", "male")))
    flow.run(spark)
    assert sorted(tuple(r)[2:] for r in flow.windows(spark).collect()) == [(0, 2, 3, 3), (1, 0, 1, 1)]
    topic = spark.read.schema(ENVELOPE).parquet(f"{scratch}/flow/topic")
    assert topic.count() == 4 == topic.select("partition", "offset").distinct().count()
    assert [r.reason for r in spark.read.parquet(f"{scratch}/flow/rejects").collect()] == [profile.REASON_NO_RESULTS]


def json_kind(value):
    return {str: "string", bool: "boolean", type(None): "null", dict: "object", list: "array"}.get(type(value), "number")


def plain_catalog(rows):
    found, every = {}, 0
    for value, at in {(r.topic, r.partition, r.offset): (r.value, r.timestamp) for r in rows}.values():
        try:
            pairs = json.loads(bytes(value).decode(), object_pairs_hook=lambda p: Pairs(p), parse_constant=lambda c: 1 / 0)
        except Exception:
            continue
        if isinstance(pairs, Pairs):
            every += 1
            for key in {(k, "object" if isinstance(v, Pairs) else json_kind(v)) for k, v in pairs.items}:
                found.setdefault(key, []).append(at)
    return {k: (len(v), len(v) / every, min(v), max(v), k[0] in EVENT_FIELDS) for k, v in found.items()}


class Pairs:
    def __init__(self, items):
        self.items = items


def catalog_rows(df):
    return {(r.field, r.json_type): tuple(r)[2:] for r in df.collect()}


def test_catalogue_keeps_both_types_of_a_repeated_key(spark):
    values = [
        b'{"a": 1, "a": "x", "a": "y", "b": null}', b"{}", b'{"\\u0061": true, "A": [1], "": {"a": {}}}', b"[1]", b'{"a": 1} {"b": 2}',
        b"", None, b'{"a": 1', b'{"a": "\xff"}', b'{"a": 1.50e3, "_seal": 5}', b" {\"a\":12345678901234567890123} ", b'"a"',
    ]
    rows = messages(spark, values)
    found = catalog_rows(catalog.payload_catalog(rows.union(rows)))
    assert found == plain_catalog(rows.collect())
    assert found["a", "number"][0] == 3 and found["a", "string"][0] == 1 and found["a", "number"][1] == 3 / 5
    assert catalog.payload_catalog(rows.limit(0)).count() == 0


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_catalogue_of_the_landed_topic(spark, data_root, table):
    folder = f"{data_root}/{table}"
    assert catalog_rows(topic_reports.payload_schema_catalog(spark, folder)) == plain_catalog(read_messages(spark, folder).collect())


def test_demographics(spark):
    day = dt.datetime(2024, 2, 28, 23)
    rows = [
        ("male", "1 A, B, C,  Xland ", "2004-02-29T00:00:00Z", day),
        ("female", "1 A, Xland", "2004-02-28T23:59:59", day),
        ("Male", "no comma", "2024-03-01T00:00:00Z", day),
        (None, None, None, day),
        ("male", "1 A, Xland", "2004", None),
    ]
    found = demographics.demographics(spark.createDataFrame(rows, "gender string, address string, dob string, timestamp timestamp")).collect()
    assert {tuple(r) for r in found} == {
        ("country_age", "Xland", 10, 1, 0, 1), ("country_age", "Xland", 20, 0, 1, 1), ("country_age", "Xland", None, 1, 0, 1),
        ("country_age", None, None, 0, 0, 2), ("country", "Xland", None, 2, 1, 3), ("country", None, None, 0, 0, 2), ("total", None, None, 2, 1, 5),
    } and len(found) == 7


@pytest.mark.parametrize("table", ["sf0.01", "odd"])
def test_demographics_of_the_landed_topic(spark, data_root, table):
    from signupflow.operators.dedupe import first_per_id

    folder, expected = f"{data_root}/{table}", {}
    rows = topic_reports.decoded_topic(spark, folder, keep=topic_reports.POSITION_KEEP)
    for r in first_per_id(rows, ["gender", "address", "dob", "timestamp"]).where("id is not null").collect():
        place = r.address.rpartition(",")[2].strip(" ") if "," in (r.address or "") else None
        born = r.dob and re.match(r"(\d{4})-(\d\d)-(\d\d)T", r.dob)
        age = None
        if born and r.timestamp:
            y, m, d = map(int, born.groups())
            t = r.timestamp
            age = t.year - y - ((t.month, t.day) < (m, d))
            age = age // 10 * 10 if (y, m, d) <= (t.year, t.month, t.day) else None
        for key in {("country_age", place, age), ("country", place, None), ("total", None, None)}:
            n = expected.setdefault(key, [0, 0, 0])
            n[0] += r.gender == "male"
            n[1] += r.gender == "female"
            n[2] += 1
    found = topic_reports.signup_demographics(spark, folder).collect()
    assert {tuple(r)[:3]: list(tuple(r)[3:]) for r in found} == expected and len(found) == len(expected)


def test_repairing_old_documents(spark, scratch):
    def doc(id=None, username=None, dob=None, at=NOON, **fields):
        return tuple({"id": id, "username": username, "dob": dob, "timestamp": at, **fields}.get(f) for f in EVENT_FIELDS)

    topic = [doc("1", "ann", "1990", email="a"), doc("1", "ann", "1990", email="a"), doc("2", "bob", None, email="b"), doc("3", "bob", None, email="b")]
    topic += [doc(str(i)) for i in range(10, 60)] + [doc("4", "dan", at=None, email="d"), doc(None, "eve", email="e"), doc("5", None, None, email="f")]
    stored = [doc(email="a"), doc(email="a"), doc(email="b"), doc(email="d", at=None), doc(email="e"), doc(email="f"), doc("9", email="a")]
    stored += [doc()] * 50
    topic, stored = (spark.createDataFrame(rows, EVENT) for rows in (topic, stored))
    fixed = store_jobs.repair_user_store(spark, f"{scratch}/users", topic, stored)
    found = sorted((r.email or "", r.status, r.id, r.username, r.dob) for r in fixed.collect())
    assert found == [("", "ambiguous", None, None, None)] * 50 + [
        ("a", "kept", "9", None, None), ("a", "repaired", "1", "ann", "1990"), ("a", "repaired", "1", "ann", "1990"),
        ("b", "ambiguous", None, None, None), ("d", "unmatched", None, None, None), ("e", "unmatched", None, None, None), ("f", "repaired", "5", None, None),
    ]
    assert contents(store_jobs.repair_user_store(spark, f"{scratch}/users", topic, stored)) == contents(fixed)
    assert repair.repaired_documents(stored.limit(0), topic).count() == 0
