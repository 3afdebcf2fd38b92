"""Streaming jobs on small landed batches: late events, restarts, crashes, dead letters.

Every message here is made up for the test. Each batch is landed as its own file and
the streams read one file per micro-batch, so micro-batch n is landed batch n.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import StreamingQueryException

from signupflow.operators import counts as C
from signupflow.operators import decode as D
from signupflow.operators.components import component_labels
from signupflow.schemas import ENVELOPE, EVENT
from signupflow.streaming import batches as B
from signupflow.streaming import jobs as J
from signupflow.streaming import replay as R

DAY = dt.datetime(2024, 1, 1)
START = "2024-01-01 00:00:00"
START_OF_TOPIC = "2026-03-02 00:00:00"

# Event times (seconds after midnight) per batch: the late-event fixture.
LATE_BATCHES = [
    [10, 50, 60],
    [55, 90, 300],
    [360],
    [20, 540],
]


def event(i: int, seconds: int, gender: str | None = "male") -> bytes:
    ts = (DAY + dt.timedelta(seconds=seconds)).isoformat()
    return json.dumps({"id": f"id-{i}", "gender": gender, "email": f"u{i}@example.com", "timestamp": ts}).encode()


def land(spark, folder: str, batch_no: int, values: list[bytes], first_offset: int) -> None:
    """Land one batch as one file; broker time is minute `batch_no` after START."""
    broker = DAY + dt.timedelta(minutes=batch_no, seconds=30)
    rows = [(None, v, "users_created", 0, first_offset + k, broker, 0) for k, v in enumerate(values)]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)
    time.sleep(1.1)


def land_late_fixture(spark, folder: str) -> None:
    n = 0
    for b, times in enumerate(LATE_BATCHES):
        land(spark, folder, b, [event(n + k, s, "male" if k % 2 == 0 else "female") for k, s in enumerate(times)], n)
        n += len(times)


def totals(df) -> dict:
    return {r.window_start.strftime("%H:%M"): r.total_count for r in df.collect()}


@pytest.fixture()
def landing(spark, scratch):
    folder = os.path.join(scratch, "landing")
    land_late_fixture(spark, folder)
    return folder


def source(folder: str) -> J.StreamSource:
    return J.StreamSource(path=folder, max_per_trigger=1)


def test_per_batch_counts_append_partials(spark, scratch, landing):
    J.count_signups_per_batch(
        spark, source(landing), f"{scratch}/counts", f"{scratch}/ck", trigger="available_now",
        starting_offsets="earliest", show=lambda df: None,
    )
    rows = C.flatten_window(spark.read.parquet(f"{scratch}/counts").drop("run", "epoch")).collect()
    per_window = {}
    for r in sorted(rows, key=lambda r: r.batch_id):
        per_window.setdefault(r.window_start.strftime("%H:%M"), []).append(r.total_count)
    assert per_window == {"00:00": [2, 1, 1], "00:01": [1, 1], "00:05": [1], "00:06": [1], "00:09": [1]}


def test_per_batch_counts_from_latest_skip_landed(spark, scratch, landing):
    args = dict(trigger="available_now", show=lambda df: None)
    J.count_signups_per_batch(spark, source(landing), f"{scratch}/counts", f"{scratch}/ck", **args)
    assert not any(f.endswith(".parquet") for _, _, fs in os.walk(f"{scratch}/counts") for f in fs)
    land(spark, landing, 5, [event(100, 600)], 100)
    J.count_signups_per_batch(spark, source(landing), f"{scratch}/counts", f"{scratch}/ck", **args)
    assert totals(C.flatten_window(spark.read.parquet(f"{scratch}/counts").drop("run", "epoch", "batch_id"))) == {"00:10": 1}


def test_complete_mode_counts_every_row(spark, scratch, landing):
    J.count_signups_stateful(spark, source(landing), f"{scratch}/counts", f"{scratch}/ck", mode="complete", trigger="available_now")
    assert totals(J.stateful_store_result(spark, f"{scratch}/counts", "complete")) == {
        "00:00": 4, "00:01": 2, "00:05": 1, "00:06": 1, "00:09": 1,
    }


@pytest.mark.parametrize("mode", ["update", "append"])
def test_watermarked_stream_matches_backfill(spark, scratch, landing, mode):
    report = J.RunReport()
    J.count_signups_stateful(
        spark, source(landing), f"{scratch}/counts", f"{scratch}/ck", mode=mode, watermark="2 minutes",
        trigger="available_now", report=report,
    )
    streamed = totals(J.stateful_store_result(spark, f"{scratch}/counts", mode))
    expected = {"00:00": 3, "00:01": 2, "00:05": 1, "00:06": 1}
    if mode == "update":
        expected["00:09"] = 1
    assert streamed == expected
    assert report.dropped_by_watermark == 1

    rows = D.decode_messages(spark.read.schema(ENVELOPE).parquet(landing), fields=["gender", "timestamp"], keep=("timestamp",))
    events = rows.select(C.broker_batch_id(F.col("broker_time"), START).alias("batch_id"), "gender", "timestamp")
    backfill = C.watermarked_window_counts(events)
    if mode == "append":
        backfill = C.closed_windows(backfill, events)
    assert totals(backfill) == expected
    dropped = C.watermark_dropped_rows(events).collect()
    assert [(r.batch_id, r.dropped, r.watermark) for r in dropped] == [(3, 1, dt.datetime(2024, 1, 1, 0, 4))]


def test_ingest_restart_and_crash_after_write_add_no_duplicates(spark, scratch, landing):
    store, ck = f"{scratch}/users", f"{scratch}/ck"
    J.ingest_users(spark, source(landing), store, ck, trigger="available_now")
    J.ingest_users(spark, source(landing), store, ck, trigger="available_now")
    assert spark.read.parquet(store).count() == 9
    land(spark, landing, 4, [event(200, 10), event(201, 20)], 200)
    crashed = []

    def crash_once(write):
        def run(df, batch_id):
            write(df, batch_id)
            if not crashed:
                crashed.append(batch_id)
                raise RuntimeError("stopped after the write")

        return run

    with pytest.raises(StreamingQueryException):
        J.ingest_users(spark, source(landing), store, ck, trigger="available_now", writer_wrapper=crash_once)
    J.ingest_users(spark, source(landing), store, ck, trigger="available_now")
    ids = sorted(r.id for r in spark.read.parquet(store).collect())
    assert ids == sorted([f"id-{i}" for i in range(9)] + ["id-200", "id-201"])


def refusing(condition):
    """A store whose write raises when a row meets the condition."""

    def wrap(write):
        def run(df, batch_id):
            if df.where(condition).limit(1).count():
                raise RuntimeError("a row breaks the write")
            write(df, batch_id)

        return run

    return wrap


def isolate(spark, scratch, landing, condition, on_error="continue"):
    report = J.RunReport()
    J.sink_error_isolation(
        spark, source(landing), f"{scratch}/users", f"{scratch}/dead", f"{scratch}/ck",
        on_error=on_error, trigger="available_now", report=report, writer_wrapper=refusing(condition),
    )
    return report.failed.ids, [sorted(r.id for r in spark.read.parquet(f"{scratch}/{t}").collect()) for t in ("users", "dead")]


def test_error_isolation_keeps_only_the_rows_that_break_the_write(spark, scratch, landing):
    failed, (stored, dead) = isolate(spark, scratch, landing, "id in ('id-1', 'id-4')")
    assert failed == [0, 1] and dead == ["id-1", "id-4"]
    assert stored == sorted(f"id-{i}" for i in range(9) if i not in (1, 4))
    assert R.replay_dead_letters(spark, f"{scratch}/dead", f"{scratch}/users") == 2
    assert R.replay_dead_letters(spark, f"{scratch}/dead", f"{scratch}/users") == 0
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/users").collect()) == sorted(f"id-{i}" for i in range(9))


def letters(spark, folder, rows):
    """Land (id, batch_id, epoch) rows as a stream job stores them."""
    rows = spark.createDataFrame(rows, "id STRING, batch_id BIGINT, epoch BIGINT")
    missing = [F.lit(None).cast(f.dataType).alias(f.name) for f in EVENT.fields if f.name != "id"]
    B.write_batches(rows.select("*", *missing), folder)


def test_replay_works_its_rows_out_once(spark, scratch, monkeypatch):
    dead, users = f"{scratch}/dead", f"{scratch}/users"
    letters(spark, dead, [("a", 1, 0), ("a", 1, 0), (None, 2, 0), ("b", None, 0)])
    letters(spark, users, [("c", 3, 0), ("d", 1, 7)])
    plans = []

    def write(df, path, *by):
        plans.append(df._jdf.queryExecution().toString())
        B.write_batches(df, path, *by)

    monkeypatch.setattr(R, "write_batches", write)
    assert R.replay_dead_letters(spark, dead, users) == 4
    # A write to the store drops persisted rows that were read from it.
    assert len(plans) == 2 and not any(users in p for p in plans)
    assert sorted(str(r.id) for r in spark.read.parquet(users).collect()) == ["None", "a", "a", "b", "c", "d"]


def test_replay_leaves_out_rows_that_a_rerun_has_stored(spark, scratch):
    dead, users = f"{scratch}/dead", f"{scratch}/users"
    letters(spark, dead, [("a", 1, 0), ("a", 1, 0), (None, 1, 0), ("b", 2, 5)])
    letters(spark, users, [("a", 1, 0), (None, 1, 0), ("b", 2, 4)])
    assert R.replay_dead_letters(spark, dead, users) == 2
    assert sorted(str(r.id) for r in spark.read.parquet(users).collect()) == ["None", "a", "a", "b", "b"]


def test_error_isolation_survives_an_outage(spark, scratch, landing, monkeypatch):
    monkeypatch.setattr(J.B, "MOST_TRIES", 5)
    failed, (stored, dead) = isolate(spark, scratch, landing, "batch_id = 1")
    assert failed == [1] and dead == ["id-3", "id-4", "id-5"] and len(stored) == 6


def test_error_isolation_fail_stops_the_stream(spark, scratch, landing):
    with pytest.raises(StreamingQueryException):
        isolate(spark, scratch, landing, "batch_id = 1", on_error="fail")


def test_deduplicated_ingest_keeps_first_id_across_batches(spark, scratch, landing):
    land(spark, landing, 4, [event(0, 10), event(0, 10), None], 300)
    J.ingest_users_deduplicated(spark, source(landing), f"{scratch}/users", f"{scratch}/ck", trigger="available_now")
    rows = spark.read.parquet(f"{scratch}/users/rows").collect()
    ids = [r.id for r in rows]
    assert sorted(i for i in ids if i) == sorted(f"id-{i}" for i in range(9))
    assert ids.count(None) == 1


def test_archive_keeps_each_position_once(spark, scratch, landing):
    land(spark, landing, 3, [event(7, 20), event(8, 540)], 7)
    J.archive_raw_messages(spark, source(landing), f"{scratch}/archive", f"{scratch}/ck", trigger="available_now")
    J.archive_raw_messages(spark, source(landing), f"{scratch}/archive", f"{scratch}/ck", trigger="available_now")
    archive = spark.read.parquet(f"{scratch}/archive")
    assert archive.count() == 9
    assert archive.select("topic", "partition", "offset").distinct().count() == 9
    assert {r.broker_date for r in archive.select("broker_date").distinct().collect()} == {dt.date(2024, 1, 1)}


def test_topic_tap_flags_invalid_utf8(spark, scratch):
    folder = f"{scratch}/landing"
    land(spark, folder, 0, [b"plain text", b"A\xff", None, b""], 0)
    J.topic_tap(spark, J.StreamSource(path=folder), f"{scratch}/tap", f"{scratch}/ck", trigger="available_now")
    got = {r.offset: (r.text, r.valid_utf8) for r in spark.read.parquet(f"{scratch}/tap").collect()}
    assert got[0] == ("plain text", True)
    assert got[1][1] is False
    assert got[2] == (None, None)
    assert got[3] == ("", True)


def test_ingest_and_count_share_one_read(spark, scratch, landing):
    J.ingest_and_count_per_batch(
        spark, source(landing), f"{scratch}/users", f"{scratch}/counts", f"{scratch}/ck", trigger="available_now"
    )
    assert spark.read.parquet(f"{scratch}/users").count() == 9
    counts = spark.read.parquet(f"{scratch}/counts").groupBy("window").agg(F.sum("total_count").alias("t"))
    assert sorted(r.t for r in counts.collect()) == [1, 1, 1, 2, 4]


def test_quarantine_stream_splits_rows(spark, scratch):
    folder = f"{scratch}/landing"
    land(spark, folder, 0, [event(1, 10), b"junk", None, event(2, 20)], 0)
    J.quarantine_bad_messages(spark, J.StreamSource(path=folder), f"{scratch}/users", f"{scratch}/q", f"{scratch}/ck", trigger="available_now")
    assert sorted(r.reason for r in spark.read.parquet(f"{scratch}/q").collect()) == ["not_json", "null_value"]
    assert sorted(r.id for r in spark.read.parquet(f"{scratch}/users").collect()) == ["id-1", "id-2"]


def test_publish_round_trip(spark, scratch):
    from signupflow.operators import profiles as PR

    def reply(first: str, postcode, gender="female", extra_result=False):
        profile = {
            "gender": gender,
            "name": {"first": first, "last": "Doe"},
            "location": {"street": {"number": 12, "name": "Oak St"}, "city": "Alton", "state": "Kent", "country": "UK", "postcode": postcode},
            "email": f"{first.lower()}@example.com",
            "login": {"username": "1987"},
            "dob": {"date": "1990-01-01T00:00:00.000Z"},
            "registered": {"date": "2010-01-01T00:00:00.000Z"},
            "phone": "555-0100",
            "picture": {"medium": "https://example.com/m.jpg"},
        }
        results = [profile, dict(profile, gender="male")] if extra_result else [profile]
        return json.dumps({"results": results, "info": {"seed": "x"}})

    replies = [
        (1, DAY, reply("Zoë", "00123")),
        (2, DAY, reply("Ann", 4567, gender=None, extra_result=True)),
        (2, DAY, reply("Ann", 4567, gender=None, extra_result=True)),
        (3, DAY, '{"error": "rate limited"}'),
        (4, DAY, "<html>502</html>"),
    ]
    folder = f"{scratch}/replies"
    spark.createDataFrame(replies, J.REPLY_SCHEMA).coalesce(1).write.parquet(folder)
    J.publish_signups(spark, folder, f"{scratch}/rejects", f"{scratch}/ck", topic_path=f"{scratch}/topic", flat_store=f"{scratch}/flat")
    assert sorted(r.source_id for r in spark.read.parquet(f"{scratch}/flat").collect()) == [1, 2]
    rejects = {r.source_id: r.reason for r in spark.read.parquet(f"{scratch}/rejects").collect()}
    assert rejects == {3: "no_results", 4: "not_json"}
    decoded = D.decode_messages(spark.read.schema(ENVELOPE).parquet(f"{scratch}/topic")).collect()
    assert len(decoded) == 2
    by_name = {r.first_name: r for r in decoded}
    assert by_name["Zoë"].post_code == "00123" and by_name["Ann"].post_code == "4567"
    assert by_name["Ann"].gender is None
    assert by_name["Zoë"].address == "12 Oak St, Alton, Kent, UK"
    assert by_name["Zoë"].username == "1987"
    assert all(r.timestamp is not None and r.id for r in decoded)
    flat = PR.flattened(PR.judged_replies(spark.createDataFrame(replies, J.REPLY_SCHEMA)))
    assert sorted(r.ignored_results for r in flat.collect()) == [0, 1]


def test_publish_judges_each_new_reply_once(spark, scratch, monkeypatch):
    judged, judge = spark.sparkContext.accumulator(0), J.PR.judged_replies

    @F.udf("boolean")
    def counted(source_id):
        judged.add(1)
        return True

    def counting(replies, **options):
        return judge(replies.where(counted.asNondeterministic()("source_id")), **options)

    monkeypatch.setattr(J.PR, "judged_replies", counting)
    # Made up for the test: every reply is damaged, and the second file repeats one of the first.
    for replies in ([(1, DAY, "<html>"), (2, DAY, None), (2, DAY, None)], [(2, DAY, None), (3, DAY, "{}"), (4, DAY, "")]):
        spark.createDataFrame(replies, J.REPLY_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch}/replies")
        J.publish_signups(spark, f"{scratch}/replies", f"{scratch}/rejects", f"{scratch}/ck", topic_path=f"{scratch}/topic")
    rejects = spark.read.parquet(f"{scratch}/rejects").collect()
    assert sorted((r.source_id, r.reason) for r in rejects) == [(1, "not_json"), (2, "not_json"), (3, "no_results"), (4, "not_json")]
    assert sorted(r.source_id for r in spark.read.parquet(f"{scratch}/rejects_seen").collect()) == [1, 2, 3, 4]
    assert judged.value == 4


def test_command_line_ingest(spark, scratch, landing):
    from signupflow.__main__ import main

    main(["ingest", "--source", landing, "--sink", f"{scratch}/users", "--checkpoint", f"{scratch}/ck", "--trigger", "available_now"])
    assert spark.read.parquet(f"{scratch}/users").count() == 9


def test_deduplicated_ingest_remembers_ids_across_restarts(spark, scratch, landing):
    J.ingest_users_deduplicated(spark, source(landing), f"{scratch}/users", f"{scratch}/ck", trigger="available_now")
    land(spark, landing, 6, [event(1, 55), event(500, 600)], 400)
    J.ingest_users_deduplicated(spark, source(landing), f"{scratch}/users", f"{scratch}/ck", trigger="available_now")
    ids = sorted(r.id for r in spark.read.parquet(f"{scratch}/users/rows").collect())
    assert ids == sorted([f"id-{i}" for i in range(9)] + ["id-500"])


def test_deduplicated_ingest_survives_an_empty_first_batch(spark, scratch):
    folder = f"{scratch}/landing"
    land(spark, folder, 0, [], 0)
    land(spark, folder, 1, [event(1, 10), event(1, 10)], 0)
    J.ingest_users_deduplicated(spark, J.StreamSource(path=folder, max_per_trigger=1), f"{scratch}/users", f"{scratch}/ck", trigger="available_now")
    assert [r.id for r in spark.read.parquet(f"{scratch}/users/rows").collect()] == ["id-1"]


def test_watermark_backfill_matches_stream_on_the_landed_topic(spark, scratch, sf0001):
    """The real topic landed as one file per broker hour, so each micro-batch is one hour."""
    hour = C.broker_batch_id(F.col("timestamp"), START_OF_TOPIC, trigger_micros=3_600_000_000)
    landing = f"{scratch}/landing"
    messages = spark.read.schema(ENVELOPE).parquet(f"{sf0001}/signup_messages.parquet")
    messages.withColumn("h", hour).repartition("h").write.partitionBy("h").parquet(landing)
    for root, _, files in os.walk(landing):
        if "h=" in root:
            stamp = 1_700_000_000 + int(root.rsplit("h=", 1)[1]) * 10
            for f in files:
                os.utime(os.path.join(root, f), (stamp, stamp))
    report = J.RunReport()
    J.count_signups_stateful(
        spark, J.StreamSource(path=landing, max_per_trigger=1), f"{scratch}/counts", f"{scratch}/ck",
        mode="update", watermark="2 minutes", trigger="available_now", report=report,
    )
    streamed = {r.window_start: (r.male_count, r.female_count, r.total_count) for r in J.stateful_store_result(spark, f"{scratch}/counts", "update").collect()}
    rows = D.decode_messages(messages, fields=["gender", "timestamp"], keep=("timestamp",))
    events = rows.select(C.broker_batch_id(F.col("broker_time"), START_OF_TOPIC, trigger_micros=3_600_000_000).alias("batch_id"), "gender", "timestamp")
    # Spark judges a batch's rows against the watermark the previous batch ran under.
    live = C.watermarked_window_counts(events, lag=C.PREVIOUS)
    assert streamed == {r.window_start: (r.male_count, r.female_count, r.total_count) for r in live.collect()}
    dropped = sum(r.dropped for r in C.watermark_dropped_rows(events, lag=C.PREVIOUS).collect())
    assert report.dropped_by_watermark == dropped > 0
    specified = C.watermarked_window_counts(events).select("window_start")
    assert specified.count() <= len(streamed)


def test_stream_jobs_read_a_topic_written_as_part_files(spark, scratch, sf0001):
    from signupflow.plans import streams as plans

    data = f"{scratch}/data"
    spark.read.parquet(f"{sf0001}/signup_messages.parquet").repartition(4).write.parquet(f"{data}/signup_messages.parquet")
    stored = plans.ingest_users(spark, data)
    assert stored.count() == spark.read.parquet(f"{sf0001}/signup_messages.parquet").count()


def test_late_deliveries_are_archived_once(spark, scratch):
    """A partition that lags by hours, a copy in a later batch and a restart; the messages are made up."""
    def land(name, rows):
        rows = [(None, b"{}", "t", p, o, dt.datetime(2024, 1, 1, hour), 0) for p, o, hour in rows]
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(f"{scratch}/in")

    for batch in ([(0, 1, 20), (0, 2, 21)], [(1, 1, 3), (0, 2, 21)], [(1, 2, 4)]):
        land("in", batch)
        J.archive_raw_messages(spark, J.StreamSource(path=f"{scratch}/in"), f"{scratch}/archive", f"{scratch}/ck", trigger="available_now")
    archive = spark.read.parquet(f"{scratch}/archive")
    assert sorted((r.partition, r.offset) for r in archive.collect()) == [(0, 1), (0, 2), (1, 1), (1, 2)]


def test_a_new_checkpoint_adds_to_the_store(spark, scratch, landing):
    for run in ("a", "b"):
        J.ingest_users(spark, source(landing), f"{scratch}/users", f"{scratch}/ck-{run}", trigger="available_now")
    assert spark.read.parquet(f"{scratch}/users").count() == 18


def test_long_chains_form_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(500)] + [(1000, 1001)], "a long, b long")
    found = {r.node: r.component for r in component_labels(edges).collect()}
    assert found == {**{i: 0 for i in range(501)}, 1000: 1000, 1001: 1000}
