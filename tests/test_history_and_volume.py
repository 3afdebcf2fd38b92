"""User history and hourly volumes against plain versions. All users, replies and messages are made up."""

from __future__ import annotations

import datetime as dt
import random
from statistics import median

from signupflow.operators import history, volume
from signupflow.plans import profiles, store_jobs, topic_reports
from signupflow.schemas import EVENT_FIELDS

START = dt.datetime(2024, 1, 1)
TEXTS = ", ".join(f"{f} string" for f in EVENT_FIELDS[:-1])
MESSAGE = f"partition int, offset long, {TEXTS}, timestamp timestamp"
DOCUMENT = f"doc_id string, {TEXTS}, timestamp timestamp"


def row(user, email, minute):
    time = None if minute is None else START + dt.timedelta(minutes=minute)
    return (user, *[email if f == "email" else None for f in EVENT_FIELDS[1:-1]], time)


def plain_history(messages, docs):
    """(id, valid_from, valid_to, email) by one pass over each user's sorted versions."""
    best = {}
    ranked = [((0, -m[0], -m[1]), m[2:]) for m in messages] + [((1, d[0]), d[1:]) for d in docs]
    for rank, r in ranked:
        if r[0] is not None and r[-1] is not None:
            best[r[0], r[-1]] = min(best.get((r[0], r[-1]), (rank, r)), (rank, r), key=lambda x: x[0])
    out = []
    for (user, time), (_, r) in sorted(best.items()):
        email = r[EVENT_FIELDS.index("email")]
        if out and out[-1][0] == user:
            if out[-1][3] == email:
                continue
            out[-1][2] = time
        out.append([user, time, None, email])
    return sorted(map(tuple, out), key=repr)


def found_history(versions):
    return sorted(((r.id, r.valid_from, r.valid_to, r.email) for r in history.periods(versions).collect()), key=repr)


def test_history_equals_a_plain_pass_in_any_order_of_arrival(spark, scratch):
    rng = random.Random(5)
    pick = lambda: row(rng.choice(["a", "a", "a", "b", "", None]), rng.choice(["x", "y", None]), rng.choice([None, *range(0, 400, 7)]))
    messages = [(rng.randint(0, 2), k, *pick()) for k in range(150)]
    docs = [(f"d{k:02}", *pick()) for k in range(60)]
    expected = plain_history(messages, docs)
    seed = history.document_versions(spark.createDataFrame(docs, DOCUMENT))
    parts = [history.message_versions(spark.createDataFrame(m, MESSAGE)) for m in (messages[:70], messages[70:])]
    for name, order in (("one", parts), ("two", parts[::-1])):
        for part in order:
            versions = store_jobs.merge_user_history(spark, f"{scratch}/{name}", part, seed)
        assert found_history(versions) == expected
    again = store_jobs.merge_user_history(spark, f"{scratch}/two", parts[0], seed)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, versions.collect()))
    assert history.periods(again.limit(0)).count() == 0


def test_a_late_version_brings_back_the_repeated_one_after_it(spark):
    def versions(*rows):
        return history.message_versions(spark.createDataFrame([(0, k, *r) for k, r in enumerate(rows)], MESSAGE))

    early = versions(row("a", "x", 0), row("a", "x", 300))
    assert [h[3] for h in found_history(history.merge_versions(early.limit(0), early))] == ["x"]
    late = history.merge_versions(early, versions(row("a", "y", 100)))
    assert [h[3] for h in found_history(late)] == ["x", "y", "x"]


def test_volume_alerts_equal_a_plain_median(spark):
    rng = random.Random(9)
    sizes = {h: 0 if h in (30, 221) else rng.randint(5, 12) for h in range(24 * 10)}
    sizes[200] = 90
    rows = [(START + dt.timedelta(hours=h, minutes=rng.randint(0, 59)),) for h, n in sizes.items() for _ in range(n)]
    found = {r.hour_start: r for r in volume.volume_alerts(spark.createDataFrame(rows, "broker_time timestamp")).collect()}
    assert len(found) == len(sizes)
    for h, n in sizes.items():
        r = found[START + dt.timedelta(hours=h)]
        before = [sizes[h - 24 * d] for d in range(1, 8) if h >= 24 * d]
        expected = median(before) if before else None
        limit = 4 * max(expected or 0, 1) ** 0.5
        alert = None if expected is None or abs(n - expected) <= limit else "flood" if n > expected else "outage"
        assert (r.messages, r.expected, r.alert) == (n, expected, alert)
    assert found[START + dt.timedelta(hours=200)].alert == "flood"
    assert volume.volume_alerts(spark.createDataFrame([], "broker_time timestamp")).count() == 0


def test_losses_add_up_to_the_landed_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        rows = profiles.signup_losses_per_hour(spark, folder).collect()
        total = {s: sum(r[s] for r in rows) for s in volume.STAGES}
        reports = spark.read.parquet(f"{folder}/delivery_reports.parquet")
        replies = profiles.judged(spark, folder)
        bad = topic_reports.quarantine_bad_messages(spark, folder).select("partition", "offset").distinct().count()
        messages = spark.read.parquet(f"{folder}/signup_messages.parquet")
        positions = messages.select("topic", "partition", "offset").distinct().count()
        assert len({r.hour_start for r in rows}) == len(rows)
        assert total["delivered"] == reports.where("error is null").count()
        assert total["failed"] == reports.where("error is not null").count()
        assert (total["replies"], total["accepted"]) == (replies.count(), replies.where("reason is null").count())
        assert (total["messages"], total["good_messages"]) == (positions, positions - bad)
        assert all(r.accepted <= r.replies and r.signups <= r.good_messages for r in rows)
