"""Live watch of deliveries; all reports and messages here are made up for the test."""

from __future__ import annotations

import datetime as dt
import time

import pytest

from signupflow.schemas import ENVELOPE
from signupflow.streaming import watch
from signupflow.streaming.jobs import StreamSource

NOON = dt.datetime(2024, 1, 1, 12)

# (report id, offset, minute reported) and (offset, minute received); the last of each only moves time on.
REPORTS = [[(1, 1, 0), (2, 2, 1), (3, 2, 2)], [(4, 3, 20), (5, None, 21), (6, 9, 22)], [(7, 7, 60)], [(8, 8, 600)]]
MESSAGES = [[(1, 0), (2, 5), (2, 5)], [(3, 31), (9, 12), (2, 5)], [(7, 70)], [(10, 600)]]


def land_reports(spark, folder, rows):
    rows = [(i, "t", 0, o, None, NOON + dt.timedelta(minutes=m)) for i, o, m in rows]
    rows.append((100 + rows[0][0], "t", None, None, "timed out", NOON))
    spark.createDataFrame(rows, watch.REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def land_messages(spark, folder, rows):
    rows = [(None, None, "t", 0, o, NOON + dt.timedelta(minutes=m), 0) for o, m in rows]
    spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.mode("append").parquet(folder)


@pytest.mark.parametrize("ahead", ["reports", "messages", "neither"])
def test_each_report_is_judged_once(spark, scratch, ahead):
    reports, messages = f"{scratch}/reports", f"{scratch}/messages"

    def run():
        watch.watch_deliveries(spark, reports, StreamSource(path=messages, max_per_trigger=1), f"{scratch}/out", f"{scratch}/ck", trigger="available_now")

    # One file of each stream per batch: an earlier file holds a stream back by one.
    land_reports(spark, reports, REPORTS[0])
    land_messages(spark, messages, MESSAGES[0])
    run()
    held_back = [] if ahead == "neither" else [(1, 1)]
    for rows in [*[[(9, 9, 12)] for _ in held_back if ahead == "messages"], *REPORTS[1:]]:
        land_reports(spark, reports, rows)
        time.sleep(1.1)
    for rows in [*[held_back for _ in held_back if ahead == "reports"], *MESSAGES[1:]]:
        land_messages(spark, messages, rows)
        time.sleep(1.1)
    run()
    run()
    found = spark.read.parquet(f"{scratch}/out").collect()
    assert {r.report_id: r.status for r in found if r.report_id < 8} == {
        1: "arrived", 2: "arrived", 3: "arrived", 4: "lost", 5: "lost", 6: "arrived", 7: "arrived",
    }
    assert len(found) == len({r.report_id for r in found})
    assert {r.report_id: r.broker_time for r in found}[7] == NOON + dt.timedelta(minutes=70)
