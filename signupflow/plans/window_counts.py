"""Window-count jobs over the whole landed topic and the count store.

The stateful variants (watermarked update and append counts, dropped-row report)
are computed here as batch backfills: the micro-batch of each message is replayed
from its broker time under the one-minute trigger, and each batch's watermark is the
running maximum of earlier batches' event times. The live streaming jobs in
`signupflow.streaming` produce the same rows batch by batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signupflow.operators import counts as C
from signupflow.operators import forecast
from signupflow.plans.topic_reports import decoded_topic
from signupflow.session import prepare
from signupflow.sources.tables import COUNT_DOCS, read_table

COUNT_FIELDS = ["gender", "timestamp"]

def count_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gender and event time of every message."""
    return decoded_topic(spark, data_dir, fields=COUNT_FIELDS, digits=False)


def batched_events(
    spark: SparkSession, data_dir: str, first_start: str = C.DEFAULT_FIRST_START, skip_before_start: bool = False
) -> DataFrame:
    """Gender, event time and replayed micro-batch id of every message.

    With `skip_before_start`, messages received before the first start are left out, as a
    stream started at the latest offsets never sees them.
    """
    rows = decoded_topic(spark, data_dir, fields=COUNT_FIELDS, keep=("timestamp",), digits=False)
    if skip_before_start:
        rows = rows.where(F.col("broker_time") >= F.to_timestamp(F.lit(first_start)))
    return rows.select(C.broker_batch_id(F.col("broker_time"), first_start).alias("batch_id"), *COUNT_FIELDS)


def gender_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male, female and total sign-ups per one-minute event-time window."""
    return C.flatten_window(C.window_counts(count_events(spark, data_dir)))


def gender_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Male, female and total sign-ups per one-hour event-time window."""
    return C.flatten_window(C.window_counts(count_events(spark, data_dir), width="1 hour"))


def category_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per one-minute window for every gender value as sent."""
    return C.category_window_counts(decoded_topic(spark, data_dir, fields=COUNT_FIELDS))


def per_batch_counts(spark: SparkSession, data_dir: str, first_start: str = C.DEFAULT_FIRST_START) -> DataFrame:
    """Counts per replayed micro-batch and window, each batch counted alone."""
    return C.per_batch_window_counts(batched_events(spark, data_dir, first_start, skip_before_start=True))


def preview_windows(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The 20 earliest windows of each micro-batch of the per-batch count job, ranked."""
    return C.preview_windows(per_batch_counts(spark, data_dir), n)


def watermark_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch: the two-minute watermark in force and the rows it drops as late."""
    return C.watermark_dropped_rows(batched_events(spark, data_dir))


def count_signups_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final per-window counts of the watermarked update-mode count (late rows dropped)."""
    return C.watermarked_window_counts(batched_events(spark, data_dir))


def count_signups_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows the watermarked append-mode count has closed and emitted, with their counts."""
    events = batched_events(spark, data_dir)
    return C.closed_windows(C.watermarked_window_counts(events), events)


def stored_count_docs(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, data_dir, COUNT_DOCS)


def compact_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final count per window from the partial per-batch documents of the count store."""
    return C.compact_count_docs(stored_count_docs(spark, data_dir))


def rollup_counts_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of the stored per-minute count documents."""
    return C.daily_rollup(stored_count_docs(spark, data_dir))


def reconcile_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Windows where the compacted count store and a recount of the topic disagree."""
    return C.reconcile_counts(compact_partial_counts(spark, data_dir), gender_window_counts(spark, data_dir))


def upsert_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count store after upserting the topic's per-minute counts, one row per window."""
    return C.upsert_counts(compact_partial_counts(spark, data_dir), gender_window_counts(spark, data_dir))


def signup_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups forecast per hour for the day after the topic's last hour, with a planning band."""
    return forecast.next_day_forecast(gender_window_counts(spark, data_dir))
