"""Streaming jobs run over the landed topic, returning what they wrote.

Each function drains the landed `signup_messages` file as a stream (available-now
trigger), with its checkpoint and stores in a fresh run folder under the cluster's
shared checkpoint folder, and returns the store read back. The one-minute count
trigger is replayed from broker time, starting at 2026-03-02 00:00 UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signupflow.operators import counts as C
from signupflow.schemas import EVENT_FIELDS
from signupflow.session import prepare, run_folder
from signupflow.sources.tables import MESSAGES, PROFILE_RESPONSES, landed_table_stream_location
from signupflow.streaming import jobs as J
from signupflow.streaming.delivery import collection_path
from signupflow.streaming.delivery import deliver_documents as deliver
from signupflow.streaming.flow import SignupFlow

QUARANTINE = "partition INT, offset BIGINT, reason STRING, value BINARY"


def landed_topic(spark: SparkSession, data_dir: str) -> J.StreamSource:
    """The landed topic of a data folder (one file or a folder of part files) as a stream source."""
    folder, file_glob = landed_table_stream_location(spark, data_dir, MESSAGES)
    return J.StreamSource(path=folder, file_glob=file_glob)


def ingest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user store after ingesting the whole topic from its earliest message."""
    prepare(spark)
    run = run_folder(spark, "ingest_users")
    J.ingest_users(spark, landed_topic(spark, data_dir), f"{run}/users", f"{run}/checkpoint", trigger="available_now")
    return spark.read.parquet(f"{run}/users").select(*EVENT_FIELDS)


def ingest_users_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user store after a deduplicating ingest: each sign-up id once."""
    prepare(spark)
    run = run_folder(spark, "ingest_users_deduplicated")
    J.ingest_users_deduplicated(spark, landed_topic(spark, data_dir), f"{run}/users", f"{run}/checkpoint", trigger="available_now")
    return spark.read.parquet(f"{run}/users/rows").select(*EVENT_FIELDS)


def count_signups_per_batch(spark: SparkSession, data_dir: str, first_start: str = C.DEFAULT_FIRST_START) -> DataFrame:
    """The count store of the per-batch count job, window flattened, one row per batch and window."""
    prepare(spark)
    run = run_folder(spark, "count_signups_per_batch")

    def keep_preview(preview: DataFrame) -> None:
        preview.write.mode("append").parquet(f"{run}/preview")

    J.count_signups_per_batch(
        spark,
        landed_topic(spark, data_dir),
        f"{run}/counts",
        f"{run}/checkpoint",
        trigger="available_now",
        replay_first_start=first_start,
        show=keep_preview,
    )
    return C.flatten_window(spark.read.parquet(f"{run}/counts").drop("run", "epoch"))


def count_signups_complete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final counts of the stateful complete-mode count over the whole topic."""
    prepare(spark)
    run = run_folder(spark, "count_signups_complete")
    J.count_signups_stateful(
        spark, landed_topic(spark, data_dir), f"{run}/counts", f"{run}/checkpoint", mode="complete", trigger="available_now"
    )
    return J.stateful_store_result(spark, f"{run}/counts", "complete")


def ingest_and_count_per_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The per-batch counts written by the combined ingest-and-count stream."""
    prepare(spark)
    run = run_folder(spark, "ingest_and_count_per_batch")
    J.ingest_and_count_per_batch(
        spark,
        landed_topic(spark, data_dir),
        f"{run}/users",
        f"{run}/counts",
        f"{run}/checkpoint",
        replay_first_start=C.DEFAULT_FIRST_START,
        trigger="available_now",
    )
    return C.flatten_window(spark.read.parquet(f"{run}/counts").drop("run", "epoch"))


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine table written by the splitting ingest: bad messages with their reason."""
    prepare(spark)
    run = run_folder(spark, "quarantine_bad_messages")
    J.quarantine_bad_messages(
        spark, landed_topic(spark, data_dir), f"{run}/users", f"{run}/quarantine", f"{run}/checkpoint", trigger="available_now"
    )
    return spark.read.schema(QUARANTINE).parquet(f"{run}/quarantine").select("partition", "offset", "reason", "value")


def archive_raw_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw archive, partitioned by broker date, each topic position once."""
    prepare(spark)
    run = run_folder(spark, "archive_raw_messages")
    J.archive_raw_messages(spark, landed_topic(spark, data_dir), f"{run}/archive", f"{run}/checkpoint", trigger="available_now")
    archive = spark.read.parquet(f"{run}/archive")
    return archive.select(
        "key", "value", "topic", "partition", "offset", "timestamp", "timestampType", F.col("broker_date").cast("date")
    )


def topic_tap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages as text with a UTF-8 flag, as the tap writes them to its sink."""
    prepare(spark)
    run = run_folder(spark, "topic_tap")
    J.topic_tap(spark, landed_topic(spark, data_dir), f"{run}/tap", f"{run}/checkpoint", trigger="available_now")
    return spark.read.parquet(f"{run}/tap")


def deliver_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The document store's user collection after delivering the whole topic, one document per message."""
    prepare(spark)
    run = run_folder(spark, "deliver_documents")
    deliver(spark, landed_topic(spark, data_dir), run, f"{run}/checkpoint", trigger="available_now")
    return spark.read.parquet(collection_path(run, "UserData", "User")).select("_id", *EVENT_FIELDS)


def signup_flow_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sign-ups per minute after publishing, storing and counting the landed replies."""
    prepare(spark)
    replies, file_glob = landed_table_stream_location(spark, data_dir, PROFILE_RESPONSES)
    flow = SignupFlow(replies, run_folder(spark, "signup_flow"), file_glob)
    flow.run(spark)
    return flow.windows(spark)
