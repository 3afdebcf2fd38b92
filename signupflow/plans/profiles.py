"""Jobs over landed profile replies: rejects, flat landing and publishing to the topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signupflow.operators import profiles as PR
from signupflow.operators import volume
from signupflow.operators.decode import decode_messages
from signupflow.schemas import ENVELOPE, EVENT_FIELDS
from signupflow.plans.topic_reports import unique_messages
from signupflow.session import checkpoint_root, prepare, run_folder
from signupflow.sources.tables import DELIVERY_REPORTS, PROFILE_RESPONSES, landed_table_stream_location, read_table
from signupflow.streaming import jobs


def judged(spark: SparkSession, data_dir: str) -> DataFrame:
    prepare(spark)
    return PR.judged_replies(read_table(spark, data_dir, PROFILE_RESPONSES))


def reject_bad_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed replies the publisher rejects, with the first reason that applies."""
    return PR.rejected(judged(spark, data_dir))


def flatten_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The flat table the publish stream lands alongside the topic, read back."""
    prepare(spark)
    run = run_folder(spark, "flatten_profiles")
    folder, glob = landed_table_stream_location(spark, data_dir, PROFILE_RESPONSES)
    jobs.publish_signups(
        spark, folder, f"{run}/rejects", f"{run}/checkpoint", topic_path=f"{run}/topic",
        file_glob=glob, flat_store=f"{run}/flat",
    )
    return spark.read.parquet(f"{run}/flat").drop("run", "epoch")


def signup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flat sign-up events built from accepted replies, as the publisher sends them (not published)."""
    return PR.signup_events(PR.flattened(judged(spark, data_dir)))


def publish_signups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the landed replies to a topic, then read back and decode what was published.

    The publish stream drains the landed replies into a topic folder, a rejects table and
    a publish log in a fresh run folder; each published message is decoded and joined
    to the log by event id to recover the reply it came from.
    """
    prepare(spark)
    run = run_folder(spark, "publish_signups")
    folder, glob = landed_table_stream_location(spark, data_dir, PROFILE_RESPONSES)
    checkpoint_root(spark)
    jobs.publish_signups(
        spark, folder, f"{run}/rejects", f"{run}/checkpoint", topic_path=f"{run}/topic",
        file_glob=glob, publish_log=f"{run}/published",
    )
    published = decode_messages(spark.read.schema(ENVELOPE).parquet(f"{run}/topic"))
    log = spark.read.parquet(f"{run}/published").select("source_id", "id")
    return log.join(published, "id").select("source_id", *EVENT_FIELDS)


def signup_losses_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour, how many sign-ups reach each stage from fetched reply to decodable message."""
    replies = judged(spark, data_dir)
    reports = read_table(spark, data_dir, DELIVERY_REPORTS)
    return volume.losses_per_hour(replies, reports, unique_messages(spark, data_dir, ["id", "timestamp"]))
