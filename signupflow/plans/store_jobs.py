"""Batch jobs that rewrite the user and count stores, and the queries that run them.

Each store job replaces a versioned Parquet store (see `signupflow.sinks.stores`) and
is idempotent: running it again with the same input writes an identical version.
The query functions run a job in a fresh run folder under the shared checkpoint
folder and return the store read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signupflow.operators import counts as C
from signupflow.operators import anonymous, history, repair, users
from signupflow.plans.stores import user_docs
from signupflow.plans.topic_reports import POSITION_KEEP, decoded_topic
from signupflow.plans.window_counts import compact_partial_counts as compacted_counts
from signupflow.plans.window_counts import gender_window_counts, stored_count_docs
from signupflow.session import prepare, run_folder
from signupflow.sinks.stores import replace_store, write_versioned
from signupflow.schemas import EVENT_FIELDS

COUNT_COLUMNS = ["window_start", "window_end", "male_count", "female_count", "total_count"]


def compact_count_store(spark: SparkSession, docs: DataFrame, store: str) -> DataFrame:
    """Write the partial count documents compacted to one document per window."""
    version = write_versioned(spark, C.compact_count_docs(docs), store)
    return spark.read.parquet(f"{store}/version={version}")


def upsert_count_store(spark: SparkSession, store: str, incoming: DataFrame, seed: DataFrame) -> DataFrame:
    """Replace stored windows by `incoming` counts by window; keep the other stored windows."""

    def merge(current: DataFrame) -> DataFrame:
        return C.upsert_counts(current.select(*COUNT_COLUMNS), incoming.select(*COUNT_COLUMNS))

    return replace_store(spark, store, merge, seed=seed)


def merge_user_store(spark: SparkSession, store: str, incoming: DataFrame, seed: DataFrame) -> DataFrame:
    """Merge decoded events into the user store by id, newest event time winning."""

    def merge(current: DataFrame) -> DataFrame:
        return users.merge_users(current.select(*EVENT_FIELDS), incoming.select(*EVENT_FIELDS))

    return replace_store(spark, store, merge, seed=seed)


def repair_user_store(spark: SparkSession, store: str, topic: DataFrame, seed: DataFrame) -> DataFrame:
    """Give stored users the fields an old decoder lost, from their messages; every document stays, with a `status`."""
    return replace_store(spark, store, lambda current: repair.repaired_documents(current, topic), seed=seed)


def merge_user_history(spark: SparkSession, store: str, incoming: DataFrame, seed: DataFrame) -> DataFrame:
    """Merge versions of users' details into the stored ones, late ones between older ones; returns all stored versions."""
    return replace_store(spark, store, lambda current: history.merge_versions(current, incoming), seed=seed)


def promoted_user_store(spark: SparkSession, users_df: DataFrame, store: str, columns: Sequence[str] = ("picture",)) -> DataFrame:
    """Write users with the named text columns stored as VARIANT values."""
    version = write_versioned(spark, users.promote_columns(users_df, columns), store)
    return spark.read.parquet(f"{store}/version={version}")


def compact_partial_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count store compacted to one document per window, as written."""
    run = run_folder(spark, "compact_partial_counts")
    return compact_count_store(spark, stored_count_docs(spark, data_dir), f"{run}/counts")


def upsert_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The count store after upserting the topic's per-minute counts."""
    prepare(spark)
    run = run_folder(spark, "upsert_window_counts")
    seed = compacted_counts(spark, data_dir)
    incoming = gender_window_counts(spark, data_dir)
    return upsert_count_store(spark, f"{run}/counts", incoming, seed)


def upsert_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """The user store after merging the decoded topic into it."""
    prepare(spark)
    run = run_folder(spark, "upsert_users")
    seed = user_docs(spark, data_dir).select(*EVENT_FIELDS)
    incoming = decoded_topic(spark, data_dir)
    return merge_user_store(spark, f"{run}/users", incoming, seed)


def user_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of a user's details with the time it was valid, after merging the topic into the stored documents."""
    prepare(spark)
    run = run_folder(spark, "user_history")
    seed = history.document_versions(user_docs(spark, data_dir))
    incoming = history.message_versions(decoded_topic(spark, data_dir, keep=["partition", "offset"]))
    return history.periods(merge_user_history(spark, f"{run}/versions", incoming, seed))


def share_anonymous_users(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """One anonymous row per signed-up person, in a table of its own; at least `k` people share each combination."""
    prepare(spark)
    run = run_folder(spark, "share_anonymous_users")
    events = decoded_topic(spark, data_dir, fields=["email", "gender", "address", "dob", "timestamp"], keep=POSITION_KEEP)
    anonymous.people_by_details(events).write.parquet(f"{run}/counts")
    anonymous.anonymous_rows(spark.read.parquet(f"{run}/counts"), k).write.parquet(f"{run}/published")
    return spark.read.parquet(f"{run}/published")


def promote_json_strings(spark: SparkSession, data_dir: str, column: str = "picture") -> DataFrame:
    """Per stored event: the kind of value `picture` was stored as and its JSON text."""
    prepare(spark)
    run = run_folder(spark, "promote_json_strings")
    stored = promoted_user_store(spark, decoded_topic(spark, data_dir, fields=["id", column]), f"{run}/users", [column])
    value = F.col(column)
    shape = F.call_function("schema_of_variant", value)
    kind = (
        F.when(value.isNull(), F.lit("null"))
        .when(shape.startswith("OBJECT"), F.lit("object"))
        .when(shape.startswith("ARRAY"), F.lit("array"))
        .otherwise(F.lit("string"))
    )
    return stored.select("id", kind.alias(f"{column}_kind"), F.to_json(value).alias(f"{column}_value"))
