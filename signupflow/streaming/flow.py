"""The whole flow: replies are published to a topic, which feeds the user store and the count store."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signupflow.operators.counts import summed_counts
from signupflow.streaming import jobs as J


@dataclass(frozen=True)
class SignupFlow:
    """Three chained streams in `folder`, each with a checkpoint of its own.

    Replies may arrive and `run` be called any number of times; each reply is published, stored
    and counted once. Rejected replies lie in `rejects` with their reason.
    """

    replies: str
    folder: str
    file_glob: str | None = None

    def run(self, spark: SparkSession, trigger: str = "available_now") -> None:
        topic = J.StreamSource(path=f"{self.folder}/topic")
        J.publish_signups(
            spark, self.replies, f"{self.folder}/rejects", f"{self.folder}/publishing", topic_path=topic.path,
            file_glob=self.file_glob, event_time="fetched_at", trigger=trigger,
        )
        J.ingest_users(spark, topic, f"{self.folder}/users", f"{self.folder}/ingesting", trigger=trigger)
        J.count_signups_per_batch(
            spark, topic, f"{self.folder}/counts", f"{self.folder}/counting", trigger=trigger,
            starting_offsets="earliest", show=lambda preview: None,
        )

    def windows(self, spark: SparkSession) -> DataFrame:
        """The count store summed per window, beside the stored users of the window, which must be as many."""
        users = spark.read.parquet(f"{self.folder}/users").where("timestamp is not null")
        stored = users.groupBy(F.window("timestamp", "1 minute").alias("window")).agg(F.count(F.lit(1)).alias("stored_users"))
        counted = summed_counts(spark.read.parquet(f"{self.folder}/counts"))
        filled = [F.coalesce(c, F.lit(0)).alias(c) for c in ("male_count", "female_count", "total_count", "stored_users")]
        both = counted.join(stored, "window", "full_outer")
        return both.select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"), *filled)
