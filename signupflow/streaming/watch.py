"""Watching deliveries live: does the message of every delivery report reach the topic?"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signupflow.operators.decode import POSITION
from signupflow.session import prepare
from signupflow.streaming import batches as B
from signupflow.streaming.jobs import StreamSource, start_stream

REPORT_SCHEMA = "report_id BIGINT, topic STRING, partition INT, offset BIGINT, error STRING, reported_at TIMESTAMP"


def judged_reports(reports: DataFrame, messages: DataFrame, wait: str, lateness: str) -> DataFrame:
    """Streams of reports and messages joined to one row per report of a delivery.

    Both sides are kept only while their wait lasts: a report that has found no message leaves
    as lost once both streams have passed its time by `wait` and `lateness`, and is forgotten.
    """
    sent = reports.withWatermark("reported_at", lateness)
    # The condition names the time, so that failed reports still move the watermark on.
    sent = sent.where(F.when(F.col("error").isNull(), F.col("reported_at")).isNotNull()).drop("error")
    arrived = messages.select(*[F.col(c).alias(f"_{c}") for c in POSITION], F.col("timestamp").alias("broker_time"))
    arrived = arrived.withWatermark("broker_time", lateness).dropDuplicates([f"_{c}" for c in POSITION] + ["broker_time"])
    near = F.expr(f"broker_time between reported_at - interval {wait} and reported_at + interval {wait}")
    for c in POSITION:
        near &= F.col(c) == F.col(f"_{c}")
    status = F.when(F.col("broker_time").isNull(), "lost").otherwise("arrived").alias("status")
    return sent.join(arrived, near, "left_outer").select("report_id", *POSITION, "reported_at", status, "broker_time")


def watch_deliveries(
    spark: SparkSession,
    reports: str,
    source: StreamSource,
    verdicts: str,
    checkpoint: str,
    wait: str = "10 minutes",
    lateness: str = "1 minute",
    trigger: str = "continuous",
) -> StreamingQuery:
    """Write to `verdicts`, for every delivery report landed in `reports`, whether its message arrived.

    A message counts when its broker time is at most `wait` before or after the report. Each
    report is written once: at once if the message is there, else when its wait is over on
    both streams. Rows of either stream may be out of order by `lateness`. After a restart, lost
    reports wait until both streams have brought new rows.
    """
    prepare(spark)
    landed = spark.readStream.schema(REPORT_SCHEMA)
    if source.max_per_trigger:
        landed = landed.option("maxFilesPerTrigger", str(source.max_per_trigger))
    judged = judged_reports(landed.parquet(reports), source.read(spark, "earliest"), wait, lateness)

    def each(df: DataFrame, batch_id: int) -> None:
        B.write_batches(df.withColumn(B.EPOCH, F.lit(batch_id).cast("bigint")), verdicts)

    return start_stream(judged.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), trigger)
