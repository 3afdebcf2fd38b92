"""Health of the topic: decode failures, field completeness, schema loss and event lag."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from signupflow.schemas import EVENT_FIELDS


def hour_of(ts: Column) -> Column:
    """Start of the epoch-aligned UTC hour holding `ts`."""
    return F.window(ts, "1 hour").getField("start")


def decode_error_rate(classified: DataFrame) -> DataFrame:
    """Per broker hour and reason (NULL for good rows): messages and their share of the hour."""
    per_reason = classified.groupBy(hour_of(F.col("broker_time")).alias("hour_start"), "reason").agg(
        F.count(F.lit(1)).alias("messages")
    )
    hour_total = F.sum("messages").over(Window.partitionBy("hour_start"))
    return per_reason.withColumn("share", F.col("messages") / hour_total)


def field_completeness(events: DataFrame, fields: list[str] = EVENT_FIELDS) -> DataFrame:
    """Per broker hour and decoded field: all messages and those carrying a value."""
    wide = events.groupBy(hour_of(F.col("broker_time")).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("messages"), *[F.count(F.col(f)).alias(f) for f in fields]
    )
    return wide.unpivot(["hour_start", "messages"], fields, "field", "filled").select(
        "hour_start", "field", "messages", "filled"
    )


def schema_loss(both: DataFrame) -> DataFrame:
    """Per intended field: rows carrying a value, and how many of those the as-written schema loses.

    `both` holds each intended field as `i_<field>` and each as-written one as `w_<field>`;
    `id` pairs with `_id`, and `dob` has no as-written column, so all of it is lost.
    """
    aggs = []
    for f in EVENT_FIELDS:
        intended = F.col(f"i_{f}")
        written = "_id" if f == "id" else f
        lost = F.lit(True) if f == "dob" else F.col(f"w_{written}").isNull()
        aggs.append(F.count(intended).alias(f"{f}__filled"))
        aggs.append(F.count_if(intended.isNotNull() & lost).alias(f"{f}__lost"))
    wide = both.agg(*aggs)
    pairs = [F.struct(F.lit(f).alias("field"), F.col(f"{f}__filled").alias("intended_filled"), F.col(f"{f}__lost").alias("lost")) for f in EVENT_FIELDS]
    return wide.select(F.inline(F.array(*pairs)))


def lag_seconds(broker_time: Column, event_time: Column) -> Column:
    """Broker time minus event time in seconds, to the microsecond."""
    return (F.unix_micros(broker_time) - F.unix_micros(event_time)) / F.lit(1_000_000.0)


def lag_stats(messages: DataFrame) -> DataFrame:
    """Per broker hour: messages with an event time and the min, mean and max lag."""
    rows = messages.where(F.col("timestamp").isNotNull()).select(
        hour_of(F.col("broker_time")).alias("hour_start"),
        lag_seconds(F.col("broker_time"), F.col("timestamp")).alias("lag"),
    )
    return rows.groupBy("hour_start").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("lag").alias("min_lag"),
        F.avg("lag").alias("avg_lag"),
        F.max("lag").alias("max_lag"),
    )


def lag_percentiles(messages: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per broker hour: approximate p50, p95 and p99 lag from a bounded quantile summary.

    `percentile_approx` keeps a Greenwald-Khanna summary per hour whose rank error is at
    most messages / accuracy, and returns a lag value that occurs in the hour.
    """
    rows = messages.where(F.col("timestamp").isNotNull()).select(
        hour_of(F.col("broker_time")).alias("hour_start"),
        lag_seconds(F.col("broker_time"), F.col("timestamp")).alias("lag"),
    )
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (
        rows.groupBy("hour_start")
        .agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
        .select("hour_start", "messages", *[F.col("q")[i].alias(n) for i, n in enumerate(["p50", "p95", "p99"])])
    )


def late_events(messages: DataFrame, delay_seconds: float = 120.0) -> DataFrame:
    """Messages whose event time trails broker time by more than the delay."""
    lateness = lag_seconds(F.col("broker_time"), F.col("timestamp"))
    return messages.where(F.col("timestamp").isNotNull()).select(
        "partition",
        "offset",
        F.col("timestamp").alias("event_time"),
        "broker_time",
        lateness.alias("lateness_seconds"),
    ).where(F.col("lateness_seconds") > delay_seconds)
