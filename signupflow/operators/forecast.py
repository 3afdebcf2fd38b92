"""Hourly sign-up forecast for the day after the data, from per-minute counts.

Seasonal-median forecast: each hour of the next day gets the median of the counts of
the same UTC hour of day over the observed days (hours without sign-ups count as
zero), so a single busy hour does not lift the plan. The 10th and 90th percentile of
the same hours give a planning band. Per-minute counts roll up to at most 24 rows per
day; the whole forecast runs over that small table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hourly_counts(per_minute: DataFrame) -> DataFrame:
    """Sign-ups per UTC hour over every hour from the first to the last one with data."""
    hourly = per_minute.groupBy(F.window("window_start", "1 hour").getField("start").alias("hour_start")).agg(
        F.sum("total_count").alias("signups")
    )
    span = hourly.agg(F.min("hour_start").alias("lo"), F.max("hour_start").alias("hi"))
    grid = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return grid.join(hourly, "hour_start", "left").select("hour_start", F.coalesce("signups", F.lit(0)).alias("signups"))


def next_day_forecast(per_minute: DataFrame) -> DataFrame:
    """The 24 hours after the last observed hour with forecast, low and high sign-ups."""
    hours = hourly_counts(per_minute).withColumn("hour_of_day", F.hour("hour_start"))
    profile = hours.groupBy("hour_of_day").agg(
        F.median("signups").alias("forecast_signups"),
        F.percentile("signups", 0.1).alias("low_signups"),
        F.percentile("signups", 0.9).alias("high_signups"),
        F.count(F.lit(1)).alias("history_days"),
    )
    last = hours.agg(F.max("hour_start").alias("last"))
    ahead = last.select(
        F.explode(
            F.sequence(
                F.col("last") + F.expr("INTERVAL 1 HOUR"),
                F.col("last") + F.expr("INTERVAL 24 HOURS"),
                F.expr("INTERVAL 1 HOUR"),
            )
        ).alias("hour_start")
    ).withColumn("hour_of_day", F.hour("hour_start"))
    out = ahead.join(profile, "hour_of_day", "left")
    return out.select("hour_start", "forecast_signups", "low_signups", "high_signups", "history_days")
