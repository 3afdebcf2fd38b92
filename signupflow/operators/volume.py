"""How many sign-ups arrive per hour: losses from stage to stage, and hours out of the ordinary."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

STAGES = ["replies", "accepted", "delivered", "failed", "messages", "good_messages", "signups"]


def _per_hour(rows: DataFrame, time: str, **counts: Column) -> DataFrame:
    """Counts per hour of `time`, 0 for every other stage."""
    summed = rows.groupBy(F.date_trunc("hour", time).alias("hour_start")).agg(*[c.alias(n) for n, c in counts.items()])
    return summed.select("hour_start", *[F.col(s) if s in counts else F.lit(0).cast("long").alias(s) for s in STAGES])


def losses_per_hour(replies: DataFrame, reports: DataFrame, messages: DataFrame) -> DataFrame:
    """Per hour in which anything happened, how many sign-ups reached each stage of the flow.

    `replies` are judged replies, one per source_id; `messages` hold one row per position with
    broker_time, the decoded id, and timestamp, which only a good message has. An id counts once an hour.
    """
    hour, good = F.date_trunc("hour", "broker_time"), F.col("timestamp").isNotNull()
    ids = messages.groupBy(hour.alias("hour"), "id").agg(F.count(F.lit(1)).alias("n"), F.count_if(good).alias("good"))
    stages = [
        _per_hour(replies, "fetched_at", replies=F.count(F.lit(1)), accepted=F.count_if(F.col("reason").isNull())),
        _per_hour(reports, "reported_at", delivered=F.count_if(F.col("error").isNull()), failed=F.count("error")),
        _per_hour(ids, "hour", messages=F.sum("n"), good_messages=F.sum("good"), signups=F.count_if(F.expr("id is not null and good > 0"))),
    ]
    both = stages[0].unionByName(stages[1]).unionByName(stages[2])
    return both.groupBy("hour_start").agg(*[F.sum(s).alias(s) for s in STAGES])


def volume_alerts(messages: DataFrame, days: int = 7, tolerance: float = 4.0) -> DataFrame:
    """Messages per hour, the median of the same hour on the `days` days before, and an alert where they differ much.

    `messages` hold one row per position with broker_time. Hours without messages count as 0.
    A count differs much if it is off by over `tolerance` square roots of the expected one, the
    spread of independent arrivals. Later messages change no earlier row.
    """
    counted = messages.groupBy(F.date_trunc("hour", "broker_time").alias("hour_start")).agg(F.count(F.lit(1)).alias("n"))
    span = counted.agg(F.min("hour_start").alias("a"), F.max("hour_start").alias("b")).where("a is not null")
    hours = span.select(F.explode(F.expr("sequence(a, b, interval 1 hour)")).alias("hour_start"))
    filled = hours.join(counted, "hour_start", "left").select("hour_start", F.coalesce("n", F.lit(0)).alias("messages"))
    same_hour = Window.partitionBy(F.hour("hour_start")).orderBy("hour_start").rowsBetween(-days, -1)
    off = F.col("messages") - F.col("expected")
    limit = tolerance * F.sqrt(F.greatest("expected", F.lit(1.0)))
    alert = F.when(off > limit, "flood").when(off < -limit, "outage")
    return filled.withColumn("expected", F.percentile("messages", F.lit(0.5)).over(same_hour)).withColumn("alert", alert)
