"""Sign-up counts per event-time window, per micro-batch and in the count store.

Every count is a `groupBy` with built-in aggregates, so Spark plans a partial
aggregate before the shuffle: a hot window (the busy hour, live traffic falling in
one minute) is combined map-side and never lands in one task as raw rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MINUTE_MICROS = 60_000_000
WATERMARK_DELAY = "2 minutes"
DEFAULT_FIRST_START = "2026-03-02 00:00:00"
CATEGORIES = ("male", "female")


def gender_counts(gender: Column, categories: Sequence[str] = CATEGORIES) -> list[Column]:
    """`<category>_count` per category (exact, case-sensitive match) and `total_count`."""
    per_category = [F.count_if(gender == F.lit(c)).alias(f"{c}_count") for c in categories]
    return per_category + [F.count(F.lit(1)).alias("total_count")]


def window_counts(
    events: DataFrame,
    width: str = "1 minute",
    keys: Sequence[str] = (),
    time_col: str = "timestamp",
    gender_col: str = "gender",
) -> DataFrame:
    """Male, female and total counts per epoch-aligned tumbling window (and extra keys).

    Rows with a NULL event time belong to no window. Empty windows give no row.
    The result keeps the window as a `window` struct of `start` and `end`.
    """
    return (
        events.where(F.col(time_col).isNotNull())
        .groupBy(*keys, F.window(time_col, width).alias("window"))
        .agg(*gender_counts(F.col(gender_col)))
    )


def flatten_window(counts: DataFrame) -> DataFrame:
    """Replace the `window` struct with `window_start` and `window_end` columns."""
    rest = [c for c in counts.columns if c != "window"]
    lead = [c for c in rest if c == "batch_id"]
    tail = [c for c in rest if c != "batch_id"]
    return counts.select(
        *lead,
        F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        *tail,
    )


def summed_counts(partial: DataFrame) -> DataFrame:
    """One row per window from the partial counts of many batches."""
    counts = ["male_count", "female_count", "total_count"]
    return partial.groupBy("window").agg(*[F.sum(c).cast("bigint").alias(c) for c in counts])


def category_window_counts(events: DataFrame, width: str = "1 minute") -> DataFrame:
    """Sign-ups per window for every gender value exactly as sent, NULL as its own group."""
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy(F.window("timestamp", width).alias("window"), F.col("gender"))
        .agg(F.count(F.lit(1)).alias("signups"))
        .select(
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "gender",
            "signups",
        )
    )


def broker_batch_id(broker_time: Column, first_start: str = DEFAULT_FIRST_START, trigger_micros: int = MINUTE_MICROS) -> Column:
    """Micro-batch of a message under a fixed processing-time trigger started at `first_start`.

    Replays the count job's one-minute trigger from broker time: the message landed in
    the trigger interval its broker timestamp falls in.
    """
    start = F.unix_micros(F.to_timestamp(F.lit(first_start)))
    return F.floor((F.unix_micros(broker_time) - start) / F.lit(trigger_micros)).cast("bigint")


def per_batch_window_counts(events: DataFrame) -> DataFrame:
    """Counts per `batch_id` and window, each batch counted alone (no state across batches)."""
    return flatten_window(window_counts(events, keys=["batch_id"]))


def preview_windows(per_batch: DataFrame, n: int = 20) -> DataFrame:
    """The `n` earliest windows of each batch with their rank, as the count job prints them."""
    rank = F.row_number().over(Window.partitionBy("batch_id").orderBy("window_start"))
    ranked = per_batch.withColumn("rank", rank.cast("int")).where(F.col("rank") <= n)
    return ranked.select("batch_id", "rank", *[c for c in per_batch.columns if c != "batch_id"])


def batch_window_counts(events: DataFrame) -> DataFrame:
    """Counts and greatest event time per (batch_id, one-minute window): the one pass over the data.

    Each trigger interval holds its own minute plus a few late events, so this table is
    bounded by the time span, not the volume; every watermark step below works on it.
    """
    return (
        events.where(F.col("timestamp").isNotNull())
        .groupBy("batch_id", F.window("timestamp", "1 minute").alias("window"))
        .agg(*gender_counts(F.col("gender")), F.max("timestamp").alias("max_event_time"))
    )


# Which watermark judges a batch's rows late: the one computed from all earlier batches
# (`CURRENT`, the rule the count jobs specify), or the one the previous batch ran under
# (`PREVIOUS`, what Spark's stateful operators apply since Spark 3.4, so that chained
# stateful operators never drop rows an upstream operator emitted in time).
CURRENT = 1
PREVIOUS = 2


def batch_watermarks(per_batch_window: DataFrame, delay: str = WATERMARK_DELAY, lag: int = CURRENT) -> DataFrame:
    """Watermark that judges each batch: the greatest event time of the batches `lag` or more
    before it, minus `delay` (`lag=1`: all earlier batches).

    The first batch with rows has none. The running maximum runs over one row per
    trigger interval with data, a table bounded by the time span.
    """
    per_batch = per_batch_window.groupBy("batch_id").agg(F.max("max_event_time").alias("max_event_time"))
    earlier = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, -lag)
    return per_batch.select(
        "batch_id",
        (F.max("max_event_time").over(earlier) - F.expr(f"INTERVAL {delay}")).alias("watermark"),
    )


def judged_batch_windows(events: DataFrame, delay: str = WATERMARK_DELAY, lag: int = CURRENT) -> DataFrame:
    """Per (batch, window) counts with the batch's watermark and `late`: the window ends at or before it.

    The join of the two small tables is left to adaptive execution, which broadcasts
    the per-batch side when its measured size allows and shuffles otherwise.
    """
    per_batch_window = batch_window_counts(events)
    marks = batch_watermarks(per_batch_window, delay, lag)
    return per_batch_window.join(marks, "batch_id", "left").withColumn(
        "late", F.coalesce(F.col("window.end") <= F.col("watermark"), F.lit(False))
    )


def watermark_dropped_rows(events: DataFrame, delay: str = WATERMARK_DELAY, lag: int = CURRENT) -> DataFrame:
    """Per batch with at least one dropped row: its watermark and the number of rows dropped."""
    return (
        judged_batch_windows(events, delay, lag)
        .where("late")
        .groupBy("batch_id")
        .agg(F.max("watermark").alias("watermark"), F.sum("total_count").alias("dropped"))
    )


def watermarked_window_counts(events: DataFrame, delay: str = WATERMARK_DELAY, lag: int = CURRENT) -> DataFrame:
    """Final per-window counts of a stateful count with a watermark: late rows are dropped."""
    kept = judged_batch_windows(events, delay, lag).where(~F.col("late"))
    totals = [F.sum(c).cast("bigint").alias(c) for c in ("male_count", "female_count", "total_count")]
    return flatten_window(kept.groupBy("window").agg(*totals))


def closed_windows(counts: DataFrame, events: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Windows an append-mode count has emitted: `window_end` at or before the final watermark."""
    final_mark = batch_window_counts(events).agg(
        (F.max("max_event_time") - F.expr(f"INTERVAL {delay}")).alias("final_watermark")
    ).scalar()
    return counts.where(F.col("window_end") <= final_mark)


def compact_count_docs(docs: DataFrame) -> DataFrame:
    """Merge the partial documents of each window into one count (NULL values skipped)."""
    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)

    return docs.groupBy(F.col("window.start").alias("window_start")).agg(
        F.max("window.end").alias("window_end"),
        total("male_count"),
        total("female_count"),
        total("total_count"),
        F.count(F.lit(1)).alias("documents"),
        F.count_if(F.col("male_count").isNull() | F.col("female_count").isNull()).alias("incomplete"),
    )


def daily_rollup(docs: DataFrame) -> DataFrame:
    """Daily totals of stored count documents and the number of distinct windows per day."""
    def total(c: str) -> Column:
        return F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c)

    return docs.groupBy(F.to_date(F.col("window.start")).alias("day")).agg(
        total("male_count"),
        total("female_count"),
        total("total_count"),
        F.count_distinct(F.col("window.start")).alias("windows"),
    )


def reconcile_counts(stored: DataFrame, recomputed: DataFrame) -> DataFrame:
    """Windows whose stored and recomputed counts differ; a missing side counts as zero."""
    s = stored.select(
        "window_start",
        F.col("male_count").alias("stored_male"),
        F.col("female_count").alias("stored_female"),
        F.col("total_count").alias("stored_total"),
    )
    r = recomputed.select(
        "window_start",
        F.col("male_count").alias("recomputed_male"),
        F.col("female_count").alias("recomputed_female"),
        F.col("total_count").alias("recomputed_total"),
    )
    cols = ["stored_male", "stored_female", "stored_total", "recomputed_male", "recomputed_female", "recomputed_total"]
    both = s.join(r, "window_start", "full_outer").select(
        "window_start", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )
    differs = (
        (F.col("stored_male") != F.col("recomputed_male"))
        | (F.col("stored_female") != F.col("recomputed_female"))
        | (F.col("stored_total") != F.col("recomputed_total"))
    )
    return both.where(differs).withColumn("total_diff", F.col("stored_total") - F.col("recomputed_total"))


def upsert_counts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """One row per window: incoming counts replace stored ones; other stored windows stay."""
    counts = ["male_count", "female_count", "total_count"]
    s = stored.select("window_start", *[F.col(c).alias(f"s_{c}") for c in counts])
    n = incoming.select("window_start", F.lit(True).alias("_new"), *[F.col(c).alias(f"n_{c}") for c in counts])
    merged = s.join(n, "window_start", "full_outer")
    is_new = F.coalesce(F.col("_new"), F.lit(False))
    return merged.select(
        "window_start",
        (F.col("window_start") + F.expr("INTERVAL 1 MINUTE")).alias("window_end"),
        *[F.when(is_new, F.col(f"n_{c}")).otherwise(F.col(f"s_{c}")).alias(c) for c in counts],
        F.when(is_new, F.lit("topic")).otherwise(F.lit("store")).alias("source"),
    )
