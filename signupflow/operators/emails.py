"""Per-email sign-up statistics: repeats, top accounts, distinct counts and heavy hitters."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signupflow.functions.text import normalized_email


def repeat_signups(messages: DataFrame) -> DataFrame:
    """Per normalized email: messages, distinct non-NULL ids, first and last event time.

    `messages` holds one row per topic position with `email`, `id` and `timestamp`.
    A load-test account can own a large share of the rows; every aggregate here is
    combined map-side, and the distinct count is planned as a two-level aggregate
    over (email, id), so that account never sits in one task as raw rows.
    """
    return (
        messages.where(F.col("email").isNotNull())
        .groupBy(normalized_email(F.col("email")).alias("email"))
        .agg(
            F.count(F.lit(1)).alias("signups"),
            F.count_distinct("id").alias("distinct_ids"),
            F.min("timestamp").alias("first_seen"),
            F.max("timestamp").alias("last_seen"),
        )
    )


def top_emails(repeats: DataFrame, k: int = 10) -> DataFrame:
    """The `k` emails with the most sign-ups (ties by email), ranked from 1.

    `orderBy(...).limit(k)` is planned as a per-partition top-k merged once, not a
    global sort; the rank is then numbered over those k rows only.
    """
    top = repeats.orderBy(F.col("signups").desc(), F.col("email").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("signups").desc(), F.col("email").asc()))
    return top.select(rank.cast("int").alias("rank"), "email", "signups", "distinct_ids")


def distinct_emails_per_hour(events: DataFrame, approx_rsd: float | None = None) -> DataFrame:
    """Per event-time hour: sign-ups and distinct normalized emails (exact, or HyperLogLog++)."""
    rows = events.where(F.col("timestamp").isNotNull() & F.col("email").isNotNull())
    email = normalized_email(F.col("email"))
    if approx_rsd is None:
        distinct = F.count_distinct(email).alias("distinct_emails")
    else:
        distinct = F.approx_count_distinct(email, approx_rsd).alias("approx_distinct_emails")
    return rows.groupBy(F.window("timestamp", "1 hour").getField("start").alias("hour_start")).agg(
        F.count(F.lit(1)).alias("signups"), distinct
    )


def heavy_hitters(emails: DataFrame, share: float = 0.01, counters: int = 2000) -> DataFrame:
    """Emails holding at least `share` of all rows, from mergeable Misra-Gries summaries.

    Each partition folds its Arrow batches into at most `counters` counters, so memory
    per task is bounded whatever the number of distinct emails. The task function is
    self-contained, so executors need only pandas, not this package. The partition summaries
    are summed by email; every estimate undercounts by at most n / (counters + 1).
    Reported: emails whose estimate reaches `share` minus that bound, so no true heavy
    hitter is missed. `emails` holds one `email` column, NULLs already removed.
    """

    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        import pandas as pd

        def reduce_to_counters(counts: pd.Series) -> pd.Series:
            # Misra-Gries decrement step: subtract the (counters + 1)-th largest count.
            if len(counts) <= counters:
                return counts
            cut = counts.nlargest(counters + 1).iloc[-1]
            kept = counts - cut
            return kept[kept > 0]

        summary = pd.Series(dtype="int64")
        n = 0
        for batch in batches:
            n += len(batch)
            batch_counts = batch["email"].value_counts()
            summary = reduce_to_counters(summary.add(batch_counts, fill_value=0).astype("int64"))
        rows = pd.DataFrame({"email": summary.index.astype(object), "est": summary.values.astype("int64")})
        total = pd.DataFrame({"email": [None], "est": [n]})
        yield pd.concat([rows, total], ignore_index=True)

    summaries = emails.mapInPandas(summarize, "email string, est long")
    merged = summaries.groupBy("email").agg(F.sum("est").alias("est"))
    n = merged.where(F.col("email").isNull()).select(F.sum("est")).scalar()
    bound = n / F.lit(counters + 1)
    return merged.where(F.col("email").isNotNull() & (F.col("est") >= n * F.lit(share) - bound)).select(
        "email", F.col("est").cast("bigint").alias("est_signups")
    )
