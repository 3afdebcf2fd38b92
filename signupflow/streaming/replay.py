"""Writing dead-lettered micro-batches back into the user store, exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from signupflow.schemas import EVENT, EVENT_FIELDS, stored
from signupflow.streaming.batches import write_batches

BATCH = ["run", "epoch", "batch_id"]
LETTERS = stored(EVENT)


def replayed_marker_path(dead_letters: str) -> str:
    """Marker table of replayed batches, kept inside the dead-letter folder."""
    return f"{dead_letters}/_replayed"


def replay_dead_letters(spark: SparkSession, dead_letters: str, store: str) -> int:
    """Copy every not yet replayed dead-letter batch into the store and mark it replayed.

    Replayed rows go to store partitions of their own (`epoch` = -1 - original epoch),
    overwritten on every replay, and markers are written after the
    store, so a run interrupted between the two steps is completed by the next run,
    and a run after a complete one adds nothing. Rows that a rerun of their batch has written to
    the store after all are left out. Returns the number of rows replayed.

    The store is compared row by row only when it holds rows of these batches. Otherwise the
    persisted rows do not depend on it: Spark drops what it has persisted from a path as soon
    as that path is written to, and would work the rows out again for the markers.
    """
    try:
        letters = spark.read.schema(LETTERS).parquet(dead_letters)
    except AnalysisException:
        return 0
    markers = replayed_marker_path(dead_letters)
    try:
        done = spark.read.parquet(markers).select(*BATCH)
        letters = letters.join(done, BATCH, "left_anti")
    except AnalysisException:
        pass
    batches = letters.select(*BATCH).distinct().persist()
    todo = letters.select(*EVENT_FIELDS, *BATCH)
    try:
        open_batches, first, last = batches.agg(F.count(F.lit(1)), F.min("epoch"), F.max("epoch")).first()
        if not open_batches:
            return 0
        stored = _stored_rows(spark, store, batches, first, last)
        if stored is not None and stored.limit(1).count():
            todo = todo.exceptAll(stored.select(*todo.columns))
        todo = todo.persist()
        n = todo.count()
        if n:
            write_batches(todo.withColumn("epoch", -1 - F.col("epoch")), store)
            marks = todo.groupBy(*BATCH).agg(F.count(F.lit(1)).alias("rows")).withColumn(
                "replayed_at", F.current_timestamp()
            )
            write_batches(marks, markers)
        return n
    finally:
        todo.unpersist()
        batches.unpersist()


def _stored_rows(spark: SparkSession, store: str, batches: DataFrame, first: int, last: int) -> DataFrame | None:
    """Rows of the given batches in the store, looked for only in its epochs `first` to `last`; None without a store."""
    try:
        stored = spark.read.schema(LETTERS).parquet(store)
    except AnalysisException:
        return None
    return stored.where(F.col("epoch").between(first, last)).join(batches, BATCH, "left_semi")
