"""Micro-batch plumbing for `foreachBatch` jobs: idempotent stores, fan-out and error isolation.

`foreachBatch` is at-least-once: after a failure Spark runs the same batch again with
the same id. Every store here is therefore partitioned by the query that wrote it (`run`,
an id kept in the query's checkpoint) and its micro-batch id (`epoch`), and written with
dynamic partition overwrite: a replayed batch replaces its own output, and a query with a
new checkpoint, whose batch ids start again at 0, adds to what is stored. The logical `batch_id` (the micro-batch
itself live, or the replayed trigger interval) is an ordinary column, so a replay of
a long backlog writes one partition, not one per minute.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signupflow.session import path_exists
from signupflow.sinks.stores import MongoStore

log = logging.getLogger(__name__)

BatchWriter = Callable[[DataFrame, int], None]


EPOCH = "epoch"
RUN = "run"


def current_run(df: DataFrame) -> str:
    """Id of the streaming query whose batch is being written; "batch" outside a stream."""
    return df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId") or "batch"


def write_batches(df: DataFrame, path: str, *by: str) -> None:
    """Write rows into `path`, partitioned by query and micro-batch, replacing only the batches present.

    `by` names the partition columns below the query, `epoch` unless told otherwise.
    """
    if RUN not in df.columns:
        df = df.withColumn(RUN, F.lit(current_run(df)))
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*(by or (EPOCH,)), RUN)
        .parquet(path)
    )


def tag_batch(df: DataFrame, batch_id: int, replay_batch: Column | None = None) -> DataFrame:
    """Add `epoch` (the micro-batch id) and `batch_id` (the same, or the replayed trigger interval)."""
    epoch = F.lit(batch_id).cast("bigint")
    col = epoch if replay_batch is None else replay_batch
    return df.withColumn("batch_id", col).withColumn(EPOCH, epoch)


def batch_store(store: str | MongoStore) -> BatchWriter:
    """A writer to a Parquet folder or a MongoDB collection; `df` must already carry `epoch`, and `_id` for MongoDB."""

    def write(df: DataFrame, batch_id: int) -> None:
        if isinstance(store, MongoStore):
            store.put(df.drop("batch_id", EPOCH))
        else:
            write_batches(df, store)

    return write


def first_deliveries(df: DataFrame, batch_id: int, key: list[str], day: str, known: str) -> DataFrame:
    """Rows of a batch whose `key` is neither repeated in it nor in the table `known` of earlier batches.

    `known` is partitioned by `day`, a date that copies share, and only the batch's own dates
    are read. Rows that this very batch wrote before a restart do not count as known.
    """
    df = df.dropDuplicates(key)
    if not path_exists(df.sparkSession, known):
        return df
    days = [r[0] for r in df.select(day).distinct().collect()]
    fields = [f"`{c}` {df.schema[c].dataType.simpleString()}" for c in (*key, day)]
    seen = df.sparkSession.read.schema(", ".join([*fields, f"{RUN} STRING", f"{EPOCH} BIGINT"])).parquet(known)
    seen = seen.where(F.col(day).isin(days) | F.col(day).isNull())
    seen = seen.where((F.col(RUN) != current_run(df)) | (F.col(EPOCH) != batch_id))
    return df.join(seen.select(key), key, "left_anti")


def fan_out(*writers: BatchWriter) -> BatchWriter:
    """One `foreachBatch` function feeding several outputs from one read of the batch.

    The batch is persisted before the first output and released afterwards, so the
    source is read and decoded once however many outputs there are.
    """

    def run(df: DataFrame, batch_id: int) -> None:
        df.persist()
        try:
            for w in writers:
                w(df, batch_id)
        finally:
            df.unpersist()

    return run


class FailedBatches:
    """Ids of batches whose store write failed, as reported by `isolate_errors`."""

    def __init__(self) -> None:
        self.ids: list[int] = []

    def add(self, ids: Iterable[int]) -> None:
        new = [int(i) for i in ids]
        if new:
            log.error("store write failed for batches %s; rows kept in the dead-letter table", new)
        self.ids.extend(new)


class RejectedBatches(RuntimeError):
    """Raised by a store write that failed because of some of its batches, which it names."""

    def __init__(self, ids: Iterable[int]) -> None:
        self.ids = sorted(set(ids))
        super().__init__(f"the store rejected {len(self.ids)} batches")


#: Parts into which a failing batch is cut at the finest, and writes tried before the rest is given up.
FINEST_PARTS = 1024
MOST_TRIES = 64


def _accepted_parts(write: BatchWriter, df: DataFrame, batch_id: int) -> Column:
    """A condition for the rows of a failing batch that the store takes after all; they are written.

    The batch is halved again and again. As a store keeps only the last write of a batch, every
    try writes what was accepted so far together with the part in question.
    """
    part = F.pmod(F.xxhash64(*df.columns), F.lit(FINEST_PARTS))
    accepted, open_parts, tries = F.lit(False), [(0, FINEST_PARTS // 2), (FINEST_PARTS // 2, FINEST_PARTS)], 0
    written = False
    while open_parts and tries < MOST_TRIES:
        low, high = open_parts.pop(0)
        more = accepted | part.between(low, high - 1)
        tries += 1
        try:
            write(df.where(more), batch_id)
            accepted, written = more, True
        except Exception:
            written = False
            if high - low > 1:
                middle = (low + high) // 2
                open_parts += [(low, middle), (middle, high)]
    if not written:
        write(df.where(accepted), batch_id)
    return accepted


def isolate_errors(
    write: BatchWriter,
    dead_letters: str,
    on_error: str = "fail",
    failed: FailedBatches | None = None,
) -> BatchWriter:
    """Guard a store write: `fail` re-raises (Spark stops and replays the batch on restart);
    `continue` keeps what the store does not take in the dead-letter table, reports the batch
    ids concerned and goes on.

    A store that names the batches it rejects (`RejectedBatches`) gets the others at once.
    After any other error, halving the batch finds the part that breaks the write; in an
    outage, when every write fails, the whole batch becomes dead letters.
    """
    if on_error not in ("fail", "continue"):
        raise ValueError("on_error must be 'fail' or 'continue'")
    failed = failed if failed is not None else FailedBatches()

    def isolated(df: DataFrame, batch_id: int, error: Exception) -> Column:
        """A condition for the rows that the store has taken."""
        try:
            if not isinstance(error, RejectedBatches):
                return _accepted_parts(write, df, batch_id)
            good = ~F.col("batch_id").isin(error.ids)
            write(df.where(good), batch_id)
            return good
        except Exception:
            log.exception("the store takes nothing of batch %s", batch_id)
            return F.lit(False)

    def run(df: DataFrame, batch_id: int) -> None:
        if on_error == "fail":
            write(df, batch_id)
            return
        df = df.persist()
        try:
            write(df, batch_id)
        except Exception as error:
            dead = df.where(~isolated(df, batch_id, error))
            write_batches(dead, dead_letters)
            failed.add(r.batch_id for r in dead.select("batch_id").distinct().orderBy("batch_id").toLocalIterator())
        finally:
            df.unpersist()

    return run
