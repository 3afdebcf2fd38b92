"""Structured Streaming jobs of the sign-up pipeline.

Every job reads the topic with the envelope schema (Kafka when `servers` is given,
landed Parquet files otherwise), keeps its progress in a checkpoint, and writes with
idempotent per-batch stores so a replayed batch never lands twice. `trigger` is
`"available_now"` (drain what is there, then stop), `"continuous"` (batches back to
back until stopped) or a processing-time interval such as `"1 minute"`.

Jobs that replay the one-minute count trigger offline (`replay_first_start`) tag each
row with the trigger interval its broker time falls in, so one micro-batch over a
landed backlog yields exactly the rows the live job would have written per minute.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signupflow.operators import counts as C
from signupflow.operators import decode as D
from signupflow.operators import profiles as PR
from signupflow.operators.dedupe import ORDER, message_key
from signupflow.schemas import ENVELOPE, EVENT_FIELDS, TOPIC
from signupflow.session import checkpoint_root, path_exists, prepare
from signupflow.sinks.stores import MongoStore, drop_version, publish_to_broker, read_versioned, write_versioned
from signupflow.sources.tables import stream_topic
from signupflow.streaming import batches as B
from signupflow.streaming.topic_files import land_messages

log = logging.getLogger(__name__)


@dataclass
class StreamSource:
    """Where a job reads the topic: a Kafka broker, or a folder of landed Parquet files."""

    path: str | None = None
    topic: str = TOPIC
    servers: str | None = None
    file_glob: str | None = None
    max_per_trigger: int | None = None

    def read(self, spark: SparkSession, starting_offsets: str = "earliest", checkpoint: str | None = None) -> DataFrame:
        """The topic as a stream. For landed files, `latest` skips what was landed at first start.

        A file source has no notion of the latest offset, so at first start (no checkpoint
        yet) the largest offset of every topic partition is saved beside the checkpoint and
        later runs keep only messages past it; recomputing it on restart would skip
        messages landed while the job was down.
        """
        stream = stream_topic(
            spark, self.path, self.topic, self.servers, starting_offsets, self.file_glob, self.max_per_trigger
        )
        if self.servers or starting_offsets != "latest":
            return stream
        if checkpoint is None:
            raise ValueError("starting at latest offsets of landed files needs the job's checkpoint")
        marks = f"{checkpoint.rstrip('/')}_start_offsets"
        if not path_exists(spark, marks):
            landed = spark.read.schema(ENVELOPE)
            if self.file_glob:
                landed = landed.option("pathGlobFilter", self.file_glob)
            landed.parquet(self.path).groupBy("topic", "partition").agg(
                F.max("offset").alias("start_offset")
            ).write.mode("overwrite").parquet(marks)
        start = spark.read.parquet(marks)
        # One row per topic partition: its size is bounded by the topic's partition count.
        joined = stream.join(F.broadcast(start), ["topic", "partition"], "left")
        return joined.where(F.col("start_offset").isNull() | (F.col("offset") > F.col("start_offset"))).drop(
            "start_offset"
        )


@dataclass
class RunReport:
    """What a finished run reports: failed batch ids and rows dropped by the watermark."""

    failed: B.FailedBatches = field(default_factory=B.FailedBatches)
    dropped_by_watermark: int = 0
    batches: int = 0


def _trigger(writer, trigger: str):
    if trigger == "available_now":
        return writer.trigger(availableNow=True)
    if trigger == "continuous":
        return writer
    return writer.trigger(processingTime=trigger)


#: Progress reports a query keeps, from which a run report is added up.
KEPT_PROGRESS = 10_000


def _start(spark: SparkSession, writer, report: RunReport | None) -> StreamingQuery:
    """Start a query; one with a `report` keeps the progress of its newest `KEPT_PROGRESS` batches."""
    if report is not None:
        spark.conf.set("spark.sql.streaming.numRecentProgressUpdates", str(KEPT_PROGRESS))
    return writer.start()


def _finish(query: StreamingQuery, trigger: str, report: RunReport | None = None) -> StreamingQuery:
    if trigger == "available_now":
        query.awaitTermination()
        if report is not None:
            for progress in query.recentProgress:
                report.batches += 1
                report.dropped_by_watermark += sum(op.numRowsDroppedByWatermark for op in progress.stateOperators or [])
            if report.dropped_by_watermark:
                log.warning("watermark dropped %s late rows", report.dropped_by_watermark)
    return query


def start_stream(writer, trigger: str) -> StreamingQuery:
    """Start a query; one that drains the available data is waited for."""
    return _finish(_trigger(writer, trigger).start(), trigger)


def _replay_batch(first_start: str | None) -> Column | None:
    if first_start is None:
        return None
    return C.broker_batch_id(F.col("broker_time"), first_start)


def _from_start(df: DataFrame, first_start: str | None) -> DataFrame:
    """Skip messages received before the first start, as a stream started at `latest` does."""
    if first_start is None:
        return df
    return df.where(F.col("broker_time") >= F.to_timestamp(F.lit(first_start)))


def ingest_users(
    spark: SparkSession,
    source: StreamSource,
    store: str | MongoStore,
    checkpoint: str,
    trigger: str = "continuous",
    writer_wrapper: Callable[[B.BatchWriter], B.BatchWriter] | None = None,
) -> StreamingQuery:
    """Decode every message from the earliest offset and append each micro-batch to the user store.

    The store is partitioned by micro-batch id; a batch Spark runs again after a
    failure overwrites its own partition. In MongoDB, a message's document is known by its
    position on the topic.
    """
    prepare(spark)
    in_mongo = isinstance(store, MongoStore)
    users = D.decode_messages(source.read(spark, "earliest"), keep=D.POSITION if in_mongo else ())
    if in_mongo:
        users = users.select(D.position_text().alias("_id"), *EVENT_FIELDS)
    write = B.batch_store(store)
    if writer_wrapper is not None:
        write = writer_wrapper(write)

    def each(df: DataFrame, batch_id: int) -> None:
        write(B.tag_batch(df, batch_id), batch_id)

    q = _trigger(users.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), trigger).start()
    return _finish(q, trigger)


def ingest_users_deduplicated(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    checkpoint: str,
    trigger: str = "continuous",
) -> StreamingQuery:
    """Ingest keeping each sign-up id once, at its first position, across all batches.

    Seen keys (the id, or the position of a message without an id) are kept in a
    table beside the store, per batch. A batch is compared only with the keys of
    earlier batches, so running it again gives the same rows. The comparison is a
    JVM-side anti join that reads only the key column of that table; a grouped-state
    function in Python would keep per-batch cost independent of history but pays a
    fixed cost per key that is far higher at any realistic volume.
    """
    prepare(spark)
    seen_path = f"{store}/_seen_keys"
    rows_path = f"{store}/rows"
    messages = D.decode_messages(source.read(spark, "earliest"), keep=("topic", "partition", "offset", "timestamp"))

    def each(df: DataFrame, batch_id: int) -> None:
        first = (
            df.groupBy(message_key().alias("_key"))
            .agg(F.min(F.struct(*ORDER, *EVENT_FIELDS)).alias("m"))
            .select("_key", *[F.col("m").getField(c).alias(c) for c in EVENT_FIELDS])
        )
        if path_exists(spark, seen_path):
            seen = spark.read.schema(f"_key STRING, {B.RUN} STRING, {B.EPOCH} BIGINT").parquet(seen_path)
            seen = seen.where((F.col(B.RUN) != B.current_run(df)) | (F.col(B.EPOCH) < batch_id)).select("_key")
            first = first.join(seen, "_key", "left_anti")
        first = B.tag_batch(first, batch_id).persist()
        try:
            B.write_batches(first.select(*EVENT_FIELDS, "batch_id", B.EPOCH), rows_path)
            B.write_batches(first.select("_key", B.EPOCH), seen_path)
        finally:
            first.unpersist()

    q = _trigger(messages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), trigger).start()
    return _finish(q, trigger)


def count_signups_per_batch(
    spark: SparkSession,
    source: StreamSource,
    count_store: str | MongoStore,
    checkpoint: str,
    trigger: str = "1 minute",
    starting_offsets: str = "latest",
    replay_first_start: str | None = None,
    preview_rows: int = 20,
    show: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """The per-batch count job: each micro-batch counted alone and appended to the count store.

    Windows keep their `window` struct in the store. After each write the batch's 20
    earliest windows are shown. With `replay_first_start`, a landed backlog is read
    from the earliest file and each row is counted in the one-minute trigger interval
    its broker time falls in, starting at that first start.
    """
    prepare(spark)
    start = "earliest" if replay_first_start else starting_offsets
    events = D.decode_messages(source.read(spark, start, checkpoint), fields=["gender", "timestamp"], digits=False, keep=("timestamp",))
    events = _from_start(events, replay_first_start)
    replay = _replay_batch(replay_first_start)
    write = B.batch_store(count_store)
    show = show or (lambda df: df.show(preview_rows, truncate=False))

    def each(df: DataFrame, batch_id: int) -> None:
        counts = C.window_counts(B.tag_batch(df, batch_id, replay), keys=[B.EPOCH, "batch_id"])
        if isinstance(count_store, MongoStore):
            counts = counts.withColumn("_id", F.concat_ws("/", F.lit(B.current_run(df)), B.EPOCH, "batch_id", F.unix_seconds("window.start")))
        counts = counts.persist()
        try:
            write(counts, batch_id)
            show(C.preview_windows(C.flatten_window(counts.drop(B.EPOCH)), preview_rows).orderBy("batch_id", "rank"))
        finally:
            counts.unpersist()

    q = _trigger(events.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), trigger).start()
    return _finish(q, trigger)


def count_signups_stateful(
    spark: SparkSession,
    source: StreamSource,
    count_store: str,
    checkpoint: str,
    mode: str = "complete",
    watermark: str | None = None,
    trigger: str = "1 minute",
    report: RunReport | None = None,
) -> StreamingQuery:
    """Running per-minute counts across batches, with window state in the checkpoint.

    `complete` writes the whole result each batch as the next version of a snapshot, of which
    this run keeps its last two, so a reader of the one before can finish; `update` writes the windows a batch changed; `append`
    (needs a watermark) writes each window once, when it closes. Rows behind the
    watermark are dropped and counted in the run report.
    """
    prepare(spark)
    if mode == "append" and watermark is None:
        raise ValueError("append mode needs a watermark")
    events = D.decode_messages(source.read(spark, "earliest"), fields=["gender", "timestamp"], digits=False)
    if watermark is not None:
        events = events.withWatermark("timestamp", watermark)
    counts = C.window_counts(events)
    snapshots: list[int] = []

    def each(df: DataFrame, batch_id: int) -> None:
        rows = C.flatten_window(df)
        if mode != "complete":
            B.write_batches(B.tag_batch(rows, batch_id).withColumn("written_ns", F.lit(time.time_ns())), f"{count_store}/changes")
            return
        snapshots.append(write_versioned(spark, rows, f"{count_store}/snapshots"))
        if len(snapshots) > 2:
            drop_version(spark, f"{count_store}/snapshots", snapshots.pop(0))

    writer = counts.writeStream.outputMode(mode).foreachBatch(each).option("checkpointLocation", checkpoint)
    q = _start(spark, _trigger(writer, trigger), report)
    return _finish(q, trigger, report)


def stateful_store_result(spark: SparkSession, count_store: str, mode: str) -> DataFrame:
    """Current counts of a stateful count store: the last value emitted per window."""
    cols = ["window_start", "window_end", "male_count", "female_count", "total_count"]
    if mode == "complete":
        return read_versioned(spark, f"{count_store}/snapshots").select(*cols)
    changes = spark.read.parquet(f"{count_store}/changes")
    latest = changes.groupBy("window_start").agg(F.max("written_ns").alias("written_ns"))
    return changes.join(latest, ["window_start", "written_ns"]).select(*cols)


def sink_error_isolation(
    spark: SparkSession,
    source: StreamSource,
    store: str,
    dead_letters: str,
    checkpoint: str,
    on_error: str = "fail",
    replay_first_start: str | None = None,
    trigger: str = "continuous",
    report: RunReport | None = None,
    writer_wrapper: Callable[[B.BatchWriter], B.BatchWriter] | None = None,
) -> StreamingQuery:
    """Ingest with a guarded store write: by default (`on_error="fail"`) a failed write stops
    the stream, which replays the batch on restart; with `on_error="continue"` the stream
    goes on and what the store did not take lands in the dead-letter table.

    In a replay (`replay_first_start`), a micro-batch holds many trigger intervals, and only
    those that the store rejects become dead letters.
    """
    prepare(spark)
    report = report or RunReport()
    users = D.decode_messages(source.read(spark, "earliest"), keep=("timestamp",))
    replay = _replay_batch(replay_first_start)
    write = B.batch_store(store)
    if writer_wrapper is not None:
        write = writer_wrapper(write)
    guarded = B.isolate_errors(write, dead_letters, on_error, report.failed)

    def each(df: DataFrame, batch_id: int) -> None:
        guarded(B.tag_batch(df, batch_id, replay).drop("broker_time"), batch_id)

    return start_stream(users.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), trigger)


def ingest_and_count_per_batch(
    spark: SparkSession,
    source: StreamSource,
    user_store: str,
    count_store: str,
    checkpoint: str,
    replay_first_start: str | None = None,
    trigger: str = "continuous",
) -> StreamingQuery:
    """One stream feeding the user store and the per-batch window counts from one read per batch."""
    prepare(spark)
    users = D.decode_messages(source.read(spark, "earliest"), keep=("timestamp",))
    replay = _replay_batch(replay_first_start)

    def users_out(df: DataFrame, batch_id: int) -> None:
        B.write_batches(df.drop("broker_time"), user_store)

    def counts_out(df: DataFrame, batch_id: int) -> None:
        rows = df
        if replay_first_start is not None:
            rows = _from_start(df, replay_first_start)
        B.write_batches(C.window_counts(rows, keys=[B.EPOCH, "batch_id"]), count_store)

    both = B.fan_out(users_out, counts_out)

    def each(df: DataFrame, batch_id: int) -> None:
        both(B.tag_batch(df, batch_id, replay), batch_id)

    q = _trigger(users.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), trigger).start()
    return _finish(q, trigger)


def quarantine_bad_messages(
    spark: SparkSession,
    source: StreamSource,
    user_store: str,
    quarantine: str,
    checkpoint: str,
    trigger: str = "continuous",
) -> StreamingQuery:
    """Split the topic: good messages decoded into the user store, bad ones with a reason into quarantine."""
    prepare(spark)
    messages = source.read(spark, "earliest")
    classified = D.classify_messages(messages, keep=("partition", "offset", "value"))

    def each(df: DataFrame, batch_id: int) -> None:
        df = B.tag_batch(df, batch_id).persist()
        try:
            good = D.decode_messages(df.where(F.col("reason").isNull()), keep=("batch_id", B.EPOCH))
            B.write_batches(good, user_store)
            B.write_batches(df.where(F.col("reason").isNotNull()), quarantine)
        finally:
            df.unpersist()

    q = _trigger(classified.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), trigger).start()
    return _finish(q, trigger)


def archive_raw_messages(
    spark: SparkSession,
    source: StreamSource,
    archive: str,
    checkpoint: str,
    trigger: str = "continuous",
) -> StreamingQuery:
    """Land the raw topic unchanged into an archive partitioned by broker date, each position once.

    Copies of a message share its position and broker time. They are merged inside the
    micro-batch and then compared with what the archive holds for the same dates, so a
    first delivery is kept however late it comes.
    """
    prepare(spark)
    messages = source.read(spark, "earliest").withColumn("broker_date", F.to_date("timestamp"))

    def each(df: DataFrame, batch_id: int) -> None:
        fresh = B.first_deliveries(df, batch_id, ["topic", "partition", "offset"], "broker_date", archive)
        B.write_batches(fresh.withColumn(B.EPOCH, F.lit(batch_id).cast("bigint")), archive, "broker_date", B.EPOCH)

    q = _trigger(messages.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), trigger).start()
    return _finish(q, trigger)


def _print_rows(df: DataFrame, batch_id: int) -> None:
    """Print every row of a batch in full, one partition at a time."""
    print(f"batch {batch_id}: {' | '.join(df.columns)}")
    for row in df.toLocalIterator():
        print(" | ".join(map(str, row)))


def topic_tap(
    spark: SparkSession,
    source: StreamSource,
    sink: str | None = None,
    checkpoint: str | None = None,
    trigger: str = "continuous",
) -> StreamingQuery:
    """Raw messages as text with a UTF-8 flag, to the console without truncation or to a Parquet sink."""
    prepare(spark)
    value = F.col("value")
    rows = source.read(spark, "earliest").select(
        "partition", "offset", value.cast("string").alias("text"), D.P.valid_utf8(value).alias("valid_utf8")
    )
    if sink is None:
        writer = rows.writeStream.foreachBatch(_print_rows)
    else:
        writer = rows.writeStream.format("parquet").option("path", sink)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    q = _trigger(writer, trigger).start()
    return _finish(q, trigger)


REPLY_SCHEMA = "source_id BIGINT, fetched_at TIMESTAMP, body STRING"


def publish_signups(
    spark: SparkSession,
    replies: str,
    rejects: str,
    checkpoint: str,
    topic: str = TOPIC,
    servers: str | None = None,
    topic_path: str | None = None,
    file_glob: str | None = None,
    trigger: str = "available_now",
    flat_store: str | None = None,
    publish_log: str | None = None,
    max_files_per_trigger: int | None = None,
    event_time: str | None = None,
) -> StreamingQuery:
    """Publish newly landed profile replies as keyless JSON sign-up events, each reply once.

    Replies are read as a stream from the landing folder `replies`. Landed copies share
    `source_id` and fetch time; they are merged inside the micro-batch and then compared with
    the replies of the same dates handled before, whose ids lie in `<rejects>_seen`. Each micro-batch writes its rejected
    replies with their reason to `rejects` and its accepted ones to the topic (Kafka
    when `servers` is given, else landed files under `topic_path`, one partition per
    micro-batch so a replayed batch replaces its own messages). With `flat_store`, the
    accepted replies are also landed there as flat rows with the address parts apart.
    With `publish_log`, each published event's `source_id`, `id` and publish time are
    logged there. The batch's events are checkpointed first, so the random ids in the log and
    on the topic are the same. Their event time is the publish time, or that of the reply's
    column `event_time`.
    """
    prepare(spark)
    checkpoint_root(spark)
    reader = spark.readStream.schema(REPLY_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    landed = reader.parquet(replies).withColumn("fetch_date", F.to_date("fetched_at"))
    handled = f"{rejects.rstrip('/')}_seen"

    def each(df: DataFrame, batch_id: int) -> None:
        fresh = B.first_deliveries(df, batch_id, ["source_id"], "fetch_date", handled)
        df = PR.judged_replies(fresh, merge_copies=False).drop("body").persist()
        try:
            bad = PR.rejected(df)
            B.write_batches(bad.withColumn(B.EPOCH, F.lit(batch_id).cast("bigint")), rejects)
            log.info("batch %s: %s replies rejected", batch_id, bad.count())
            flat = PR.flattened(df)
            if flat_store:
                B.write_batches(flat.withColumn(B.EPOCH, F.lit(batch_id).cast("bigint")), flat_store)
            events = PR.signup_events(flat, event_time and F.col(event_time)).checkpoint()
            if publish_log:
                log_rows = events.select("source_id", "id", "timestamp", F.lit(batch_id).cast("bigint").alias(B.EPOCH))
                B.write_batches(log_rows, publish_log)
            messages = PR.encode_events(events)
            if servers:
                publish_to_broker(messages, topic, servers)
            else:
                land_messages(messages, topic_path, topic, batch_id)
            # Last: the replies were compared with this table, and Spark drops them from memory when it is written to.
            seen = df.select("source_id", "fetch_date", F.lit(batch_id).cast("bigint").alias(B.EPOCH))
            B.write_batches(seen, handled, "fetch_date", B.EPOCH)
        finally:
            df.unpersist()

    q = _trigger(landed.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), trigger).start()
    return _finish(q, trigger)
