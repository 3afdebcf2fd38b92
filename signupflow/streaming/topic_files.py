"""Landing messages as files of a topic, with positions as a broker gives them.

A broker counts the messages of each topic partition. Here every batch first notes up to where
it will count, in a small table beside the topic, and then lands its messages from where the
batches before it ended. No position is used twice, whichever query lands the messages and
however often it starts anew; a batch that runs again takes its own positions again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from signupflow.schemas import ENVELOPE, TOPIC
from signupflow.session import path_exists
from signupflow.streaming.batches import EPOCH, RUN, current_run, write_batches

ENDS = f"partition INT, end_offset BIGINT, {RUN} STRING, {EPOCH} BIGINT"
#: `monotonically_increasing_id` numbers the rows of a task in its low bits.
TASK_BITS = 33


def ends_path(path: str) -> str:
    return f"{path.rstrip('/')}_ends"


def land_messages(messages: DataFrame, path: str, topic: str = TOPIC, batch_id: int = 0, run: str | None = None, partitions: int = 3) -> None:
    """Append `key`/`value` messages to the topic landed in `path`.

    `messages` is read twice and must give the same rows in the same tasks both times, as a
    checkpointed frame does. A task's messages all go to one topic partition, the next batch's
    to the next. `run` and `batch_id` name the batch; outside a stream, every call needs a `run`
    of its own.
    """
    spark, run = messages.sparkSession, run or current_run(messages)
    rows = messages.select("key", "value", F.monotonically_increasing_id().alias("_row"))
    task = F.shiftright("_row", TASK_BITS)
    sizes = rows.groupBy(task.alias("_task")).agg(F.count(F.lit(1)).alias("n"))
    sizes = sizes.withColumn("partition", F.pmod(F.col("_task") + batch_id, F.lit(partitions)).cast("int"))
    before = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.withColumn("start", F.coalesce(F.sum("n").over(before), F.lit(0)))
    if path_exists(spark, ends_path(path)):
        ends = spark.read.schema(ENDS).parquet(ends_path(path)).where((F.col(RUN) != run) | (F.col(EPOCH) != batch_id))
        ends = ends.groupBy("partition").agg(F.max("end_offset").alias("landed"))
        starts = starts.join(ends, "partition", "left").withColumn("start", F.col("start") + F.coalesce("landed", F.lit(0)))
    starts = starts.select("_task", "partition", "start", "n").persist()
    named = [F.lit(run).alias(RUN), F.lit(batch_id).cast("bigint").alias(EPOCH)]
    try:
        write_batches(starts.groupBy("partition").agg(F.max(F.col("start") + F.col("n")).alias("end_offset")).select("*", *named), ends_path(path))
        landed = rows.withColumn("_task", task).join(starts, "_task").select(
            "key",
            "value",
            F.lit(topic).alias("topic"),
            "partition",
            (F.col("start") + F.col("_row").bitwiseAND((1 << TASK_BITS) - 1)).alias("offset"),
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        write_batches(landed.select(*ENVELOPE.fieldNames(), *named), path)
    finally:
        starts.unpersist()
