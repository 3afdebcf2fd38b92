"""Batch and streaming readers for the topic and the landed tables.

Landed tables are Parquet files named `<table>.parquet` in a data folder. A topic is
read through Spark's Kafka source when a broker is given, and otherwise from Parquet
files that carry the Kafka envelope columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from signupflow.schemas import ENVELOPE, TOPIC

MESSAGES = "signup_messages"
DELIVERY_REPORTS = "delivery_reports"
PROFILE_RESPONSES = "profile_responses"
COUNT_DOCS = "gender_count_docs"
USER_DOCS = "user_docs"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def is_folder(spark: SparkSession, path: str) -> bool:
    """True when `path` is a folder (a table written as many part files)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def landed_table_stream_location(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming a landed table.

    A table written by Spark is a folder of part files and streams as that folder; a
    single-file table streams from the data folder, filtered to its file name.
    """
    path = table_path(data_dir, name)
    if is_folder(spark, path):
        return path, None
    return data_dir, f"{name}.parquet"


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed topic as a batch frame with the envelope columns."""
    return spark.read.schema(ENVELOPE).parquet(table_path(data_dir, MESSAGES))


def stream_landed_topic(
    spark: SparkSession,
    folder: str,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream over a folder of landed Parquet files with the envelope schema.

    Every file present at first start and every file added later is read once, in the
    order the checkpoint records; `max_files_per_trigger` bounds a micro-batch.
    """
    reader = spark.readStream.schema(ENVELOPE)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_kafka_topic(
    spark: SparkSession,
    servers: str,
    topic: str = TOPIC,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """The topic through Spark's Kafka source (needs the spark-sql-kafka package)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("failOnDataLoss", "true")
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return reader.load()


def stream_topic(
    spark: SparkSession,
    source: str,
    topic: str = TOPIC,
    servers: str | None = None,
    starting_offsets: str = "earliest",
    file_glob: str | None = None,
    max_per_trigger: int | None = None,
) -> DataFrame:
    """The topic as a stream: from Kafka when `servers` is given, else from landed files in `source`."""
    if servers:
        return stream_kafka_topic(spark, servers, topic, starting_offsets, max_per_trigger)
    return stream_landed_topic(spark, source, file_glob, max_per_trigger)
