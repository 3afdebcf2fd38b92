"""Delivering the topic to a document store, where doing it again changes nothing.

Every message is one document, known by its position on the topic. Event ids do not serve for
that: producers repeat them and leave them out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from signupflow.operators import counts as C
from signupflow.operators import decode as D
from signupflow.schemas import EVENT_FIELDS
from signupflow.session import prepare
from signupflow.sinks.stores import MongoStore
from signupflow.streaming import batches as B
from signupflow.streaming.jobs import StreamSource, start_stream

#: Partition column of a Parquet collection: the date of the broker, which all copies of a message share.
DAY = "broker_date"


def deliver_documents(
    spark: SparkSession,
    source: StreamSource,
    connection: str,
    checkpoint: str,
    store_format: str = "parquet",
    database: str = "UserData",
    users: str = "User",
    counts: str = "GenderCounts",
    trigger: str = "continuous",
) -> StreamingQuery:
    """Write every message to the collection `users` and each batch's window counts to `counts`.

    `connection` is a MongoDB address with `store_format="mongodb"`, else a folder that holds the
    database as a folder of Parquet collections. `source.max_per_trigger` limits a batch.

    Copies of a message and messages delivered before are left out, also when a query with a new
    checkpoint reads the topic again, and only new messages are counted. In MongoDB, documents
    are replaced by their `_id` instead; there, counts stay the same documents only while the
    topic is read again in the same batches.
    """
    if store_format not in ("parquet", "mongodb"):
        raise ValueError("store_format must be 'parquet' or 'mongodb'")
    prepare(spark)
    in_mongo = store_format == "mongodb"
    messages = D.decode_messages(source.read(spark, "earliest"), keep=(*D.POSITION, "timestamp"))
    documents = messages.select(D.position_text().alias("_id"), *EVENT_FIELDS, F.to_date("broker_time").alias(DAY))

    def put(rows: DataFrame, collection: str, batch_id: int) -> None:
        if in_mongo:
            MongoStore(connection, database, collection).put(rows.drop(DAY))
        else:
            rows = rows.withColumn(B.EPOCH, F.lit(batch_id).cast("bigint"))
            B.write_batches(rows, collection_path(connection, database, collection), DAY, B.EPOCH)

    def each(df: DataFrame, batch_id: int) -> None:
        if in_mongo:
            fresh = df.dropDuplicates(["_id"])
        else:
            fresh = B.first_deliveries(df, batch_id, ["_id"], DAY, collection_path(connection, database, users))
        fresh = fresh.persist()
        try:
            put(fresh, users, batch_id)
            windows = fresh.where("timestamp is not null").groupBy(F.window("timestamp", "1 minute").alias("window"))
            counted = windows.agg(F.min("_id").alias("first"), *C.gender_counts(F.col("gender")), F.min(DAY).alias(DAY))
            name = F.concat_ws("/", F.unix_seconds("window.start"), "first").alias("_id")
            put(counted.select(name, "window", "male_count", "female_count", "total_count", DAY), counts, batch_id)
        finally:
            fresh.unpersist()

    return start_stream(documents.writeStream.foreachBatch(each).option("checkpointLocation", checkpoint), trigger)


def collection_path(connection: str, database: str, collection: str) -> str:
    return f"{connection.rstrip('/')}/{database}/{collection}"
