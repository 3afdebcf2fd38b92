"""Writers for the user store, the count store and the topic.

Document collections are written through the MongoDB Spark connector when it is on
the classpath (`format="mongodb"`), and as Parquet tables otherwise. A Parquet store
that is replaced by key (an upsert, a compaction) is kept as numbered versions: the
merged result is written as the next version and readers take the latest, so a job
never overwrites the files it is reading and a failed write leaves the last version
whole.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
VERSION = re.compile(r"^version=(\d+)$")


@dataclass(frozen=True)
class MongoStore:
    """A MongoDB collection that takes the rows of a job's batches (needs the connector).

    Documents are written by their `_id`, which jobs derive from what a document stands for: a
    batch repeated after a crash replaces its own documents, and events with repeated or NULL
    ids stay apart. `convert_json` asks the connector to store strings holding JSON as
    structured values.
    """

    uri: str
    database: str
    collection: str
    convert_json: bool = False

    def options(self) -> dict[str, str]:
        return {
            "connection.uri": self.uri,
            "database": self.database,
            "collection": self.collection,
            "operationType": "replace",
            "idFieldList": "_id",
            "upsertDocument": "true",
            "convertJson": "any" if self.convert_json else "false",
        }

    def put(self, documents: DataFrame) -> None:
        documents.write.format("mongodb").mode("append").options(**self.options()).save()


def _versions(spark: SparkSession, path: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hadoop_path):
        return []
    found = []
    for status in fs.listStatus(hadoop_path):
        m = VERSION.match(status.getPath().getName())
        if m and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def read_versioned(spark: SparkSession, path: str) -> DataFrame | None:
    """Latest complete version of a versioned Parquet store, or None when it has none."""
    versions = _versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path}/version={versions[-1]}")


def write_versioned(spark: SparkSession, df: DataFrame, path: str) -> int:
    """Write `df` as the next version of the store and return its number."""
    versions = _versions(spark, path)
    nxt = versions[-1] + 1 if versions else 0
    df.write.mode("errorifexists").parquet(f"{path}/version={nxt}")
    return nxt


def drop_version(spark: SparkSession, path: str, version: int) -> None:
    """Remove a version that the caller wrote itself and has replaced since."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version={version}")
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def replace_store(spark: SparkSession, path: str, merge, seed: DataFrame | None = None) -> DataFrame:
    """Replace a versioned store by `merge(current)` and return the new version read back.

    `current` is the latest version, or `seed` when the store has none yet (for example
    the documents an earlier system left behind).
    """
    current = read_versioned(spark, path)
    if current is None:
        current = seed
    if current is None:
        raise ValueError(f"store {path} has no version and no seed was given")
    version = write_versioned(spark, merge(current), path)
    return spark.read.parquet(f"{path}/version={version}")


def publish_to_broker(messages: DataFrame, topic: str, servers: str) -> None:
    """Publish `key`/`value` messages to Kafka, which gives them their positions."""
    messages.select("key", "value").write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
