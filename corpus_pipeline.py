"""From landed documents to a sharded training corpus.

Five stages, each reading all that the one before it kept: drop texts of low quality, keep one
of each group of near duplicates, drop documents holding benchmark passages, order the
rest by target source shares, and place them on shards in that order. `run` writes every stage as
Parquet under the shared checkpoint folder, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signupflow.llm import decontamination, jobs, mixing, quality, sharding, simhash
from signupflow.llm.common import read, staged


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents the quality model does not reject."""
    return quality.keep_good(docs, read(spark, folder, "labels"))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each near-duplicate group: that with the smallest id, ties by a hash of the text.

    A document without an id comes last. Repeated rows and texts that share an id are told apart,
    so exactly one row of a group stays. The joins are with the documents that go or repeat, far
    fewer than those that stay, and known by a 64-bit hash of id and text.
    """
    text = F.xxhash64(F.coalesce("text", F.lit("")))
    row = F.xxhash64("doc_id", text)
    groups = simhash.near_duplicates(docs.select(F.struct(F.col("doc_id").isNull(), "doc_id", text, row.alias("row")).alias("doc_id"), "text"))
    groups = staged(groups.select("doc_id.row", (F.col("doc_id") == F.col("component_id")).alias("stays")), "near_duplicate_groups")
    gone = staged(groups.where("not stays").select("row").distinct(), "repeated_documents")
    twice = staged(groups.where("stays").groupBy("row").count().where("count > 1").select("row"), "repeated_rows")
    rows = docs.select(row.alias("row"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc")).join(gone, "row", "left_anti")
    once = rows.join(twice, "row", "left_semi").groupBy("row").agg(F.first("_doc").alias("_doc"))
    return rows.join(twice, "row", "left_anti").union(once).select("_doc.*")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any benchmark passage."""
    return decontamination.drop_contaminated(docs, read(spark, folder, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with a last column, their place in a mix whose every stretch holds the sources in their target shares."""
    return mixing.mixed_order(docs, jobs.MIX_PARTS, jobs.OTHER_PARTS, place="mix_slot")


def sharded(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents with their shard and slot; a shard's slots follow the mix, so its stretches keep the target shares."""
    place = docs.columns[-1]
    return sharding.assign_shards(docs, jobs.SHARD_TREE, order=place).drop(place)


STAGES = [
    ("quality classifier", good_quality),
    ("SimHash near-dedup", one_of_each),
    ("benchmark decontamination", without_benchmark),
    ("mixing sources to target weights", mixed),
    ("sharding", sharded),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents in `folder`; returns the sharded corpus."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "_"))
    return docs


