"""Ready jobs over a folder of landed tables; each takes the session and the folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from signupflow.llm import bpe, decontamination, fill_in_middle, licenses, mixing, nearest, personal_data, quality, sharding, simhash, tokens, warc
from signupflow.llm.common import read

#: Slots per cycle of 100 for the sources with a target share; all others share the rest evenly.
MIX_PARTS = {"src0": 20, "src1": 10, "src2": 8, "src3": 6}
OTHER_PARTS = 56

#: Two regions of two racks with two shards each, all of equal weight.
SHARD_TREE = {f"region {r}": {f"rack {k}": {4 * r + 2 * k + s: 1.0 for s in (0, 1)} for k in (0, 1)} for r in (0, 1)}


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in a corpus mixed to the target shares of `MIX_PARTS`."""
    docs = read(spark, folder, "documents").select("doc_id", "source")
    return mixing.mix_sources(docs, MIX_PARTS, OTHER_PARTS)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages and from which items."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = decontamination.find_benchmark(docs, read(spark, folder, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's shard and slot, its size and checksum, and its shard after one more is added."""
    text = F.coalesce("text", F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law")
    )
    placed = sharding.assign_shards(docs, SHARD_TREE, grown=sharding.with_region(SHARD_TREE, 8))
    return placed.select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages as read back from normalised web archives."""
    return warc.archive_pages(read(spark, folder, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "archive", "offset", "length"
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest.nearest(read(spark, folder, "embeddings"), F.col("vec_id") % 100 == 0)


def token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document; the tokenizer folder defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        return tokens.count_tokens(read(spark, folder, "documents"), f.read())


def encoded_documents(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and the text decoded from them, as counts and digests."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), encoding="ascii") as f:
        coded = bpe.encode_texts(read(spark, folder, "documents"), f.read(), decoded=True)
    return coded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def middles_moved(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rewritten for fill-in-middle training, with digests of the new text and of the one rebuilt from it."""
    moved = fill_in_middle.fill_in_middle(read(spark, folder, "documents"))
    again = fill_in_middle.restored(F.col("form"), F.col("output"))
    return moved.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(again.cast("binary"), 256).alias("restored_sha256"),
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learnt from the labelled ones."""
    return quality.score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicates(read(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licences(read(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, as counts, a digest of the strict matches, and all spans."""
    found = personal_data.find_personal_data(read(spark, folder, "documents"))
    counts = [f"n_{k}" for k in personal_data.BASE]
    return found.select(
        "doc_id", *counts, F.sha2(F.array_join("base_spans", ",").cast("binary"), 256).alias("base_sha256"), F.array_join("spans", ",").alias("spans")
    )
