"""Helpers shared by the corpus operators: staged tables, word splitting, gapless numbering."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signupflow.session import run_folder

#: ASCII characters that end a word: everything but digits and letters.
SEPARATORS = "".join(chr(c) for c in range(128) if chr(c) not in string.ascii_letters + string.digits)

#: Byte table that lower-cases A-Z and turns separators into spaces; bytes of non-ASCII characters stay.
WORD_BYTES = bytes(
    32 if chr(c) in SEPARATORS else c + 32 if chr(c) in string.ascii_uppercase else c for c in range(256)
)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """`df` written to the shared checkpoint folder and read back.

    This cuts the lineage, survives lost executors and gives the planner the table's true
    size, so it broadcasts a join side only where its own threshold allows.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def making_room(df: DataFrame, *names: str) -> DataFrame:
    """`df` with underscores appended to those of its columns that bear one of `names`, which new columns need."""
    taken, renamed = set(df.columns) | set(names), {}
    for column in df.columns:
        if column in names:
            free = f"{column}_"
            while free in taken:
                free += "_"
            taken.add(free)
            renamed[column] = free
    return df.withColumnsRenamed(renamed)


def words(text: Column) -> Column:
    """Words of a text as an array: ASCII letters lower-cased, cut at every other ASCII non-digit; NULL has none."""
    cut = F.translate(text, SEPARATORS + string.ascii_uppercase, " " * len(SEPARATORS) + string.ascii_lowercase)
    return F.coalesce(F.array_remove(F.split(cut, " "), ""), F.array().cast("array<string>"))


def word_bytes(text: bytes | None) -> list[bytes]:
    """The same words as `words`, from UTF-8 bytes inside a task."""
    return (text or b"").translate(WORD_BYTES).split()


def prefix_bits(rows: int, rows_per_bucket: int = 500_000) -> int:
    """Leading bits of a 64-bit hash that cut `rows` rows into buckets of about `rows_per_bucket`; at least 8."""
    return max(8, (rows // rows_per_bucket).bit_length())


def numbered(df: DataFrame, group: str, key: list[str], name: str, rows_per_bucket: int = 500_000, order: str | None = None) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in a fixed hash order of `key` or by the column `order`.

    Rows go to hash buckets inside their group, so a group holding most of the table is
    numbered by many tasks: each bucket counts its own rows and starts after the buckets
    before it. Rows equal in `key` get neighbouring numbers in either order.
    `order` holds whole numbers spread evenly from 0 to the number of rows; NULL counts as 0.
    """
    rows = df.count()
    bits = prefix_bits(rows, rows_per_bucket)
    if order:
        placed = df.withColumn("_order", F.coalesce(F.col(order), F.lit(0)).cast("long"))
        placed = placed.withColumn("_bucket", F.floor(F.col("_order") / max(1, rows) * 2**bits))
    else:
        placed = df.withColumn("_order", F.xxhash64(*key)).withColumn("_bucket", F.shiftright("_order", 64 - bits))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy(group, "_bucket")
        .agg(F.count(F.lit(1)).alias("_n"))
        .select(F.col(group).alias("_group"), F.col("_bucket").alias("_b"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    starts = staged(starts, "bucket_starts")
    inside = Window.partitionBy(group, "_bucket").orderBy("_order", *key)
    return (
        placed.withColumn("_place", F.row_number().over(inside) - 1)
        .join(starts, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_bucket") == F.col("_b")))
        .withColumn(name, F.col("_start") + F.col("_place"))
        .drop("_order", "_bucket", "_group", "_b", "_start", "_place")
    )
