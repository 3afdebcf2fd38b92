"""Anonymous rows about people who signed up, coarse enough that nobody stands out.

People are first counted by all their details. A combination that at least k people share is
published; the others give up a detail and are added up again. Each step works on the counts of
the one before, so people themselves are shuffled once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signupflow.operators.demographics import age_from, country
from signupflow.operators.emails import normalized_email

#: Name of each level of detail and what it tells, finest first; people left over tell nothing.
DETAILS = {
    "state": ["country", "state", "age_from", "gender"],
    "age": ["country", "age_from", "gender"],
    "country": ["country"],
}
COLUMNS = {"country": "string", "state": "string", "age_from": "int", "gender": "string"}


def state(address: Column) -> Column:
    """Text between the last two commas of an address, NULL with fewer commas."""
    parts = F.split(address, ",")
    return F.when(F.size(parts) > 2, F.trim(F.element_at(parts, -2)))


def people_by_details(events: DataFrame) -> DataFrame:
    """How many people (emails) share each combination of details, each described by their latest message.

    `events` has broker_time, partition and offset, and the decoded email, gender, address, dob and timestamp.
    """
    told = F.struct(country(F.col("address")).alias("country"), state(F.col("address")).alias("state"), age_from(F.col("dob"), F.col("timestamp")).alias("age_from"), "gender")
    rows = events.select(normalized_email(F.col("email")).alias("email"), F.struct("broker_time", "partition", "offset").alias("at"), told.alias("told"))
    latest = rows.where("email != ''").groupBy("email").agg(F.max(F.struct("at", "told")).alias("last"))
    return latest.select("last.told.*").groupBy(*COLUMNS).agg(F.count(F.lit(1)).alias("people"))


def anonymous_rows(people: DataFrame, k: int = 10, at_once: int = 10_000) -> DataFrame:
    """One row per person with the finest details that at least `k` people share; the rest are 'hidden'."""
    levels, left = [], people
    for detail, told in DETAILS.items():
        counted = left.groupBy(*told).agg(F.sum("people").alias("people"))
        columns = [F.col(c) if c in told else F.lit(None).cast(t).alias(c) for c, t in COLUMNS.items()]
        levels.append(counted.where(F.col("people") >= k).select(F.lit(detail).alias("detail"), *columns, "people"))
        left = counted.where(F.col("people") < k)
    levels.append(left.select(F.lit("hidden").alias("detail"), *[F.lit(None).cast(t).alias(c) for c, t in COLUMNS.items()], "people"))
    shared = reduce(DataFrame.unionByName, levels)
    # A combination may stand for very many people: its rows are made in parts, by many tasks.
    parts = shared.select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("people") - 1, F.lit(at_once).cast("long"))).alias("start"))
    size = F.least(F.col("people") - F.col("start"), F.lit(at_once)).cast("int")
    rows = parts.repartition("detail", *COLUMNS, "start").withColumn("_", F.explode(F.array_repeat(F.lit(True), size)))
    return rows.select("detail", *COLUMNS)
