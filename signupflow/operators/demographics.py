"""Who signs up: counts by country and age, with totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signupflow.functions.payload import event_time
from signupflow.operators.counts import gender_counts

#: Name of each grouping, by which of country and age it sums over.
LEVELS = {0: "country_age", 1: "country", 3: "total"}


def country(address: Column) -> Column:
    """Text after the last comma of an address, NULL without one."""
    return F.when(address.contains(","), F.trim(F.substring_index(address, ",", -1)))


def age_from(dob: Column, at: Column, step: int = 10) -> Column:
    """Age in full years at a time, rounded down to a multiple of `step`; NULL before birth."""
    born = F.to_date(event_time(dob))
    day = F.to_date(at)
    had_birthday = F.month(day) * 100 + F.dayofmonth(day) >= F.month(born) * 100 + F.dayofmonth(born)
    years = F.year(day) - F.year(born) - F.when(had_birthday, 0).otherwise(1)
    return F.when(born <= day, F.floor(years / step) * step).cast("int")


def demographics(events: DataFrame) -> DataFrame:
    """Male, female and total sign-ups by country and age group, by country, and overall, in one pass.

    `level` tells a total from a group whose country or age is unknown. `events` has gender,
    address, dob and timestamp.
    """
    people = events.select("gender", country(F.col("address")).alias("country"), age_from(F.col("dob"), F.col("timestamp")).alias("age_from"))
    sets = people.groupingSets([["country", "age_from"], ["country"], []], "country", "age_from")
    summed = sets.agg(F.grouping_id().alias("summed"), *gender_counts(F.col("gender")))
    level = F.element_at(F.create_map(*[F.lit(x) for pair in LEVELS.items() for x in pair]), F.col("summed").cast("int"))
    return summed.select(level.alias("level"), "country", "age_from", "male_count", "female_count", "total_count")
