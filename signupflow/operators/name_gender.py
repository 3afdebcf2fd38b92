"""Predicting gender from first names: multinomial Naive Bayes over character n-grams.

Training and scoring are joins and `groupBy` sums over (n-gram, class) counts, so the
model is a small table distributed like any other and never passes through the
driver; only five scalars (class priors and totals) are read back. Both steps work on
distinct first names, which repeat far more often than ids.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CLASSES = ("male", "female")

#: An n-gram is common when it makes up this share of a class's n-grams; a class has 1,000 such at most.
COMMON_SHARE = 0.001


def name_grams(name: Column, max_n: int = 4) -> Column:
    """Character n-grams (1..max_n) of the trimmed, lower-cased name framed by `^` and `$`."""
    framed = F.concat(F.lit("^"), F.lower(F.trim(name)), F.lit("$"))
    per_n = []
    for n in range(1, max_n + 1):
        starts = F.sequence(F.lit(1), F.greatest(F.length(framed) - n + 1, F.lit(1)))
        per_n.append(F.transform(starts, lambda i, n=n: F.call_function("substr", framed, i, F.lit(n))))
    return F.flatten(F.array(*per_n))


def counted_grams(names: DataFrame) -> DataFrame:
    """`(first_name, g, n)` for distinct names: each different n-gram of a name once, and how often it has it."""
    listed = names.select("first_name", name_grams(F.col("first_name")).alias("all"))
    times = F.transform(F.array_distinct("all"), lambda g: F.struct(g.alias("g"), F.size(F.filter("all", lambda x: x == g)).alias("n")))
    return listed.select("first_name", F.inline(times))


def examples(events: DataFrame) -> DataFrame:
    """One example per distinct non-NULL id with a first name, with its label if it has one."""
    rows = events.where(F.col("id").isNotNull() & F.col("first_name").isNotNull())
    one = rows.groupBy("id").agg(F.min(F.struct("first_name", "gender")).alias("m"))
    label = F.when(F.col("m.gender").isin(*CLASSES), F.col("m.gender"))
    return one.select("id", F.col("m.first_name").alias("first_name"), label.alias("label"))


def train(labelled: DataFrame, alpha: float = 1.0) -> tuple[DataFrame, dict]:
    """Per n-gram log-likelihood under each class, plus the priors and the unseen-gram defaults.

    Examples are first counted per (name, label), so each distinct name is cut into
    n-grams once and weighted by how often it occurs.
    """
    names = labelled.groupBy("first_name", "label").agg(F.count(F.lit(1)).alias("w"))
    grams = names.select("label", "w", F.explode(name_grams(F.col("first_name"))).alias("g"))
    counts = grams.groupBy("g").pivot("label", list(CLASSES)).agg(F.sum("w")).na.fill(0).persist()
    stats = (
        counts.agg(
            F.count(F.lit(1)).alias("vocab"),
            *[F.sum(c).alias(f"tokens_{c}") for c in CLASSES],
        )
        .first()
        .asDict()
    )
    priors = names.groupBy().agg(*[F.sum(F.when(F.col("label") == c, F.col("w"))).alias(f"docs_{c}") for c in CLASSES]).first().asDict()
    priors = {k: v or 0 for k, v in priors.items()}
    vocab = stats["vocab"]
    docs = sum(priors.values())
    params = {}
    for c in CLASSES:
        denom = (stats[f"tokens_{c}"] or 0) + alpha * vocab
        params[f"prior_{c}"] = math.log((priors[f"docs_{c}"] + alpha) / (docs + alpha * len(CLASSES)))
        params[f"unseen_{c}"] = math.log(alpha / denom)
        counts = counts.withColumn(f"lp_{c}", F.log((F.col(c) + alpha) / F.lit(denom)))
    return counts.select("g", *[f"lp_{c}" for c in CLASSES]), params


def spread_grams(grams: DataFrame, model: DataFrame) -> DataFrame:
    """`grams(first_name, g, n)` with a join `key` that few rows share, and the `c_<class>` scores of common n-grams.

    An n-gram that occurs in most names would bring a row of each name into one task. The common
    ones are few, so they get their scores from a small table and the name as their key; the
    others keep the n-gram.
    """
    common = model.where(F.greatest(*[f"lp_{c}" for c in CLASSES]) >= math.log(COMMON_SHARE))
    common = common.select("g", *[F.col(f"lp_{c}").alias(f"c_{c}") for c in CLASSES])
    is_common = F.col(f"c_{CLASSES[0]}").isNotNull()
    key = F.when(is_common, F.concat(F.lit("n:"), "first_name")).otherwise(F.concat(F.lit("g:"), "g"))
    return grams.join(F.broadcast(common), "g", "left").select("first_name", key.alias("key"), "n", *[f"c_{c}" for c in CLASSES])


def predict(items: DataFrame, model: DataFrame, params: dict) -> DataFrame:
    """Most likely class per id from summed n-gram log-likelihoods and class priors.

    Each distinct first name is scored once and the verdict joined back to its ids.
    """
    names = items.select("first_name").distinct()
    keyed = model.select(F.concat(F.lit("g:"), "g").alias("key"), *[f"lp_{c}" for c in CLASSES])
    scored = spread_grams(counted_grams(names), model).join(keyed, "key", "left").groupBy("first_name").agg(
        *[F.sum(F.col("n") * F.coalesce(f"c_{c}", f"lp_{c}", F.lit(params[f"unseen_{c}"]))).alias(f"s_{c}") for c in CLASSES]
    )
    male = F.col("s_male") + F.lit(params["prior_male"])
    female = F.col("s_female") + F.lit(params["prior_female"])
    verdict = scored.select("first_name", F.when(male >= female, F.lit("male")).otherwise(F.lit("female")).alias("predicted"))
    return items.join(verdict, "first_name").select("id", "predicted")


def gender_from_first_name(events: DataFrame, holdout_prefix: str = "f") -> DataFrame:
    """Train on labelled ids not starting with `holdout_prefix` and predict every example."""
    ex = examples(events).persist()
    labelled = ex.where(F.col("label").isNotNull() & ~F.col("id").startswith(holdout_prefix))
    model, params = train(labelled)
    return predict(ex, model, params)
