"""Scoring of first names: no n-gram gathers the names, and scores are the plain sums."""

from __future__ import annotations

import collections
import itertools
import math

from pyspark.sql import functions as F

from signupflow.operators import name_gender as G


def test_common_ngrams_do_not_gather_the_names(spark):
    # Names and labels made up for this test.
    names = ["".join(p) for p in itertools.product("bdklmnrst", "aeiou", "lmnr", "aeo")] + ["", "Q", "Lala"]
    rows = [(f"{i:04}", n, "female" if n.endswith("a") else "male" if i % 3 else None) for i, n in enumerate(names)]
    items = spark.createDataFrame(rows, "id string, first_name string, label string")
    model, params = G.train(items.where("label is not null"))
    grams = {r.first_name: r.g for r in items.select("first_name", G.name_grams(F.col("first_name")).alias("g")).collect()}
    assert max(collections.Counter(g for own in grams.values() for g in set(own)).values()) == len(names)

    keyed = G.spread_grams(G.counted_grams(items.select("first_name")), model)
    shared = keyed.select("first_name", "key").distinct().groupBy("key").count().agg(F.max("count")).first()[0]
    assert shared <= len(names) / 50

    scores = {r.g: r for r in model.collect()}
    for r in G.predict(items, model, params).collect():
        own = grams[names[int(r.id)]]
        male, female = (
            params[f"prior_{c}"] + math.fsum(scores[g][f"lp_{c}"] if g in scores else params[f"unseen_{c}"] for g in own) for c in G.CLASSES
        )
        assert abs(male - female) < 1e-9 or r.predicted == ("male" if male > female else "female")
