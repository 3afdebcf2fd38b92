"""Corpus operators against plain versions, on small rows with odd ones among them.

All texts, addresses and numbers are made up for the tests.
"""

from __future__ import annotations

import gzip
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from signupflow.llm import decontamination, licenses, mixing, nearest, personal_data, quality, sharding, simhash, tokens, warc
from tests.llm import plain

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
PASSAGE = "The quick brown fox jumps over the lazy dog near the old river bank today"
ITEMS = [(1, PASSAGE), (2, "Ünique short ITEM"), (3, None), (4, ""), (5, "Ünique short item"), (None, "no id for this one item")]
TEXTS = [
    None,
    "",
    " \n\t ",
    PASSAGE,
    f"before, {PASSAGE.upper()}! after",
    f"{PASSAGE} {PASSAGE}",
    PASSAGE.replace("lazy dog", "dog lazy"),
    "an ünique short item, and Ünique, SHORT item",
    "the " * 3000,
    "Released under the MIT License. Licensed under the Apache License, Version 2.0; CC BY-NC 4.0",
    "This work is licensed under the GNU General Public License, version 3.",
    "mail a.b+c@mail.example.com or x@@y.org, ip 10.0.0.256 10.0.0.25.1.2.3.4 now 1.2.3.4.5.6.7.8",
    "card 4111 1111 1111 1111 or 4111-1111-1111-1112, call +1 (415) 555-0101, +12, é😀 +44 20 7946 0958.",
    "0" * 40 + "@" + "1-2 " * 9,
    "1 2 " * 8000,
    "a" * 50_000 + "@b.c",
    "<|endoftext|>aaaaaaa don't  stop\n\n  <|endoftext|> 12345 ¿qué?",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", f"src{i % 3}" if i % 4 else None, 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], DOCS).withColumn("words", F.lit("clash")).withColumn("position", F.lit(1))


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], DOCS)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_benchmark_passages_match_a_plain_search(spark, docs, nothing):
    items = spark.createDataFrame(ITEMS, "item_id long, text string")
    found = decontamination.find_benchmark(docs, items)
    assert found.count() == len(TEXTS) + 1
    found = by_id(found)
    expected = plain.leaks(TEXTS, [i for i in ITEMS if i[0]])
    assert [(found[i].n_words, found[i].n_hit, found[i].items) for i in range(len(TEXTS))] == expected
    assert found[6].near_items == ["1"] and found[6].n_hit == 0
    kept = decontamination.drop_contaminated(docs, items)
    assert {r.doc_id for r in kept.collect()} == {i for i, e in enumerate(expected) if not e[1]}
    assert decontamination.find_benchmark(nothing, items).count() == 0
    assert sum(r.n_hit for r in decontamination.find_benchmark(docs, items.limit(0)).collect()) == 0


def test_passages_with_any_two_words_replaced_are_near_matches(spark):
    item = "ten quite different words make up this short benchmark item".split()
    texts = [" ".join(f"new{i}" if i in gone else w for i, w in enumerate(item)) for gone in ((a, b) for a in range(10) for b in range(a + 1))]
    more = ["ten quite different words make up this", "short benchmark words"]
    rows = spark.createDataFrame(list(enumerate(f"some text before {t} and after" for t in texts + more)), "doc_id long, text string")
    for docs in (rows, rows.where(~F.col("text").contains("benchmark"))):
        found = decontamination.find_benchmark(docs, spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")).collect()
        assert len(found) == docs.count()
        assert all(r.near_items == (["7"] if r.doc_id < len(texts) else []) and r.n_hit == 0 for r in found)


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_landed_texts_match_plain_versions(spark, data_root, table):
    folder = f"{data_root}/{table}"
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    groups = by_id(simhash.near_duplicates(spark.read.parquet(f"{folder}/documents.parquet")))
    prints = [(r.doc_id, plain.fingerprint(r.text)) for r in rows]
    expected = plain.groups(prints)
    assert {i: (g.fingerprint % 2**64, g.component_id) for i, g in groups.items()} == {i: (f, expected[i]) for i, f in prints}
    found = by_id(personal_data.find_personal_data(spark.read.parquet(f"{folder}/documents.parquet")))
    assert all(found[r.doc_id].base_spans == plain.personal(r.text) for r in rows)


def test_every_three_bit_error_is_found(spark):
    rng = random.Random(5)
    base = [rng.getrandbits(64) for _ in range(300)]
    near = [b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(1, 3))) for b in base]
    signed = lambda n: n - 2**64 if n >= 2**63 else n
    number = {signed(f): i for i, f in enumerate(base + near)}
    rows = spark.createDataFrame([(f,) for f in number], "fingerprint long").coalesce(1)
    keys = rows.mapInArrow(simhash._keys, "key int, first boolean, fingerprint long").collect()
    first = {(k.key, number[k.fingerprint]) for k in keys if k.first}
    second = {(k.key, number[k.fingerprint]) for k in keys if not k.first}
    for i in range(300):
        assert {k for k, n in first if n == i} & {k for k, n in second if n == i + 300}
        assert {k for k, n in first if n == i + 300} & {k for k, n in second if n == i}


def test_near_duplicates_of_odd_rows(docs, nothing):
    found = by_id(simhash.near_duplicates(docs))
    assert found[0].fingerprint == 0 and {found[i].component_id for i in (0, 1, 2)} == {0}
    assert simhash.near_duplicates(nothing).count() == 0


def test_rows_without_id_link_others(spark, monkeypatch):
    """Of the fingerprints 0, 7 and 63, the middle one links the others."""
    prints = [(1, 0), (None, 7), (2, 63), (None, 2**40 - 1)]
    monkeypatch.setattr(simhash, "fingerprints", lambda docs, shingle: spark.createDataFrame(prints, "doc_id long, fingerprint long"))
    found = {r.fingerprint: r.component_id for r in simhash.near_duplicates(None).collect()}
    assert found == {0: 1, 7: 1, 63: 1, 2**40 - 1: None}


def test_columns_named_like_new_ones_stay(spark):
    rows = spark.range(50).selectExpr("id doc_id", "'src0' source", "id shard", "-id slot", "id slot_", "id mix_slot", "id deadline")
    tree = {"x": {"r": {0: 1.0, 1: 1.0}}}
    for r in sharding.assign_shards(rows, tree).collect():
        assert (r.shard_, r.slot__, r.slot_) == (r.doc_id, -r.doc_id, r.doc_id) and r.shard in (0, 1)
    assert all(r.mix_slot_ == r.deadline_ == r.doc_id for r in mixing.mix_sources(rows, {"src0": 1}, 1).collect())
    corpus = corpus_pipeline.sharded(spark, corpus_pipeline.mixed(spark, rows, ""), "").collect()
    assert len(corpus) == 50 and all(r.mix_slot_ == r.shard_ == r.doc_id for r in corpus)


def test_one_row_of_each_group_stays(spark):
    copy, other = "an exact copy of a text with quite a few words", "something else that nobody has ever copied so far"
    rows = [(5, copy, "a"), (5, copy, "a"), (7, copy, "b"), (None, copy, "c"), (7, other, "d"), (None, "no id here", "e"), (None, "no id here", "f"), (9, None, "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").withColumn("component_id", F.lit(1))
    kept = corpus_pipeline.one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text or "") for r in kept.collect()) == [(0, "no id here"), (5, copy), (7, other), (9, "")]


def test_personal_data_matches_plain_patterns(docs, nothing):
    found = by_id(personal_data.find_personal_data(docs))
    for i, text in enumerate(TEXTS):
        assert found[i].base_spans == plain.personal(text), i
        assert set(found[i].base_spans) <= set(found[i].spans)
    assert personal_data.find_personal_data(nothing).count() == 0


def test_licence_phrases_and_notices(docs, nothing):
    found = by_id(licenses.scan_licences(docs))
    for i, text in enumerate(TEXTS):
        r = found[i]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain.licence_places(text)
    assert found[10].labels == "gpl-3" and found[10].score == 1.0
    assert licenses.scan_licences(nothing).count() == 0


def test_every_licence_notice_of_a_text_is_found(spark):
    known = licenses.known_notices()
    usual = {label: text for label, text, _ in reversed(known)}
    grant = next(text for _, text, _ in known if text.startswith("Permission is hereby granted"))
    gpl = next(text for label, text, _ in known if label == "gpl-3" and "free software" in text)
    stray = ". Use any free source without this software, or copy and modify the public version of the work in binary forms. "
    texts = [
        ("gpl-3,mit", f"{grant}. {usual['gpl-3']}"),
        ("bsd,gpl-3", f"{usual['gpl-3']}. {usual['bsd']}"),
        ("gpl-3,mpl-2", f"{usual['mpl-2']}. {usual['gpl-3']}"),
        (",".join(sorted(usual)), stray.join(text for _, text, _ in known)),
        ("gpl-3", stray * 50 + usual["gpl-3"] + stray * 50),
        ("gpl-3", f"{gpl}, or (at your option) any later version."),
        ("gpl-3", gpl.replace("program", "rather small program of ours").replace("redistribute it and/or", "")),
        ("gpl-3", "# SPDX-License-Identifier: GPL-3.0-only"),
        ("gpl-3", "You may copy it under the terms of the GNU General Public License, version 3 only."),
        ("gpl-2", gpl.replace("version 3", "version 2")),
        ("mit", grant.replace("hereby granted, free of charge, to any person obtaining", "hereby granted, free of charge, to all people getting")),
        ("mit", grant.replace("any person", "any legal person")),
        ("", stray * 50),
        ("", "Lawyers compare the GNU General Public License, version 3 with the Mozilla Public License, version 2."),
        ("", "An SPDX License Identifier names a licence. Permission is hereby granted free of charge."),
    ]
    found = licenses.scan_licences(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id int, text string"))
    assert {r.doc_id: r.labels for r in found.collect()} == {i: labels for i, (labels, _) in enumerate(texts)}


def test_words_in_order_equal_the_longest_common_subsequence():
    def longest(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            row = [0, *step(row, x, b)]
        return row[-1]

    def step(above, x, b):
        left = 0
        for j, y in enumerate(b):
            left = above[j] + 1 if x == y else max(left, above[j + 1])
            yield left

    rng = random.Random(3)
    for _ in range(300):
        a, b = ([rng.choice([b"a", b"b", b"c", b"d"]) for _ in range(rng.randint(0, 12))] for _ in range(2))
        assert licenses.in_order(a, b) == longest(a, b)


def test_token_counts_equal_the_tokenizer(spark, docs, nothing, data_root):
    from tokenizers import Tokenizer

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        description = f.read()
    library = Tokenizer.from_str(description)
    rng = random.Random(1)
    letters = "aab é\n\t  'stre12.,!中😀  ́ßİ"
    mixed = ["".join(rng.choices(letters, k=rng.randint(1, 60))) for _ in range(500)]
    more = spark.createDataFrame([(100 + i, t) for i, t in enumerate(mixed)], "doc_id long, text string")
    found = by_id(tokens.count_tokens(docs.select("doc_id", "text").union(more), description))
    for i, text in [*enumerate(TEXTS), *enumerate(mixed, 100)]:
        n = len(library.encode(text or "", add_special_tokens=False).ids)
        assert (found[i].n_tokens, found[i].n_bytes, found[i].over_limit) == (n, len((text or "").encode()), n > 512), text
    assert tokens.count_tokens(nothing, description).count() == 0


def test_mix_stays_within_one_block_of_its_targets(spark, nothing):
    counts = {"a": 500, "b": 90, "c": 300, None: 77}
    rows = [(i, s) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    parts = {"a": 5, "b": 3, "c": 7}
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), parts, 2).orderBy("mix_slot").collect()
    assert [r.mix_slot for r in mixed] == list(range(len(rows)))
    assert all(r.release <= r.mix_slot < r.deadline for r in mixed)
    parts = {**parts, "other": 2}
    size = {g: counts[None if g == "other" else g] for g in parts}
    full = min(size[g] // parts[g] for g in parts) * sum(parts.values())
    seen = Counter()
    for t, r in enumerate(mixed[:full], 1):
        seen[r.mix_group] += 1
        assert all(abs(seen[g] - t * parts[g] / sum(parts.values())) < 1 for g in parts)
    blocks = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), {"a": 1}, 1, block_rows=8)
    assert blocks.count() == len(rows) and blocks.groupBy("mix_slot").count().where("count > 8").count() == 0
    assert mixing.mix_sources(nothing, {"a": 1}, 1).count() == 0


def test_sources_without_a_target_share_the_rest_evenly(spark):
    counts = {"hot": 3000, "a": 400, "x": 100, "y": 120, None: 100}
    rows = [(i, s) for i, s in enumerate(s for s, n in counts.items() for _ in range(n))]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, source string"), {"a": 4}, 6).orderBy("mix_slot").collect()
    assert [r.mix_slot for r in mixed] == list(range(len(rows)))
    assert all(r.release <= r.mix_slot < r.deadline for r in mixed)
    seen = Counter()
    for t, r in enumerate(mixed[:660], 1):
        seen[r.mix_group] += 1
        assert all(abs(seen[g] - t * share) < 1 for g, share in {"a": 0.4, "hot": 0.15, "x": 0.15, "y": 0.15, "other": 0.15}.items())


def test_rows_sorted_by_the_mix_keep_all_columns_and_repeats(spark, docs, nothing):
    rows = spark.range(3000).selectExpr("id doc_id", "if(id % 3 = 0, 'a', if(id % 7 = 0, 'b', null)) source", "id mix_slot", "repeat('x', int(id % 50)) text")
    placed = mixing.mix_sources(rows.select("doc_id", "source"), {"a": 5, "b": 2}, 3).orderBy("mix_slot").collect()
    mixed = mixing.mixed_order(rows, {"a": 5, "b": 2}, 3)
    assert mixed.columns == rows.columns
    found = mixed.collect()
    assert [r.doc_id for r in found] == [r.doc_id for r in placed]
    assert all(r.mix_slot == r.doc_id and len(r.text) == r.doc_id % 50 for r in found)
    odd = docs.union(docs.where("doc_id < 3").withColumn("doc_id", F.lit(None)))
    assert sorted(map(str, mixing.mixed_order(odd, {"src0": 1}, 1).collect())) == sorted(map(str, odd.collect()))
    assert mixing.mixed_order(nothing, {"a": 1}, 1).count() == 0


def test_shards_grow_only_into_the_new_one(spark, docs, nothing):
    tree = {"x": {"r": {0: 1.0, 1: 2.0}}, "y": {"r": {2: 1.0}, "s": {3: 1.0, 4: 1.0}}}
    rows = spark.range(20_000).withColumnRenamed("id", "doc_id")
    placed = sharding.assign_shards(rows, tree, grown=sharding.with_region(tree, 5)).collect()
    sizes = Counter(r.shard for r in placed)
    assert all(abs(sizes[s] / 20_000 - w / 6) < 0.02 for s, w in {0: 1, 1: 2, 2: 1, 3: 1, 4: 1}.items())
    assert all(sorted(r.slot for r in placed if r.shard == s) == list(range(n)) for s, n in sizes.items())
    assert {r.grown_shard for r in placed if r.grown_shard != r.shard} == {5}
    heavier = {"x": tree["x"], "y": {"r": {2: 1.0}, "s": {3: 1.0, 4: 1.0}} | {"s": {3: 3.0, 4: 1.0}}}
    moved = rows.select(sharding.shard_of(F.col("doc_id"), tree).alias("a"), sharding.shard_of(F.col("doc_id"), heavier).alias("b")).where("a <> b")
    assert {r.b for r in moved.distinct().collect()} <= {2, 3, 4}
    assert sharding.assign_shards(docs, tree).count() == len(TEXTS) + 1
    assert sharding.assign_shards(nothing, tree).count() == 0


def test_archives_round_trip(spark, scratch):
    long, short = "<p>é</p>" * 40_000, "tiny"
    rows = [(3, "http://a.example/b c", long), (1, None, long), (2, "u", None), (4, "u", short), (5, "u", short), (6, "u", "\r\n\r\nWARC/1.1\r\n" * 20)]
    rows.append((None, "u", long))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("first_page", F.lit(9))
    found = {r.page_id: r for r in warc.archive_pages(pages).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        assert (found[i].payload_bytes, found[i].payload_digest) == (len(data), plain.hashlib.sha256(data).hexdigest())
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {3: 1, None: 1}
    with open(found[1].archive.removeprefix("file:"), "rb") as f:
        f.seek(found[1].offset)
        assert gzip.decompress(f.read(found[1].length)).startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_nearest_vectors_match_all_products(spark):
    rng = np.random.default_rng(3)
    rows = [(i, [float(x) for x in rng.integers(-3, 4, 5) / 4]) for i in range(300)]
    rows += [(300, None), (301, [float("nan")] * 5), (302, [None, 1.0]), (303, [float("inf")]), (400, [0.5, 0.25])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    whole = {i: np.floor(1024 * np.array((v + [0.0] * 5)[:5])).astype(int) for i, v in rows if v and i not in (301, 302, 303)}
    expected = set()
    for q in (i for i in whole if i % 100 == 0):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:10]
        expected |= {(q, k, i, -s) for k, (s, i) in enumerate(best, 1)}
    for tile in (8192, 7):
        found = nearest.nearest(vectors, F.col("vec_id") % 100 == 0, tile_rows=tile, fan_in=3)
        assert {tuple(r) for r in found.collect()} == expected
    again = nearest.nearest(vectors.union(vectors.where("vec_id = 100")), F.col("vec_id") == 100)
    assert {tuple(r) for r in again.collect()} == {e for e in expected if e[0] == 100} and again.count() == 10
    assert nearest.nearest(vectors.limit(0), F.lit(True)).count() == 0


def test_quality_on_held_out_labels(spark, data_root, nothing):
    folder = f"{data_root}/sf0.01"
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    texts = spark.read.parquet(f"{folder}/documents.parquet")
    bare = texts.withColumn("text", F.lower(F.regexp_replace("text", r"[^\p{L}\s]+", " ")))
    for docs, least in ((texts, 0.95), (bare, 0.9)):
        scored = quality.score_quality(docs, labels)
        held = scored.where("held_out").join(labels, "doc_id").select((F.col("predicted") == F.col("quality")).cast("int").alias("right"))
        assert held.agg(F.avg("right")).first()[0] > least
    assert quality.score_quality(nothing, labels).count() == 0
    odd = spark.createDataFrame([(1, None), (2, ""), (None, "a text")], "doc_id long, text string")
    assert all(0 <= r.score <= 1 for r in quality.score_quality(odd, labels.limit(0)).collect())


def test_quality_threshold_covers_labels_outside_the_sample(spark):
    # Made-up texts: a fifth of them is bad, and far more are labelled than the model is fitted to.
    rows = [(i, "cheap pills buy now " * 9 if i % 5 == 0 else "a calm walk by the river " * 9, int(i % 5 != 0)) for i in range(600)]
    docs = spark.createDataFrame([*((i, t) for i, t, _ in rows), (None, None), (7, rows[7][1])], "doc_id long, text string")
    labels = spark.createDataFrame([(i, q) for i, _, q in rows], "doc_id long, quality int")
    found = quality.score_quality(docs, labels, per_class=10)
    assert found.count() == 602
    assert found.join(labels, "doc_id").where("predicted != quality").count() == 0
    kept = quality.keep_good(docs.where("text is not null"), labels, per_class=10)
    assert kept.count() == 481 and kept.where("text like 'cheap%'").count() == 0


def test_stretches_of_every_shard_keep_the_target_shares(spark):
    docs = spark.range(12_000).selectExpr("id doc_id", "concat('src', id % 5) source")
    corpus = corpus_pipeline.sharded(spark, corpus_pipeline.mixed(spark, docs, ""), "").collect()
    sizes = Counter(r.shard for r in corpus)
    assert len(corpus) == 12_000 and len({(r.shard, r.slot) for r in corpus}) == 12_000
    assert all(r.slot < sizes[r.shard] for r in corpus)
    for start in (0, 240):
        seen = Counter((r.shard, r.source) for r in corpus if start <= r.slot < start + 240)
        for source, share in {"src0": 0.2, "src1": 0.1, "src2": 0.08, "src3": 0.06, "src4": 0.56}.items():
            assert all(abs(seen[shard, source] / 240 - share) < 0.1 for shard in sizes)


def test_pipeline_keeps_clean_documents(spark, data_root):
    folder = f"{data_root}/sf0.001"
    corpus = corpus_pipeline.run(spark, folder)
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    assert corpus.columns[: len(documents.columns)] == documents.columns
    assert 0 < corpus.count() < documents.count() and corpus.select("doc_id").distinct().count() == corpus.count()
    bad = spark.read.parquet(f"{folder}/labels.parquet").where("quality = 0")
    assert corpus.join(bad, "doc_id").count() <= bad.count() * 0.1
