"""Byte-pair encoding against the tiktoken library, and fill-in-middle texts against a plain version."""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F

from signupflow.llm import bpe, fill_in_middle, jobs
from signupflow.llm.tokens import PRE_TOKEN

TEXTS = [None, "", "a", " \n\n x", "<|endoftext|>é😀 don't", "<P>marked", "ab" * 3000, "one two  three\n" * 400, "é" * 70, "\x1c\x85​　 1٣²"]


def sha(text):
    return hashlib.sha256(text if isinstance(text, bytes) else text.encode()).hexdigest()


@pytest.fixture(scope="module")
def ranks():
    with open(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken", encoding="ascii") as f:
        return f.read()


@pytest.fixture(scope="module")
def library(ranks):
    tiktoken = pytest.importorskip("tiktoken")
    return tiktoken.Encoding("own", pat_str=PRE_TOKEN.pattern, mergeable_ranks=bpe.Vocabulary(ranks).rank, special_tokens={})


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "no id")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("clash")).withColumn("n", F.lit("clash"))


def test_ids_equal_the_library_and_decode_to_the_text(spark, docs, ranks, library):
    found = bpe.decode_ids(bpe.encode_texts(docs, ranks), ranks).collect()
    assert len(found) == len(TEXTS) + 2
    for r in found:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.ids == library.encode_ordinary(text) and bytes(r.decoded) == text.encode()
    assert bpe.encode_texts(docs.limit(0), ranks).count() == 0
    part = spark.createDataFrame([(1, None), (2, []), (3, library.encode_ordinary("😀")[:1])], "doc_id long, ids array<int>")
    assert [bytes(r.decoded) for r in bpe.decode_ids(part, ranks).collect()][:2] == [b"", b""]
    with pytest.raises(Exception, match="out of bounds|not in the vocabulary"):
        bpe.decode_ids(spark.createDataFrame([(1, [10**6])], "doc_id long, ids array<int>"), ranks).collect()


def test_long_and_random_texts_merge_like_the_library(ranks, library, monkeypatch):
    rng = random.Random(1)
    texts = ["".join(rng.choices(letters, k=20_000)) for letters in ("a", "ab", "the ", "aeioú", "\n ", "=-")]
    texts += ["".join(rng.choices(["an", "er", "in", "the", "é", "ab", "ba", " ", "1", "'s"], k=rng.randrange(30))) for _ in range(3000)]
    monkeypatch.setattr(bpe, "LIST_BYTES", 5000)
    monkeypatch.setattr(bpe, "BLOCK", 15_000)
    encoder = bpe.Encoder(bpe.Vocabulary(ranks))
    for _ in range(2):
        found = [ids for part in encoder.encode(pa.array(texts)) for ids in part.to_pylist()]
        assert found == [library.encode_ordinary(t) for t in texts]


def test_the_queue_gives_lowest_ranks_first():
    rng, queue = random.Random(2), bpe.RankQueue(300_000)
    entries = [(rng.choice([rng.randrange(300_000), 63, 64, 4096]), rng.randrange(50)) for _ in range(2000)]
    for at in range(0, 2000, 100):
        queue.push(*np.array(entries[at : at + 100]).T)
    popped = []
    while (found := queue.pop()) is not None:
        popped += [(found[0], place) for place in found[1].tolist()]
    assert sorted(set(popped)) == sorted(set(entries)) and popped == sorted(popped)
    assert not any(map(any, queue.levels))


def middle_moved(key, text, seed=1):
    """Form, prefix and middle length and output for single characters, written out plainly."""
    h = [int(sha(f"{seed}:{key}")[i : i + 8], 16) for i in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return "plain", None, None, text
    a, b = sorted(x % (len(text) + 1) for x in h[:2])
    p, m, s = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
    return ("spm", a, b - a, s + p + m) if h[3] % 100 < 20 else ("psm", a, b - a, p + s + m)


def test_middles_of_odd_texts(docs):
    found = fill_in_middle.fill_in_middle(docs)
    rows = found.withColumn("again", fill_in_middle.restored(F.col("form"), F.col("output"))).collect()
    assert len(rows) == len(TEXTS) + 2
    for r in rows:
        text = "no id" if r.doc_id is None else TEXTS[r.doc_id] or ""
        assert r.again == text and r.n == len(text)
        assert (r.form, r.prefix_chars, r.middle_chars, r.output) == middle_moved("" if r.doc_id is None else r.doc_id, text)
    assert fill_in_middle.fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("unit", fill_in_middle.UNITS)
def test_the_skip_list_finds_every_unit(unit):
    rng = random.Random(6)
    pattern = fill_in_middle.UNITS[unit] and regex.compile(fill_in_middle.UNITS[unit])
    for size in (0, 1, 63, 64, 65, 4096, 4097, 300_000):
        text = "".join(rng.choices("ab \n\té", k=size))
        ends = [m.end() for m in pattern.finditer(text)] if pattern else list(range(1, size + 1))
        offsets = [0, *ends[:-1], size] if size else [0]
        index = fill_in_middle.UnitIndex(text, pattern)
        assert index.size == len(offsets) - 1
        assert all(index.offset(k) == offsets[k] for k in {0, index.size, *(rng.randrange(len(offsets)) for _ in range(100))})


def test_words_stay_whole(spark):
    text = "every word of this text stays in one piece "
    rows = spark.createDataFrame([(i, text) for i in range(40)], "doc_id long, text string")
    found = fill_in_middle.fill_in_middle(rows, unit="word", plain_percent=0).collect()
    assert {r.form for r in found} == {"psm", "spm"} and len({r.output for r in found}) > 10
    for r in found:
        parts = re.split("<[PSM]>", r.output)[1:]
        assert sum((p.split() for p in parts), []) != [] and sorted(" ".join(parts).split()) == sorted(text.split())


@pytest.mark.parametrize("table", ["sf0.001", "odd"])
def test_ready_jobs_over_landed_documents(spark, data_root, library, table):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/{table}/documents.parquet").collect()}
    coded = jobs.encoded_documents(spark, f"{data_root}/{table}").collect()
    moved = jobs.middles_moved(spark, f"{data_root}/{table}").collect()
    assert {r.doc_id for r in coded} == {r.doc_id for r in moved} == texts.keys()
    for r in coded:
        ids = library.encode_ordinary(texts[r.doc_id])
        assert (r.n_tokens, r.ids_sha256, r.decoded_sha256) == (len(ids), sha(" ".join(map(str, ids))), sha(texts[r.doc_id]))
    for r in moved:
        form, before, middle, output = middle_moved(r.doc_id, texts[r.doc_id])
        assert (r.n, r.form, r.prefix_chars, r.middle_chars) == (len(texts[r.doc_id]), form, before, middle)
        assert (r.output_sha256, r.restored_sha256) == (sha(output), sha(texts[r.doc_id]))
