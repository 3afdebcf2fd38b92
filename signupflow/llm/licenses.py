"""Licence notices in documents, found through a positional index of rare licence words.

Each known notice (`notices.toml`) is a template. An index maps the rarest words of every
template, counted over all documents, to their places in it. Each of them that a document
holds lines the template up with the document. Inserted or missing words shift what follows,
so hits of neighbouring alignments are added up; where two agree, the template is compared
with the words there in order. It counts if enough of its words are there and one of its
mandatory key phrases stands word for word. So many words of a template are indexed that two
of them are hit wherever enough of all its words stand: no notice is missed, whatever else a
text holds.
"""

from __future__ import annotations

import tomllib
from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from importlib import resources

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signupflow.llm.common import word_bytes

#: Phrases that name a licence by themselves, wherever they stand.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: By how many words the parts of one notice may be shifted against each other.
SHIFT = 8


def known_notices(description: str | None = None) -> list[tuple[str, str, list[str]]]:
    """(label, usual wording, key phrases) of every notice in a TOML text like `notices.toml`, the default."""
    text = description or resources.files(__package__).joinpath("notices.toml").read_text("utf-8")
    known = []
    for licence in tomllib.loads(text)["licence"]:
        known += [(licence["label"], n["text"], n["keys"]) for n in licence["notice"]]
        for name in licence["spdx"]:
            tag = f"SPDX-License-Identifier: {name}"
            known.append((licence["label"], tag, [b" ".join(word_bytes(tag.encode())).decode()]))
    return known


@dataclass
class Notice:
    label: str
    words: list[bytes]
    keys: list[bytes]


def notices(templates) -> list[Notice]:
    return [Notice(label, word_bytes(text.encode()), [b" %s " % k.encode() for k in keys]) for label, text, keys in templates]


def licence_word_counts(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many of all documents each licence word occurs; as many entries as the templates have words."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                found.update(vocabulary.intersection(word_bytes(text.as_py())))
        yield pa.RecordBatch.from_arrays([pa.array([w.decode() for w in found], pa.string()), pa.array(found.values(), pa.int64())], names=["word", "n"])

    counts = docs.select("text").mapInArrow(scan, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return {r.word.encode(): r.n for r in counts.collect()}


def places(joined: bytes, phrase: bytes) -> Iterator[int]:
    """Word numbers at which `phrase`, with a space at each end, stands in the space-joined text."""
    number = last = 0
    at = joined.find(phrase)
    while at >= 0:
        number += joined.count(b" ", last, at)
        last = at
        yield number
        at = joined.find(phrase, at + 1)


def rare_places(known: list[Notice], counts: dict[bytes, int], least: float) -> dict[bytes, list[tuple[int, int]]]:
    """The index: word -> (template, place). A template that may lack k words has its k + 2 rarest places in it."""
    index = defaultdict(list)
    for t, notice in enumerate(known):
        size = len(notice.words)
        lacking = next(k for k in range(size, -1, -1) if (size - k) / size >= least)
        rarest = sorted(range(size), key=lambda i: (counts.get(notice.words[i], 0), notice.words[i], i))
        for offset in rarest[: lacking + 2]:
            index[notice.words[offset]].append((t, offset))
    return dict(index)


def in_order(words: list[bytes], notice: list[bytes]) -> int:
    """How many words of `notice` stand in `words` in the same order (longest common subsequence, a bit a word)."""
    at = defaultdict(int)
    for i, word in enumerate(notice):
        at[word] |= 1 << i
    every = free = (1 << len(notice)) - 1
    for word in words:
        hit = free & at.get(word, 0)
        free = ((free + hit) | (free - hit)) & every
    return len(notice) - free.bit_count()


def aligned(words: list[bytes], joined: bytes, index: dict, known: list[Notice], least: float) -> dict[str, float]:
    """Labels of the notices found, each with the best share of template words that stand in order."""
    possible = {t for t, notice in enumerate(known) if any(k in joined for k in notice.keys)}
    if not possible:
        return {}
    # Band b of a template holds the starts from (b - 1) * SHIFT up to (b + 1) * SHIFT.
    votes: Counter[tuple[int, int]] = Counter()
    for word in index.keys() & set(words):
        hits = [(t, offset) for t, offset in index[word] if t in possible]
        for at in places(joined, b" %s " % word) if hits else ():
            for t, offset in hits:
                band = (at - offset) // SHIFT
                votes[t, band] += 1
                votes[t, band + 1] += 1
    labels: dict[str, float] = {}
    for (t, band), n in votes.items():
        notice = known[t]
        if n < 2:
            continue
        around = words[max(0, (band - 1) * SHIFT) : max(0, (band + 1) * SHIFT + len(notice.words))]
        if any(k in b" %s " % b" ".join(around) for k in notice.keys):
            share = in_order(around, notice.words) / len(notice.words)
            if share >= least:
                labels[notice.label] = max(share, labels.get(notice.label, 0.0))
    return labels


def scan_licences(docs: DataFrame, description: str | None = None, least: float = 0.7) -> DataFrame:
    """One row per document: doc_id, n_words, n_base, first_word, last_word, base_labels, labels, score.

    Base columns report where the phrases of `PHRASES` stand (word numbers from 0); labels adds
    every notice of `description` (see `known_notices`) of which a share of `least` of the words
    stands in order. score is the best such share, 1 where a base phrase stands. A NULL or empty
    text has no words, no labels and score 0.
    """
    known = notices(known_notices(description))
    vocabulary = {w for n in known for w in n.words}
    index = rare_places(known, licence_word_counts(docs, vocabulary), least)
    phrases = [(b" %s " % p.encode(), label) for p, label in PHRASES.items()]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1).cast(pa.binary()):
                words = word_bytes(text.as_py())
                joined = b" %s " % b" ".join(words)
                base = [(at, label) for phrase, label in phrases for at in places(joined, phrase)]
                found = aligned(words, joined, index, known, least)
                own = {label for _, label in base}
                score = 1.0 if base else max(found.values(), default=0.0)
                first, last = (min(base)[0], max(base)[0]) if base else (None, None)
                rows.append((len(words), len(base), first, last, ",".join(sorted(own)), ",".join(sorted(own | found.keys())), score))
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 7, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
