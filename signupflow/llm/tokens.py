"""Token counts of byte-level BPE by rank-synchronous merging of ragged arrays.

Texts are cut into pre-tokens, and each distinct one is counted once. A batch of them lies
in one flat array of symbols; in every round each pre-token merges all places of its own
lowest-ranked pair at once, until no pair has a rank. What survives are the tokens.
"""

from __future__ import annotations

import json
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
import regex
from pyspark.sql import DataFrame

#: Split pattern of byte-level BPE vocabularies.
PRE_TOKEN = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
NO_RANK = np.iinfo(np.int64).max
#: Distinct pre-tokens a task remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Characters from which a text's pre-tokens are counted one by one.
BLOCK = 1_000_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable ones themselves, the rest from U+0100 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = iter(range(256, 512))
    return [chr(b if b in shown else next(rest)) for b in range(256)]


class Merges:
    """The merge table of a tokenizer file as sorted arrays, small enough to go to every task."""

    def __init__(self, description: str):
        spec = json.loads(description)
        pre = spec["pre_tokenizer"] or {}
        plain = pre.get("type") == "ByteLevel" and pre.get("use_regex", True) and not pre.get("add_prefix_space")
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or not plain or spec["model"].get("ignore_merges"):
            raise ValueError("only byte-level BPE without a normalizer is supported")
        vocabulary = spec["model"]["vocab"]
        self.size = max(vocabulary.values()) + 1
        self.bytes = np.array([vocabulary[c] for c in byte_letters()], np.int64)
        pairs = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        key = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in pairs], np.int64)
        order = np.argsort(key)
        self.key, self.rank = key[order], order
        self.merged = np.array([vocabulary[a + b] for a, b in pairs], np.int64)
        special = sorted((t["content"] for t in spec["added_tokens"]), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, special))) if special else None

    def count(self, pieces: list[bytes]) -> np.ndarray:
        """Number of tokens of every pre-token, which must not be empty."""
        length = np.fromiter(map(len, pieces), np.int64, len(pieces))
        symbol = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        owner = np.repeat(np.arange(len(pieces)), length)
        tokens = length.copy()
        while len(symbol) > 1:
            pair = symbol[:-1] * self.size + symbol[1:]
            at = np.minimum(np.searchsorted(self.key, pair), len(self.key) - 1)
            rank = np.where((self.key[at] == pair) & (owner[:-1] == owner[1:]), self.rank[at], NO_RANK)
            rank = np.append(rank, NO_RANK)
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(owner))))
            merge = (rank == lowest) & (rank != NO_RANK)
            # In a run such as "aaa" places overlap: take every second one from the left.
            place = np.arange(len(merge))
            begins = np.maximum.accumulate(np.where(merge & ~np.append(False, merge[:-1]), place, 0))
            merge &= (place - begins) % 2 == 0
            symbol[merge] = self.merged[rank[merge]]
            gone = np.append(False, merge[:-1])
            tokens -= np.bincount(owner[gone], minlength=len(tokens))
            left = ~gone & (lowest != NO_RANK)
            symbol, owner = symbol[left], owner[left]
        return tokens


def text_tokens(texts: list[str | None], merges: Merges, known: dict[str, int]) -> list[int]:
    """Token counts of a batch of texts; `known` remembers pre-tokens between batches."""
    counts, special = [], []
    for text in texts:
        found: Counter[str] = Counter()
        parts = merges.special.split(text or "") if merges.special else [text or ""]
        for part in parts:
            # One list is faster, but a very long text would make it large.
            found.update(PRE_TOKEN.findall(part) if len(part) < BLOCK else (m[0] for m in PRE_TOKEN.finditer(part)))
        counts.append(found)
        special.append(len(parts) - 1)
    if len(known) > REMEMBERED:
        known.clear()
    fresh = list({piece for found in counts for piece in found if piece not in known})
    for at in range(0, len(fresh), 65536):
        part = fresh[at : at + 65536]
        known.update(zip(part, merges.count([p.encode() for p in part]).tolist()))
    return [sum(known[piece] * n for piece, n in found.items()) + s for found, s in zip(counts, special)]


def count_tokens(docs: DataFrame, description: str, limit: int = 512) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit (more than `limit` tokens) of every row.

    `description` is the content of a tokenizer's JSON file. Special tokens written out in a
    text count as one token, as the tokenizer itself reads them; no start or end token is
    added. A NULL text counts as empty.
    """
    merges = Merges(description)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for whole in batches:
            for batch in (whole.slice(at, 256) for at in range(0, whole.num_rows, 256)):
                tokens = text_tokens(batch.column(1).to_pylist(), merges, known)
                size = batch.column(1).cast(pa.binary())
                n_bytes = [0 if t is None else t for t in pa.compute.binary_length(size).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(n_bytes, pa.int64()), pa.array(tokens, pa.int64()), pa.array([t > limit for t in tokens])],
                    names=["doc_id", "n_bytes", "n_tokens", "over_limit"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_bytes long, n_tokens long, over_limit boolean")
