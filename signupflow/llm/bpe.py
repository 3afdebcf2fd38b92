"""Byte-level BPE encoding and decoding with a queue of merge ranks.

The bytes of many pre-tokens, or of a very long one, lie in one linked list. Every pair of
neighbours that can merge waits in the bucket of its rank, and a bitmap of three levels tells
which buckets hold anything: finding the lowest rank takes three find-first-set steps, however
long the list is. All pairs of a bucket merge at once, from left to right where they overlap. A
merge changes its neighbours' pairs; their old places stay in the queue and are skipped when
they come up.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from itertools import count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame

from signupflow.llm.tokens import PRE_TOKEN

#: Distinct pre-tokens a task remembers before it starts afresh.
REMEMBERED = 1_000_000
#: Characters from which a text's pre-tokens are looked up in blocks of as many.
BLOCK = 1_000_000
#: Bytes of pre-tokens that share one linked list.
LIST_BYTES = 1_000_000
#: Texts whose tokens leave a task together.
TEXTS = 64
NO_RANK = -1


class RankQueue:
    """Places in a linked list, waiting by merge rank."""

    def __init__(self, ranks: int):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.levels: list[list[int]] = []
        while not self.levels or len(self.levels[-1]) > 1:
            ranks = -(-ranks // 64)
            self.levels.append([0] * max(1, ranks))

    def push(self, ranks: np.ndarray, places: np.ndarray) -> None:
        order = np.argsort(ranks, kind="stable")
        ranks, places = ranks[order], places[order]
        starts = np.flatnonzero(np.append(True, ranks[1:] != ranks[:-1])) if len(ranks) else ranks
        for rank, start, end in zip(ranks[starts].tolist(), starts.tolist(), [*starts[1:].tolist(), len(ranks)]):
            bucket = self.buckets.get(rank)
            if bucket:
                bucket.append(places[start:end])
                continue
            self.buckets[rank] = [places[start:end]]
            for level in self.levels:
                rank, bit = divmod(rank, 64)
                level[rank] |= 1 << bit

    def pop(self) -> tuple[int, np.ndarray] | None:
        """The lowest rank and its places from left to right, or None when nothing waits."""
        rank = 0
        for level in reversed(self.levels):
            word = level[rank]
            if not word:
                return None
            rank = rank * 64 + (word & -word).bit_length() - 1
        at = rank
        for level in self.levels:
            at, bit = divmod(at, 64)
            level[at] ^= 1 << bit
            if level[at]:
                break
        bucket = self.buckets.pop(rank)
        return rank, bucket[0] if len(bucket) == 1 else np.unique(np.concatenate(bucket))


class Vocabulary:
    """A rank file: one token a line, as base64 text and rank; small enough to go to every task."""

    def __init__(self, rank_lines: str):
        pairs = (line.split() for line in rank_lines.splitlines() if line.strip())
        self.rank = {base64.b64decode(token): int(rank) for token, rank in pairs}
        if missing := [b for b in range(256) if bytes([b]) not in self.rank]:
            raise ValueError(f"the vocabulary lacks the single bytes {missing}")
        self.size = max(self.rank.values()) + 1
        self.bytes = np.array([self.rank[bytes([b])] for b in range(256)])
        # Every way to put a token together from two others.
        known = self.rank.get
        halves = [
            (left * self.size + right, rank)
            for token, rank in self.rank.items()
            for i in range(1, len(token))
            if (left := known(token[:i])) is not None and (right := known(token[i:])) is not None
        ]
        self.pair, self.merged = np.array(sorted(halves) or [(-1, NO_RANK)]).T.copy()

    def encode(self, pieces: list[bytes]) -> pa.ListArray:
        """Token ids of pre-tokens: the lowest-ranked pair merges first, of equal ones the leftmost."""
        lists = []
        sizes = np.cumsum([0, *map(len, pieces)]) // LIST_BYTES
        for part in np.split(np.arange(len(pieces)), np.flatnonzero(np.diff(sizes[:-1])) + 1):
            lists.append(self._encode([pieces[i] for i in part]))
        return pa.concat_arrays(lists)

    def _encode(self, pieces: list[bytes]) -> pa.ListArray:
        owner = np.repeat(np.arange(len(pieces), dtype=np.int32), list(map(len, pieces)))
        size = len(owner)
        # A symbol is named by its first byte; `after` is where the next one begins.
        symbol = self.bytes[np.frombuffer(b"".join(pieces), np.uint8)]
        before, after, left = np.arange(-1, size - 1, dtype=np.int32), np.arange(1, size + 1, dtype=np.int32), np.ones(size, bool)
        queue, waiting = RankQueue(self.size), np.full(size, NO_RANK, np.int32)

        def wait(places: np.ndarray) -> None:
            following = after[places]
            inside = following < size
            following = np.where(inside, following, 0)
            key = symbol[places] * self.size + symbol[following]
            at = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
            fits = inside & (self.pair[at] == key) & (owner[places] == owner[following])
            waiting[places] = rank = np.where(fits, self.merged[at], NO_RANK)
            queue.push(rank[fits], places[fits])

        wait(np.arange(size, dtype=np.int32))
        while (found := queue.pop()) is not None:
            rank, places = found
            places = places[waiting[places] == rank]
            gone = after[places]
            overlaps = gone[:-1] == places[1:]
            if overlaps.any():
                # In a run such as "aaa", take every second pair from the left.
                number = np.arange(len(places))
                begins = np.maximum.accumulate(np.where(np.append(False, overlaps), 0, number))
                taken = (number - begins) % 2 == 0
                places, gone = places[taken], gone[taken]
            symbol[places], waiting[gone], left[gone] = rank, NO_RANK, False
            after[places] = ends = after[gone]
            inside = ends < size
            before[ends[inside]] = places[inside]
            earlier = before[places]
            wait(np.concatenate([earlier[earlier >= 0], places]))
        for i in [i for i, piece in enumerate(pieces) if piece in self.rank]:
            start = np.searchsorted(owner, i)
            left[start : start + len(pieces[i])] = False
            symbol[start], left[start] = self.rank[pieces[i]], True
        ends = np.cumsum(np.bincount(owner[left], minlength=len(pieces)))
        return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(symbol[left], pa.int32()))

    def tokens(self) -> pa.Array:
        """Bytes of every id, NULL for unused ids."""
        out: list[bytes | None] = [None] * self.size
        for token, rank in self.rank.items():
            out[rank] = token
        return pa.array(out, pa.binary())


class Encoder:
    """Encodes texts, remembering the pre-tokens it has seen."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self._forget()

    def _forget(self) -> None:
        self.number: dict[str, int] = {}
        self.ids = pa.array([], pa.list_(pa.int32()))

    def _numbers(self, text: str) -> np.ndarray:
        """The text's pre-tokens, by number; new ones get the next numbers."""
        if len(text) < BLOCK:
            blocks = [PRE_TOKEN.findall(text)]
        else:
            pieces = (m[0] for m in PRE_TOKEN.finditer(text))
            blocks = iter(lambda: list(islice(pieces, BLOCK)), [])
        out = []
        for block in blocks:
            self.number.update(zip(set(block).difference(self.number), count(len(self.number))))
            out.append(np.fromiter(map(self.number.__getitem__, block), np.int32, len(block)))
        return np.concatenate(out)

    def encode(self, texts: pa.Array) -> Iterator[pa.ListArray]:
        """Token ids of the texts, `TEXTS` at a time; NULL has none."""
        if len(self.number) > REMEMBERED:
            self._forget()
        numbers = [self._numbers(t.as_py() or "") for t in texts]
        fresh = [piece.encode() for piece in islice(self.number, len(self.ids), None)]
        if fresh:
            self.ids = pa.concat_arrays([self.ids, self.vocabulary.encode(fresh)])
        for at in range(0, len(numbers), TEXTS):
            part = numbers[at : at + TEXTS]
            found = self.ids.take(pa.array(np.concatenate(part)))
            ends = np.append(0, np.cumsum(found.value_lengths().to_numpy()))[np.cumsum([0, *map(len, part)])]
            yield pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.flatten())


def _key_type(rows: DataFrame, key: str) -> str:
    return rows.schema[key].dataType.simpleString()


def _decoded(ids: pa.ListArray, tokens: pa.Array) -> pa.Array:
    """The bytes that lists of ids stand for."""
    length = ids.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    pieces = tokens.take(ids.flatten())
    if pieces.null_count:
        raise ValueError("an id is NULL or not in the vocabulary")
    lists = pa.ListArray.from_arrays(np.cumsum([0, *length], dtype=np.int32), pieces)
    return pa.compute.binary_join(lists, b"")


def encode_texts(docs: DataFrame, rank_lines: str, key: str = "doc_id", text: str = "text", decoded: bool = False) -> DataFrame:
    """`key` and `ids array<int>` of every row; NULL and empty texts have no ids.

    `rank_lines` is the content of a rank file. Strings that look like special tokens are
    ordinary text. Repeated rows are encoded one by one, other columns are left out. With
    `decoded`, a column of that name holds the bytes the ids stand for, to check the round trip.
    """
    vocabulary = Vocabulary(rank_lines)
    names = [key, "ids", "decoded"] if decoded else [key, "ids"]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, tokens = Encoder(vocabulary), vocabulary.tokens()
        for batch in batches:
            at = 0
            for ids in encoder.encode(batch.column(1)):
                columns = [batch.column(0).slice(at, len(ids)), ids]
                yield pa.RecordBatch.from_arrays([*columns, _decoded(ids, tokens)] if decoded else columns, names=names)
                at += len(ids)

    return docs.select(key, text).mapInArrow(scan, f"`{key}` {_key_type(docs, key)}, ids array<int>" + ", decoded binary" * decoded)


def decode_ids(rows: DataFrame, rank_lines: str, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """`key`, `ids` and the bytes they stand for as `decoded`; no or NULL ids give no bytes, unknown ones an error.

    The result is binary, as any cut through a list of tokens may also cut a character.
    """
    tokens = Vocabulary(rank_lines).tokens()

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in (whole.slice(at, TEXTS) for at in range(0, whole.num_rows, TEXTS)):
                yield pa.RecordBatch.from_arrays([*batch.columns, _decoded(batch.column(1), tokens)], names=[key, ids, "decoded"])

    return rows.select(key, ids).mapInArrow(scan, f"`{key}` {_key_type(rows, key)}, `{ids}` array<int>, decoded binary")
