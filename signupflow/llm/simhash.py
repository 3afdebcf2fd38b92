"""Near-duplicate documents by SimHash, matched through Golay-code keys.

A fingerprint is 64 majority bits over the hashes of a text's word shingles. To find
fingerprints that differ in at most three bits without comparing all pairs, each is cut
into segments of 23, 23 and 18 bits. Three errors leave two segments with at most one
error each. The binary Golay code covers all 23-bit words with balls of radius three, so
a segment decodes to one codeword, and a segment one bit away decodes to that codeword or
to one of at most five neighbours. Pairs of codeword numbers are the join keys; the true
bit distance is checked inside the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signupflow.llm.common import staged
from signupflow.operators.components import component_labels

HASH_SEED = 42
#: First bit and width of every fingerprint segment.
SEGMENTS = ((0, 23), (23, 23), (46, 18))
#: Largest bit distance for which two segments always have at most one error each.
MOST_BITS = 3
#: Generator polynomial of the binary Golay code of length 23.
GENERATOR = 0b110001110101


def fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """64 majority bits over the XXH64 hashes of the text's word shingles.

    Words are cut at ASCII white space, A-Z lower-cased; fewer words than `shingle` form
    one shingle; no words give 0. Bits are counted in blocks, so memory stays small for a
    text of any length.
    """
    found = (text or b"").lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    size = min(shingle, len(found))
    length = np.fromiter(map(len, found), np.int64, len(found))
    end = np.cumsum(length + 1) - 1
    start = (end - length)[: len(found) - size + 1].tolist()
    end = end[size - 1 :].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(start), 65536):
        hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(start[at : at + 65536], end[at : at + 65536])], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(start), bitorder="little").view(np.uint64)[0])


def _remainder(word: int) -> int:
    for bit in range(22, 10, -1):
        if word >> bit & 1:
            word ^= GENERATOR << (bit - 11)
    return word


def golay_tables() -> tuple[np.ndarray, np.ndarray]:
    """Remainders of all low and high halves of a 23-bit word, and the error pattern of each remainder."""
    single = [_remainder(1 << i) for i in range(23)]
    remainder = np.zeros((2, 4096), np.int64)
    for half in (0, 1):
        for i in range(12 - half):
            remainder[half, np.arange(4096) >> i & 1 == 1] ^= single[i + 12 * half]
    errors = np.zeros(2048, np.int64)
    for weight in (1, 2, 3):
        for bits in combinations(range(23), weight):
            at = 0
            for b in bits:
                at ^= single[b]
            errors[at] = sum(1 << b for b in bits)
    return remainder, errors


GOLAY = golay_tables()


def codeword(words: np.ndarray) -> np.ndarray:
    """Number (0 to 4095) of the Golay codeword nearest to each 23-bit word."""
    remainder, errors = GOLAY
    return (words ^ errors[remainder[0][words & 4095] ^ remainder[1][words >> 12]]) >> 11


def codewords_near(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Row numbers and distinct codeword numbers of each word and of all words one bit away from it."""
    around = np.stack([codeword(words), *(codeword(words ^ (1 << i)) for i in range(width))], 1)
    around.sort(axis=1)
    fresh = np.ones(around.shape, bool)
    fresh[:, 1:] = around[:, 1:] != around[:, :-1]
    return np.nonzero(fresh)[0], around[fresh]


def _keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two sets of keys per fingerprint: of two near ones, each finds the other's key in the opposite set."""
    for batch in batches:
        prints = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
        segment = [((prints >> np.uint64(a)) & np.uint64((1 << n) - 1)).astype(np.int64) for a, n in SEGMENTS]
        for number, (p, q) in enumerate(combinations(range(3), 2)):
            for first, wide, exact in ((True, p, q), (False, q, p)):
                row, near = codewords_near(segment[wide], SEGMENTS[wide][1])
                own = codeword(segment[exact])[row]
                low, high = (own, near) if first else (near, own)
                key = (number << 24 | high << 12 | low).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key), pa.array(np.full(len(row), first)), batch.column(0).take(pa.array(row))], names=["key", "first", "fingerprint"]
                )


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """`(doc_id, fingerprint)` of every row, the 64 bits as a signed long."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            prints = np.fromiter((fingerprint(t.as_py(), shingle) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def near_duplicates(docs: DataFrame, shingle: int = 3, most_bits: int = MOST_BITS) -> DataFrame:
    """One row per document: doc_id, fingerprint (signed long), component_id.

    Documents link when their fingerprints differ in `most_bits` bits or fewer (three at most);
    component_id is the smallest doc_id reachable over links, itself included. Documents
    with equal fingerprints are one node of the link graph, so groups of copies add no
    pairs. Texts without words all have fingerprint 0 and link to each other. Rows with a NULL
    doc_id link others like any row; a component of such rows alone has a NULL component_id.
    """
    if not 0 <= most_bits <= MOST_BITS:
        raise ValueError(f"most_bits must be 0 to {MOST_BITS}")
    prints = staged(fingerprints(docs, shingle), "fingerprints")
    nodes = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("smallest")), "distinct_fingerprints")
    keys = staged(nodes.select("fingerprint").mapInArrow(_keys, "key int, first boolean, fingerprint long"), "golay_keys")
    a, b = keys.where("first").alias("a"), keys.where("not first").alias("b")
    near = (F.col("a.key") == F.col("b.key")) & (F.col("a.fingerprint") < F.col("b.fingerprint"))
    near &= F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= most_bits
    labels = component_labels(a.join(b, near).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b")))
    linked = staged(nodes.join(labels, F.col("fingerprint") == F.col("node")).select("fingerprint", "component", "smallest"), "linked_fingerprints")
    smallest = linked.groupBy("component").agg(F.min("smallest").alias("component_id"))
    linked = staged(linked.join(smallest, "component").select("fingerprint", "component_id"), "fingerprint_components")
    nodes = nodes.join(linked.withColumn("linked", F.lit(True)), "fingerprint", "left")
    nodes = nodes.select("fingerprint", F.when(F.col("linked"), F.col("component_id")).otherwise(F.col("smallest")).alias("component_id"))
    return prints.join(nodes, "fingerprint").select("doc_id", "fingerprint", "component_id")
