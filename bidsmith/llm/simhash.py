"""SimHash near-duplicates, found by covering all fingerprints with the words of a Golay code.

Every 23-bit string lies within 3 bits of exactly one word of the binary Golay
code.  Two such code words side by side make an anchor for 46 bits of a 64-bit
fingerprint, and each fingerprint has one home anchor, within the covering radius.
If two fingerprints differ in at most t bits, the home of one lies within the
covering radius plus t of the other.  So each fingerprint is copied to all anchors
within that distance, and homes are compared with the copies at their anchor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsmith.llm.components import connected_components, salted_join
from bidsmith.session import shared_dir

SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42

# Generator polynomial of the binary Golay code: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GOLAY = 0b101011100011
RADIUS = 3
_BITS = 23


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """Majority vote, bit by bit, over the hashes of all word shingles of one text."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    last = ends[min(shingle, len(words)) - 1 :]
    first = np.concatenate([[0], ends[: len(last) - 1] + 1])
    hashed = [xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in zip(first.tolist(), last.tolist())]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashed), 1 << 14):
        block = np.array(hashed[i : i + (1 << 14)], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashed)).tobytes(), "big")


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 shingle: int = SHINGLE_WORDS, marked: bool = False) -> DataFrame:
    """`id` and 64-bit `fingerprint` (as a signed long) of every row; null and empty texts have zero.

    With `marked`, also `mark`, a hash of the whole text.
    """
    kept = ["id", "mark"] if marked else ["id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t or b"", shingle) for t in batch.column("text").to_pylist()]
            yield pa.record_batch({**{c: batch.column(c) for c in kept}, "fingerprint": np.array(found, np.uint64).view(np.int64)})

    text = F.col(text_col)
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.cast("binary").alias("text"),
                       *([F.xxhash64(text.cast("string")).alias("mark")] if marked else []))
    return rows.mapInArrow(run, ", ".join(f"{c} long" for c in [*kept, "fingerprint"]))


def _syndrome(words: np.ndarray) -> np.ndarray:
    """Remainder of 23-bit words by the generator polynomial: zero for code words alone."""
    rest = words.copy()
    for bit in range(_BITS - 1, 10, -1):
        rest ^= np.where(rest >> bit & 1, GOLAY << (bit - 11), 0)
    return rest


@lru_cache(maxsize=8)
def _corrections(excess: int) -> tuple[np.ndarray, np.ndarray]:
    """Bit patterns that lead to code words `excess` bits beyond the covering radius
    (within it for 0), ordered by syndrome, and where each syndrome's patterns begin."""
    weights = range(RADIUS + 1) if excess == 0 else (RADIUS + excess,)
    patterns = np.array([sum(1 << b for b in bits) for w in weights for bits in combinations(range(_BITS), w)])
    syndromes = _syndrome(patterns)
    order = np.argsort(syndromes, kind="stable")
    return patterns[order], np.searchsorted(syndromes[order], np.arange(2**11 + 1))


def _code_words(values: np.ndarray, excess: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of each value, once for each of its code words at that distance, and the code words."""
    patterns, begin = _corrections(excess)
    syndromes = _syndrome(values)
    n = begin[syndromes + 1] - begin[syndromes]
    row = np.repeat(np.arange(len(values)), n)
    within = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
    return row, values[row] ^ patterns[begin[syndromes[row]] + within]


def anchors(prints: np.ndarray, reach: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of each fingerprint and an anchor, for all anchors within the covering radius plus `reach`."""
    low, high = ((prints >> np.uint64(s) & np.uint64(2**_BITS - 1)).astype(np.int64) for s in (0, _BITS))
    rows, found = [], []
    for first in range(reach + 1):
        row, word = _code_words(low, first)
        for second in range(reach + 1 - first):
            again, other = _code_words(high[row], second)
            rows.append(row[again])
            found.append(word[again] << _BITS | other)
    return np.concatenate(rows), np.concatenate(found)


def near_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """All pairs `a` < `b` of distinct fingerprints that differ in at most `max_bits` bits, once each."""

    def place(reach: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                values = batch.column(0).to_numpy()
                for i in range(0, len(values), 1000):
                    row, anchor = anchors(values[i : i + 1000].view(np.uint64), reach)
                    yield pa.record_batch({"anchor": anchor, "print": values[i : i + 1000][row]})

        return run

    homes = prints.mapInArrow(place(0), "anchor long, print long").withColumnRenamed("print", "a")
    copies = prints.mapInArrow(place(max_bits), "anchor long, print long").withColumnRenamed("print", "b")
    near = (F.col("a") < F.col("b")) & (F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)
    # Each fingerprint has dozens of copies, which Spark's size estimate misses: they must not be broadcast.
    return homes.join(copies.hint("merge"), "anchor").where(near).select("a", "b")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, marked: bool = False) -> DataFrame:
    """`id`, `fingerprint` and `component` (the smallest id reachable over links) of every row.

    Fingerprints link at `max_bits` or fewer differing bits.  Rows with equal
    fingerprints are merged first, so copies cost one entry however many there are.
    Null and empty texts share the fingerprint zero and link like any other.  A null
    id never names a component, unless all ids of the component are null.

    With `marked`, also `mark`, a hash of the whole text, and `root`, a fingerprint that
    tells components apart even where ids repeat or are null.
    """
    shared_dir(docs.sparkSession)
    rows = fingerprints(docs, id_col, text_col, shingle, marked).checkpoint()
    firsts = rows.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = connected_components(near_links(firsts.select("fingerprint"), max_bits))
    firsts = firsts.join(roots, firsts.fingerprint == roots.node, "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    lowest = firsts.groupBy("root").agg(F.min("first").alias("component"))
    more = ["root"] if marked else []
    return salted_join(rows, firsts.join(lowest, "root").select("fingerprint", "component", *more), "fingerprint").select(
        "id", "fingerprint", "component", *(["mark", *more] if marked else []))


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document."""
    found = near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return found.select(F.col("id").alias("doc_id"), F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
                        F.col("component").alias("component_id"))
