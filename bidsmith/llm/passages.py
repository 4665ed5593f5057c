"""Removal of passages that repeat across documents, found through difference-cover anchors.

A difference cover of a period v is a small set of residues such that for any two
positions i and j some shift below v brings both onto the cover.  Two documents
that share `window` words therefore share a run of window - v + 1 words which
begins on the cover in both.  Only runs at cover positions are hashed and
compared across documents (6 of 31 positions by default).  Around those that
repeat, the match is extended to full windows, which are compared in turn.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidsmith.llm.blocks import text_blocks
from bidsmith.llm.words import Lookup, hash_windows, hash_words, slices, split_words

# Perfect difference sets: every non-zero residue is the difference of exactly one pair.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 21: (0, 1, 4, 14, 16), 31: (0, 1, 3, 8, 12, 18)}

# Documents without an id come after all others.
_NO_ID = np.iinfo(np.int64).max
_SPAN = "hash long, block int, lowest long, highest long"


def _period(window: int) -> int:
    """The longest period that leaves anchors at least a third of the window; 1 hashes every position."""
    return max((v for v in COVERS if window - v + 1 >= window / 3), default=1)


class _Slice:
    """Hashes and positions of the words of some documents."""

    def __init__(self, table: pa.Table):
        self.words = split_words(table.column("text"))
        self.hashes = hash_words(self.words)
        n = self.words.counts()
        self.doc = np.repeat(np.arange(len(n)), n)
        self.at = np.arange(len(self.hashes)) - np.repeat(self.words.first[:-1], n)
        self.left = n[self.doc] - self.at
        self.ids = table.column("id").fill_null(_NO_ID).to_numpy()

    def anchors(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions on the cover within documents long enough to hold a window, and their hashes."""
        v = _period(window)
        length = window - v + 1
        hashes = hash_windows(self.hashes, length)
        on_cover = np.isin(np.arange(v), COVERS.get(v, (0,)))
        n = len(hashes)
        long_enough = (self.at + self.left >= window)[:n]
        where = np.flatnonzero(on_cover[self.at[:n] % v] & (self.left[:n] >= length) & long_enough)
        return where, hashes[where]

    def windows(self, window: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions at which a full window starts, and the windows' hashes."""
        hashes = hash_windows(self.hashes, window)
        where = np.flatnonzero(self.left[: len(hashes)] >= window)
        return where, hashes[where]


def _spans(block: int, hashes: list[np.ndarray], ids: list[np.ndarray]) -> pa.Table:
    """One row per distinct hash of a block, with the lowest and highest id that has it."""
    key, owner = np.concatenate([np.zeros(0, np.uint64), *hashes]), np.concatenate([np.zeros(0, np.int64), *ids])
    order = np.argsort(key)
    key, owner = key[order], owner[order]
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    low, high = (f.reduceat(owner, first) if len(first) else owner for f in (np.minimum, np.maximum))
    return pa.table({"hash": key[first].view(np.int64), "block": np.full(len(first), block, np.int32),
                     "lowest": low, "highest": high})


def _hashes(table: pa.Table) -> np.ndarray:
    return table.column("hash").to_numpy().view(np.uint64)


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 50
) -> DataFrame:
    """Remove every word inside a run of `window` words that also starts in a document with a smaller id.

    Returns one row per input row: `id_col`, `text` (the kept words, joined by one
    space), `n_words` and `n_removed`.  All runs are judged on the input.  A null
    or empty text has no words; rows with equal ids are one document and never
    remove from each other; a null id counts as larger than any other.  Equality of
    runs is equality of 64-bit hashes.

    The texts are shuffled once, into blocks.  Each block sends a hash at most once,
    so a passage that all documents share meets as one row per block.
    """
    blocks = text_blocks(docs, id_col, text_col)

    def anchors(table: pa.Table) -> pa.Table:
        hashes, ids = [], []
        for part in map(_Slice, slices(table)):
            where, found = part.anchors(window)
            hashes.append(found)
            ids.append(part.ids[part.doc[where]])
        return _spans(table.column("block")[0].as_py(), hashes, ids)

    def around_anchors(table: pa.Table, repeated: pa.Table) -> pa.Table:
        hashes, ids, lookup, v = [], [], Lookup(_hashes(repeated)), _period(window)
        for part in map(_Slice, slices(table) if repeated.num_rows else ()):
            where, found = part.anchors(window)
            before = np.zeros(len(part.hashes) + v + 1, np.int64)
            before[where[lookup(found) >= 0] + 1] = 1
            before = np.cumsum(before)
            where, found = part.windows(window)
            near = before[where + v] > before[where]
            hashes.append(found[near])
            ids.append(part.ids[part.doc[where[near]]])
        return _spans(table.column("block")[0].as_py() if table.num_rows else 0, hashes, ids)

    def keep(table: pa.Table, repeated: pa.Table) -> pa.Table:
        lookup, lowest = Lookup(_hashes(repeated)), repeated.column("lowest").to_numpy()
        texts, n_words, n_removed = [], [], []
        for rows in slices(table):
            part = _Slice(rows)
            where, found = part.windows(window)
            at = lookup(found)
            hit = np.flatnonzero(at >= 0)
            hit = where[hit[lowest[at[hit]] < part.ids[part.doc[where[hit]]]]]
            open_runs = np.zeros(len(part.hashes) + 1, np.int32)
            open_runs[hit] += 1
            open_runs[hit + window] -= 1
            kept = np.cumsum(open_runs)[:-1] == 0
            first = part.words.first
            for i, text in enumerate(rows.column("text").to_pylist()):
                words, mask = text.encode().split(), kept[first[i] : first[i + 1]]
                n_words.append(len(words))
                n_removed.append(len(words) - int(mask.sum()))
                texts.append(b" ".join(words if not n_removed[-1] else [words[k] for k in np.flatnonzero(mask)]))
        return pa.table({"id": table.column("id"), "text": pa.array(texts, pa.binary()).cast(pa.string()),
                         "n_words": pa.array(n_words, pa.int64()), "n_removed": pa.array(n_removed, pa.int64())})

    def shared(spans: DataFrame) -> DataFrame:
        """Hashes that several documents hold, for each block that has them, with the lowest id of all."""
        same = Window.partitionBy("hash")
        spans = spans.withColumn("first", F.min("lowest").over(same)).withColumn("last", F.max("highest").over(same))
        return spans.where("first < last")

    by_block = blocks.groupBy("block")
    repeated = shared(by_block.applyInArrow(anchors, _SPAN)).select("block", "hash")
    spans = by_block.cogroup(repeated.groupBy("block")).applyInArrow(around_anchors, _SPAN)
    covered = shared(spans).where("first < highest").select("block", "hash", F.col("first").alias("lowest"))
    out = by_block.cogroup(covered.groupBy("block")).applyInArrow(
        keep, "id long, text string, n_words long, n_removed long"
    )
    return out.withColumnRenamed("id", id_col)


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Word counts and a digest of the text left after passages of 50 repeated words are removed."""
    kept = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
