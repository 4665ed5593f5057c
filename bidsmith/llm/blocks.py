"""Blocks: bounded groups of whole documents that tasks work on together.

A task that holds a block can merge equal items of its documents before they are
shuffled, and needs only the answers for its own block back.  So an item that
every document holds costs one row per block, not one per document.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 12 << 20


def text_blocks(docs: DataFrame, id_col: str, text_col: str, *more: Column, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """`block`, `id`, `text` and the columns `more` of every row; null texts become empty.

    Rows are dealt by a hash of id and text into as many blocks as keep the mean
    block at `block_bytes` of text.  One cheap aggregate measures the text first.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).cast("long").alias("id"), text.alias("text"), *more)
    total = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("id", "text"), F.lit(max(1, ceil(total / block_bytes))))
    return rows.select(block.cast("int").alias("block"), "*")
