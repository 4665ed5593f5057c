"""License notices in texts: fixed phrases, and blocks that share most words with a known notice.

A block is a run of as many words as the notice has.  It matches when it holds at least a
set share of the notice's distinct words.  The join that finds all such blocks orders the
words of each notice by how rare they are in the whole corpus.  A block that matches must
hold one of the rarest few, so only blocks around those are looked at (prefix filter), if
the text still has enough words (length filter).  They are then checked word by word from
the rarest on, and dropped once too many are missing for the rest to make up (positional
filter).  What is left is compared by its spelling.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsmith.llm.words import Words, hash_words, slices, split_words, utf8

# Share of a notice's distinct words that a block must hold.
CONTAINMENT = 0.9

# Phrases that name a license wherever they stand.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Usual notices of common licenses.
NOTICES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
            "associated documentation files, to deal in the Software without restriction"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
            "General Public License as published by the Free Software Foundation"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted "
            "provided that the following conditions are met"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nd", "Licensed under CC BY-ND 4.0"),
    ("cc0", "Dedicated to the public domain under CC0 1.0"),
]

# Words are runs of digits, letters and all non-ASCII characters; A-Z count as a-z.
_PLAIN = np.frombuffer(bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower()), np.uint8)

SCHEMA = ("n_words long, phrases array<struct<label:string,start:long>>, "
          "blocks array<struct<label:string,start:long,words:long,score:double>>")
_FOUND = pa.struct([("label", pa.string()), ("start", pa.int64())])
_BLOCK = pa.struct([("label", pa.string()), ("start", pa.int64()), ("words", pa.int64()), ("score", pa.float64())])


def plain_words(column: pa.Array | pa.ChunkedArray) -> Words:
    """The lower-cased words of every text of a column."""
    data, offsets = utf8(column)
    plain = pa.LargeStringArray.from_buffers(len(column), pa.py_buffer(offsets.tobytes()), pa.py_buffer(_PLAIN[data].tobytes()))
    return split_words(plain)


def _spelt(words: Words, at: int) -> str:
    return words.data[words.starts[at]:words.ends[at]].tobytes().decode()


def _split(text: str) -> list[str]:
    found = plain_words(pa.array([text]))
    return [_spelt(found, i) for i in range(len(found.starts))]


def _hash(words: Sequence[str]) -> np.ndarray:
    return hash_words(split_words(pa.array([" ".join(words)])))


class Places:
    """Where each word of a fixed list stands in a batch of texts."""

    def __init__(self, hashes: np.ndarray, sought: np.ndarray):
        self.keys = np.sort(sought)
        at = np.searchsorted(self.keys, hashes)
        where = np.flatnonzero(np.append(self.keys, 0)[at] == hashes)
        where = where[at[where] < len(self.keys)]
        order = np.argsort(at[where], kind="stable")
        self.where, self.bounds = where[order], np.searchsorted(at[where][order], np.arange(len(self.keys) + 1))

    def __call__(self, hash_: np.uint64) -> np.ndarray:
        i = np.searchsorted(self.keys, hash_)
        return self.where[self.bounds[i]:self.bounds[i + 1]]


def phrase_places(words: Words, places: Places, phrase: Sequence[str], hashes: np.ndarray) -> np.ndarray:
    """First words of all places where the phrase stands within one text."""
    start = places(hashes[0])
    for k, h in enumerate(hashes[1:], 1):
        start = start[np.isin(start + k, places(h))]
    text = np.searchsorted(words.first, start, side="right")
    start = start[start + len(phrase) <= words.first[text]]
    return np.array([s for s in start if all(_spelt(words, s + k) == w for k, w in enumerate(phrase))], np.int64)


def matching_blocks(words: Words, places: Places, notice: Sequence[str], hashes: np.ndarray,
                    containment: float) -> Iterator[tuple[int, int, float]]:
    """First word, length and share of the best block of each run of blocks that match a notice.

    `hashes` are those of the notice's distinct words, from the rarest in the corpus on.
    """
    size, need = len(notice), ceil(containment * len(hashes) - 1e-9)
    spare = len(hashes) - need
    rare = np.concatenate([places(h) for h in hashes[:spare + 1]])
    if not len(rare):
        return
    text = np.searchsorted(words.first, rare, side="right") - 1
    near = np.zeros(len(words.starts) + 1, np.int32)
    np.add.at(near, np.maximum(rare - size + 1, words.first[text]), 1)
    np.add.at(near, rare + 1, -1)
    start = np.flatnonzero(np.cumsum(near) > 0)
    stop = np.minimum(start + size, words.first[np.searchsorted(words.first, start, side="right")])
    long_enough = stop - start >= need
    start, stop = start[long_enough], stop[long_enough]
    missing = np.zeros(len(start), np.int64)
    for h in hashes:
        at = np.append(places(h), len(words.starts))
        missing += at[np.searchsorted(at, start)] >= stop
        left = missing <= spare
        start, stop, missing = start[left], stop[left], missing[left]
    if not len(start):
        return
    text = np.searchsorted(words.first, start, side="right")
    new = np.flatnonzero((np.diff(start) > size) | (np.diff(text) > 0)) + 1
    sought = set(notice)
    for run in np.split(np.arange(len(start)), new):
        i = run[missing[run].argmin()]
        share = len(sought & {_spelt(words, k) for k in range(start[i], stop[i])}) / len(sought)
        if share >= containment:
            yield int(start[i]), int(stop[i] - start[i]), share


def find_licenses(docs: DataFrame, text_col: str = "text", phrases: Mapping[str, str] = PHRASES,
                  notices: Sequence[tuple[str, str]] = NOTICES, containment: float = CONTAINMENT) -> DataFrame:
    """Each row's `n_words`, `phrases` (label, first word) and `blocks` (label, first word, length, share).

    Words count from 0.  Null and empty texts have no words and no finds.  The text column
    gives way to these three, columns of their names are replaced, and all others stay.
    An empty table gives no rows.
    """
    named = [(label, _split(p)) for p, label in phrases.items()]
    known = [(label, _split(n)) for label, n in notices]
    vocabulary = sorted({w for _, ws in named + known for w in ws})
    hashes = dict(zip(vocabulary, _hash(vocabulary)))
    sought = np.array(list(hashes.values()), np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(sought), np.int64)
        for batch in batches:
            for part in slices(pa.Table.from_batches([batch])):
                places = Places(hash_words(plain_words(part.column("text"))), sought)
                total += np.diff(places.bounds)
        yield pa.record_batch({"hash": np.sort(sought).view(np.int64), "uses": total})

    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    # One row per word of the notices.
    uses = docs.select(text.alias("text")).mapInArrow(count, "hash long, uses long").groupBy("hash").agg(F.sum("uses"))
    often = {np.int64(h).view(np.uint64): n for h, n in uses.collect()}
    ordered = [(label, ws, np.array(sorted({hashes[w] for w in ws}, key=lambda h: (often.get(h, 0), h)), np.uint64))
               for label, ws in known]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(pa.Table.from_batches([batch]), "_text"):
                words = plain_words(part.column("_text"))
                places = Places(hash_words(words), sought)
                base: list[list] = [[] for _ in range(part.num_rows)]
                blocks: list[list] = [[] for _ in range(part.num_rows)]

                def text_of(start: int) -> tuple[int, int]:
                    at = int(np.searchsorted(words.first, start, side="right")) - 1
                    return at, int(start - words.first[at])

                for label, phrase in named:
                    for start in phrase_places(words, places, phrase, np.array([hashes[w] for w in phrase])):
                        at, first = text_of(start)
                        base[at].append({"label": label, "start": first})
                for label, notice, rare_first in ordered:
                    for start, length, share in matching_blocks(words, places, notice, rare_first, containment):
                        at, first = text_of(start)
                        blocks[at].append({"label": label, "start": first, "words": length, "score": share})
                out = part.drop_columns(["_text"]).append_column("n_words", pa.array(words.counts()))
                out = out.append_column("phrases", pa.array(base, pa.list_(_FOUND)))
                yield from out.append_column("blocks", pa.array(blocks, pa.list_(_BLOCK))).to_batches()

    kept = docs.drop(text_col, "n_words", "phrases", "blocks", "_text")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return docs.select(*[F.col(f"`{c}`") for c in kept.columns], text.alias("_text")).mapInArrow(scan, f"{types}, {SCHEMA}")


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licenses named in each document, and how well the best notice fits (1 for a phrase)."""
    found = find_licenses(spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"))
    base = F.col("phrases.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.start").alias("first_word"), F.array_max("phrases.start").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(base)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(base, F.col("blocks.label"))), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("blocks.score"), F.lit(0.0))).alias("score"))
