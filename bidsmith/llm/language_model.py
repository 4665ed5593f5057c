"""Log-probabilities of texts under a weighted backoff automaton over bytes.

The last `ORDER` - 1 bytes read are the state.  Every context seen in training, however
rare, has arcs for the bytes seen after it, with Witten-Bell probabilities, and a failure
arc to its longest shorter suffix.  So the automaton grows with the corpus, and no task
holds all of it: its arcs are dealt into buckets by the end of their context.  Each block
of documents names the arcs that its texts take, and gets their weights back, with the
failure arcs already followed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bidsmith.llm.blocks import text_blocks
from bidsmith.llm.words import Lookup, hash_words, mix, slices, split_words

ORDER = 7
# Arcs of this many bytes in all, at most 256**SHORT, are weighed at once and sent to every task.
SHORT = 3
# Weight of the next shorter context, for each kind of byte seen after a context.  Above 1, rare contexts count less.
BACKOFF = 4
# Closes every text and precedes its first byte; no word holds it.
END = b"\n"
# Buckets there are at least, and bytes of text for each further one.
_BUCKETS = 32
_BUCKET_BYTES = 64 << 20
_FLUSH = 2_000_000


def canonical(text: bytes) -> bytes:
    """Lower-cased (A-Z) words joined by one space, then the end mark."""
    return b" ".join(text.lower().split()) + END


def _distinct(keys: np.ndarray) -> np.ndarray:
    """Distinct keys in order; sorting takes a fraction of the time of `np.unique`, which hashes them first."""
    keys = np.sort(keys)
    return keys[np.concatenate([keys[:1] == keys[:1], keys[1:] != keys[:-1]])]


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[first], np.add.reduceat(counts, first)


def _arcs(part: pa.Table, size: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The arc that each byte of the canonical texts takes, and how many each text has.

    An arc is a number of `size` bytes: the context from its last byte to its first,
    then the byte read.  In order, arcs whose contexts end alike stand together.
    """
    parts = [END * (ORDER - 1) + canonical(t.encode()) for t in part.column("text").to_pylist()]
    data = np.frombuffer(b"".join(parts), np.uint8)
    length = np.array([len(p) for p in parts])
    arcs = np.zeros(len(data), np.int64)
    for back in range(1, size):
        arcs[back:] |= data[:-back]
        arcs <<= 8
    arcs |= data
    own = np.ones(len(data), bool)
    own[((np.cumsum(length) - length)[:, None] + np.arange(ORDER - 1)).ravel()] = False
    return arcs[own], length - (ORDER - 1)


def _counted(part: pa.Table, size: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """Distinct arcs in order, and how often training texts take them."""
    arcs, length = _arcs(part, size)
    marked = np.sort(arcs << 1 | np.repeat(~part.column("held_out").to_numpy(), length))
    arcs = marked >> 1
    first = np.flatnonzero(np.concatenate([[True], arcs[1:] != arcs[:-1]]))
    return arcs[first], np.add.reduceat(marked & 1, first)


def _count_short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Short arcs and their counts; the number of bytes read stands under -1."""
    arcs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        for part in slices(pa.Table.from_batches([batch])):
            found, n = _counted(part, SHORT)
            size = pc.sum(pc.binary_length(part.column("text"))).as_py()
            arcs, counts = _summed(np.concatenate([arcs, found, [-1]]), np.concatenate([counts, n, [size]]))
            if len(arcs) > _FLUSH:
                yield pa.record_batch({"arc": arcs, "n": counts})
                arcs, counts = arcs[:0], counts[:0]
    if len(arcs):
        yield pa.record_batch({"arc": arcs, "n": counts})


def _weigh(arcs: np.ndarray, counts: np.ndarray, below: np.ndarray, lengths: range, size: int) -> np.ndarray:
    """Probabilities of distinct arcs of `size` bytes, after contexts of all `lengths` in turn.

    `below` are those after the next shorter context.  They stand where a context was never seen.
    """
    for length in lengths:
        shorter, place = np.unique(arcs >> 8 * (size - length) << 8 | arcs & 255, return_inverse=True)
        n = np.bincount(place, counts, len(shorter))
        new = np.concatenate([[True], shorter[1:] >> 8 != shorter[:-1] >> 8])
        first, context = np.flatnonzero(new), np.cumsum(new) - 1
        kinds = BACKOFF * np.maximum(1, np.add.reduceat((n > 0).astype(np.int64), first))[context][place]
        below = (n[place] + kinds * below) / (np.add.reduceat(n, first)[context][place] + kinds)
    return below


def _pack(columns: np.ndarray) -> bytes:
    """Rows of bytes, compressed column by column."""
    return pa.compress(np.ascontiguousarray(columns.T), "zstd", asbytes=True)


def _unpack(packed: bytes, rows: int, width: int) -> np.ndarray:
    data = pa.decompress(packed, rows * width, "zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(width, rows).T)


def _deal(arcs: np.ndarray, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """An order of the arcs by bucket, and how many each bucket has.

    Arcs whose contexts end in the same SHORT bytes share a bucket, and so do all longer suffixes.
    """
    bucket = (mix((arcs >> 8 * (ORDER - SHORT)).astype(np.uint64) + np.uint64(1)) % np.uint64(buckets)).astype(np.int32)
    return np.argsort(bucket, kind="stable"), np.bincount(bucket, minlength=buckets)


def arc_weights(blocks: DataFrame) -> tuple[DataFrame, int]:
    """`block`, `bucket`, `size` and packed `logs` of the arcs that each block takes, and the number of buckets.

    Rows of `blocks` with `held_out` false train the automaton.
    """
    short = blocks.select("text", "held_out").mapInArrow(_count_short, "arc long, n long").groupBy("arc").agg(F.sum("n").alias("n"))
    short = short.toArrow().sort_by("arc")
    arcs, n = short.column("arc").to_numpy(), short.column("n").to_numpy()
    buckets = _BUCKETS + int(n[:1].sum()) // _BUCKET_BYTES
    arcs, n = arcs[1:], n[1:]
    below = _weigh(arcs, n, np.full(len(arcs), 1 / 256), range(SHORT), SHORT) if len(arcs) else np.zeros(0)
    base = blocks.sparkSession.sparkContext.broadcast((arcs.astype(np.int32), below))

    def take(table: pa.Table) -> pa.Table:
        found = [_counted(part) for part in slices(table)]
        arcs, counts = _summed(*(np.concatenate(x) for x in zip(*found)))
        order, sizes = _deal(arcs, buckets)
        rows = np.hstack([arcs[order].astype("<i8").view(np.uint8).reshape(-1, 8), counts[order].astype("<i4").view(np.uint8).reshape(-1, 4)])
        used = np.flatnonzero(sizes)
        packed = [_pack(x) for x in np.split(rows, np.cumsum(sizes[used])[:-1])]
        return pa.table({"block": np.full(len(used), table.column("block")[0].as_py(), np.int32), "bucket": used.astype(np.int32),
                         "size": sizes[used].astype(np.int32), "arcs": pa.array(packed, pa.binary())})

    def weigh(table: pa.Table) -> pa.Table:
        sizes = table.column("size").to_numpy()
        rows = np.concatenate([_unpack(x.as_py(), n, 12) for x, n in zip(table.column("arcs"), sizes.tolist())])
        arcs, place = np.unique(np.ascontiguousarray(rows[:, :8]).view("<i8").ravel(), return_inverse=True)
        counts = np.bincount(place, np.ascontiguousarray(rows[:, 8:]).view("<i4").ravel(), len(arcs))
        shorter, below = base.value
        ends = (arcs >> 8 * (ORDER - SHORT + 1) << 8 | arcs & 255).astype(np.int32)
        logs = np.log10(_weigh(arcs, counts, below[np.searchsorted(shorter, ends)], range(SHORT, ORDER), ORDER))
        logs = logs.astype("<f4")[place].view(np.uint8).reshape(-1, 4)
        packed = [_pack(x) for x in np.split(logs, np.cumsum(sizes)[:-1])]
        return pa.table({"block": table.column("block"), "bucket": table.column("bucket"), "size": table.column("size"),
                         "logs": pa.array(packed, pa.binary())})

    taken = blocks.groupBy("block").applyInArrow(take, "block int, bucket int, size int, arcs binary")
    return taken.groupBy("bucket").applyInArrow(weigh, "block int, bucket int, size int, logs binary"), buckets


def _score(table: pa.Table, weights: pa.Table, buckets: int) -> np.ndarray:
    """log10 probability of each text of a block, from the weights of its arcs."""
    parts = []
    for part in slices(table):
        arcs, length = _arcs(part)
        arcs, place = np.unique(arcs, return_inverse=True)
        parts.append((arcs, place.astype(np.int32), length))
    arcs = _distinct(np.concatenate([x[0] for x in parts]))
    weights = weights.sort_by("bucket")
    logs = np.empty(len(arcs), np.float32)
    logs[_deal(arcs, buckets)[0]] = np.concatenate([
        _unpack(x.as_py(), n, 4).view("<f4").ravel() for x, n in zip(weights.column("logs"), weights.column("size").to_pylist())])
    return np.concatenate([
        np.add.reduceat(logs[np.searchsorted(arcs, own)].astype(np.float64)[place], np.cumsum(length) - length)
        for own, place, length in parts])


def score_documents(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """`id`, `held_out`, `n_tokens`, `n_known`, `train_tokens`, `base_score` and `score` of every row.

    Rows with `held_out` false train the model and the word counts.  Tokens are the
    lower-cased words and one end per text; null and empty texts are an end alone.
    `base_score` is the add-one unigram log10 probability, to judge the model by.

    Word counts can be as many as the corpus is large, so no task sees them all: each
    block of documents asks for the counts of its own distinct words.
    """
    blocks = text_blocks(docs, id_col, text_col, F.coalesce(held_out, F.lit(False)).alias("held_out"))
    weights, buckets = arc_weights(blocks)
    end = hash_words(split_words(pa.array(["\x00end of text"])))[:1]

    def tokens(part: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Token hashes, and the row of each."""
        words = split_words(part.column("text"), lower=True)
        rows = np.arange(part.num_rows)
        return np.concatenate([hash_words(words), np.repeat(end, len(rows))]), np.concatenate([np.repeat(rows, words.counts()), rows])

    def count(table: pa.Table) -> pa.Table:
        hashes, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        for part in slices(table):
            found, row = tokens(part)
            trains = ~part.column("held_out").to_numpy()
            found, n = _summed(found, trains[row].astype(np.int64))
            hashes, counts = _summed(np.concatenate([hashes, found]), np.concatenate([counts, n]))
        return pa.table({"hash": hashes.view(np.int64), "block": np.full(len(hashes), table.column("block")[0].as_py(), np.int32), "n": counts})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        is_word = pc.is_null(answers.column("bucket"))
        known = answers.filter(is_word)
        lookup = Lookup(known.column("hash").to_numpy().view(np.uint64))
        logs = np.log10(known.column("seen").to_numpy() + 1.0)
        columns: dict[str, list[np.ndarray]] = {"n_tokens": [], "n_known": [], "logs": []}
        for part in slices(table):
            hashes, row = tokens(part)
            at = lookup(hashes)
            hit = at >= 0
            columns["n_tokens"].append(np.bincount(row, minlength=part.num_rows))
            columns["n_known"].append(np.bincount(row[hit], minlength=part.num_rows))
            columns["logs"].append(np.bincount(row[hit], logs[at[hit]], part.num_rows))
        return pa.table({"id": table.column("id"), "held_out": table.column("held_out"),
                         **{k: np.concatenate(v) for k, v in columns.items()},
                         "score": _score(table, answers.filter(pc.invert(is_word)), buckets)})

    by_block = blocks.groupBy("block")
    same = Window.partitionBy("hash")
    counts = by_block.applyInArrow(count, "hash long, block int, n long").select(
        "hash", "block", "n", F.sum("n").over(same).alias("seen"), F.min("block").over(same).alias("first")).where("seen > 0")
    corpus = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("train_tokens"), F.count_if(F.col("first") == F.col("block")).alias("kinds"))
    answers = counts.select("block", "hash", "seen").unionByName(weights, allowMissingColumns=True)
    scored = by_block.cogroup(answers.groupBy("block")).applyInArrow(
        score, "id long, held_out boolean, n_tokens long, n_known long, logs double, score double")
    base = F.col("logs") - F.col("n_tokens") * F.log10(F.col("train_tokens") + F.col("kinds") + 1)
    return scored.crossJoin(F.broadcast(corpus)).select(
        "id", "held_out", "n_tokens", "n_known", "train_tokens", base.alias("base_score"), "score")


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores of all documents, with a seventh of them, chosen by a checksum of the id, held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"), held_out).withColumnRenamed("id", "doc_id")
