"""Nearest vectors by inner product, through an inverted multi-index.

Vectors are cut in two halves, each with a small codebook of its own, and a pair of
centroids names a cell.  A query walks the pairs from the nearest on, with a heap,
until the cells it has met hold a set share of all vectors.  Those are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

CENTROIDS = 32
# Rows that the codebooks are fitted on, at most.
SAMPLE = 10_000
# Part of all vectors that each query is compared with, at least.  This much gives a
# recall above 0.9 even for vectors without any clusters; clustered ones need far less.
SHARE = 0.6
# Cells with the same first centroid are stored together, in parts of about this many
# rows, so that copies of one vector cannot fill a task.
PART_ROWS = 4096


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1).astype(np.float64)


def _distances(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (x * x).sum(1)[:, None] - 2 * x @ centroids.T + (centroids * centroids).sum(1)


def fit_codebook(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """k-means centroids of the rows of x."""
    centroids = x[np.random.default_rng(3).permutation(len(x))[:k]]
    for _ in range(rounds):
        nearest = _distances(x, centroids).argmin(1)
        centroids = np.array([x[nearest == i].mean(0) if (nearest == i).any() else c for i, c in enumerate(centroids)])
    return centroids


def walk(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[int, int]]:
    """All pairs of centroids by rising sum of their two distances."""
    a, b = np.argsort(first), np.argsort(second)
    heap, seen = [(first[a[0]] + second[b[0]], 0, 0)], {(0, 0)}
    while heap:
        _, i, j = heappop(heap)
        yield int(a[i]), int(b[j])
        for i, j in ((i + 1, j), (i, j + 1)):
            if i < len(a) and j < len(b) and (i, j) not in seen:
                seen.add((i, j))
                heappush(heap, (first[a[i]] + second[b[j]], i, j))


def nearest(vectors: DataFrame, is_query: Column, id_col: str = "vec_id", vector_col: str = "embedding",
            k: int = 20, share: float = SHARE) -> DataFrame:
    """`query_id`, `rank`, `vec_id` and `score` of the `k` nearest vectors found for every query row.

    All rows but the query's own are candidates; ties go to the smaller id.  Vectors
    that are null, zero, of another length than most, or hold a null or non-finite
    component take no part, nor do rows without an id.
    """
    v = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), v.alias("v"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    norm = F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x)
    rows = rows.where(F.col("id").isNotNull() & F.col("v").isNotNull()).where(finite).where(norm > 0)
    size, total, longest = rows.agg(F.mode(F.size("v")), F.count("*"), F.max(norm)).first()
    empty = "query_id long, rank int, vec_id long, score double"
    if not total:
        return vectors.sparkSession.createDataFrame([], empty)
    rows = rows.where(F.size("v") == size)
    picked = F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < SAMPLE / total * (1 << 30)
    half = size // 2

    def halves(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Both halves; one more component makes all norms equal, so that distance falls as the product rises."""
        extra = np.sqrt(np.maximum(longest - (x * x).sum(1), 0))[:, None]
        return x[:, :half], np.hstack([x[:, half:], extra])

    sample = _matrix(rows.where(picked).limit(SAMPLE).toArrow().column("v")) if total > SAMPLE else _matrix(rows.toArrow().column("v"))
    books = [fit_codebook(x, CENTROIDS) for x in halves(sample)]
    width = len(books[1])

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                table = pa.Table.from_batches([batch])
                one, two = (_distances(x, b).argmin(1) for x, b in zip(halves(_matrix(table.column("v"))), books))
                yield from table.append_column("cell", pa.array((one * width + two).astype(np.int32))).to_batches()

    placed = rows.mapInArrow(place, "id long, v array<double>, asks boolean, cell int")
    # At most CENTROIDS squared cells.
    sizes = np.zeros((len(books[0]), width), np.int64)
    for row in placed.groupBy("cell").count().collect():
        sizes[divmod(row["cell"], width)] = row["count"]
    parts = [max(1, -(-int(n) // PART_ROWS)) for n in sizes.sum(1)]
    first = F.floor(F.col("cell") / width).cast("int")
    part = F.pmod(F.xxhash64("id"), F.get(F.array(*map(F.lit, parts)), first)).cast("int")
    cells = placed.select(first.alias("first"), part.alias("part"), (F.col("cell") % width).alias("second"), "id", "v")

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            table, rows_out = pa.Table.from_batches([batch]), []
            x = _matrix(table.column("v"))
            zero = np.hstack([x[:, half:], np.zeros((len(x), 1))])
            for i, (one, two) in enumerate(zip(_distances(x[:, :half], books[0]), _distances(zero, books[1]))):
                met, seconds = 0, {}
                for a, b in walk(one, two):
                    if sizes[a, b]:
                        seconds.setdefault(a, []).append(b)
                        met += sizes[a, b]
                    if met > max(k, share * total):
                        break
                rows_out += [(i, a, p, b) for a, b in seconds.items() for p in range(parts[a])]
            at, first, part, seconds = zip(*rows_out)
            found = table.select(["id", "v"]).take(pa.array(at, pa.int64()))
            yield from pa.table({"first": pa.array(first, pa.int32()), "part": pa.array(part, pa.int32()),
                                 "seconds": pa.array(seconds, pa.list_(pa.int32())),
                                 "query": found.column("id"), "q": found.column("v")}).to_batches(max_chunksize=10_000)

    probes = rows.where("asks").mapInArrow(probe, "first int, part int, seconds array<int>, query long, q array<double>")

    def compare(held: pa.Table, asked: pa.Table) -> pa.Table:
        found = {"query_id": [], "vec_id": [], "score": []}
        if held.num_rows and asked.num_rows:
            held = held.sort_by("id")
            ids, second, x = held.column("id").to_numpy(), held.column("second").to_numpy(), _matrix(held.column("v"))
            for i in range(0, asked.num_rows, 256):
                some = asked.slice(i, 256)
                asker = some.column("query").to_numpy()
                met = np.zeros((len(asker), width), bool)
                for row, seconds in enumerate(some.column("seconds").to_pylist()):
                    met[row, seconds] = True
                scores = np.einsum("qd,vd->qv", _matrix(some.column("q")), x)
                scores[~met[:, second] | (asker[:, None] == ids)] = -np.inf
                order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
                keep = np.take_along_axis(scores, order, 1) > -np.inf
                found["query_id"].append(np.broadcast_to(asker[:, None], order.shape)[keep])
                found["vec_id"].append(ids[order][keep])
                found["score"].append(np.take_along_axis(scores, order, 1)[keep])
        kinds = {"query_id": np.int64, "vec_id": np.int64, "score": np.float64}
        return pa.table({c: np.concatenate([np.zeros(0, kinds[c]), *x]) for c, x in found.items()})

    best = cells.groupBy("first", "part").cogroup(probes.groupBy("first", "part")).applyInArrow(
        compare, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest vectors of every row whose id is divisible by 20."""
    return nearest(spark.read.parquet(f"{sf_dir}/embeddings.parquet"), F.col("vec_id") % 20 == 0)
